"""Toxicity scores from a weighted lexicon, learned from labels and matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other scripts and
digits inside words become the letters they imitate.  The lexicon holds
beginnings of words that are much more frequent in toxic documents, each with
its log odds.  One pass of the automaton finds all of them; those inside an
exception phrase don't count.  The sum of weights, alone and relative to the
length of the text, gives the score through a logistic curve.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cyrillic and Greek letters that look like Latin ones, with the letters they imitate.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
# Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "trash bin", "trash bag", "idiot proof", "pond scum")

_FOLD = str.maketrans(
    {**HOMOGLYPHS, **{chr(0xFF41 + i): chr(97 + i) for i in range(26)}, **dict.fromkeys("\n\t\r\v\f\"#%&'()*+,-./:;<=>?[\\]^_`{|}~", " ")}
)
_LETTER_SIGNS = str.maketrans(SUBSTITUTES)
_SIGNS = re.compile(r"[0-9@$!]+")

SHORTEST, LONGEST = 3, 12


def fold(text: str | None) -> str:
    """``text`` in lower case between spaces, with imitated letters restored."""
    folded = f" {(text or '').lower().translate(_FOLD)} "

    def restore(match: re.Match[str]) -> str:
        before, after = folded[match.start() - 1], folded[match.end()]
        digit_led = match.group()[0].isdigit()
        if (before.isalpha() and after.isalpha()) or (digit_led and (before.isalpha() or after.isalpha())):
            return match.group().translate(_LETTER_SIGNS)
        return " " * len(match.group())

    return _SIGNS.sub(restore, folded)


@dataclass(frozen=True)
class ToxicityModel:
    """Word beginnings with their weights, exception phrases and the logistic curve over two features."""

    lexicon: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]


class ToxicityScorer:
    """Applies a model to texts."""

    def __init__(self, model: ToxicityModel) -> None:
        import ahocorasick

        self._curve = model.curve
        self._automaton = ahocorasick.Automaton()
        for term, weight in model.lexicon.items():
            self._automaton.add_word(f" {term}", (len(term), weight))
        for phrase in model.exceptions:
            self._automaton.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
        if len(self._automaton):
            self._automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float]:
        """The weight found in ``text`` and its share by length, both as logarithms."""
        folded = fold(text)
        found: dict[int, float] = {}
        excepted: set[int] = set()
        for end, (length, weight) in self._automaton.iter(folded) if len(self._automaton) else ():
            start = end - length
            if weight:
                found[start] = max(weight, found.get(start, 0.0))
            else:
                excepted.update(range(start, end))
        total = sum(w for at, w in found.items() if at not in excepted)
        return math.log1p(total), math.log1p(100 * total / max(1, len(folded.split()))) if total else 0.0

    def score(self, text: str | None) -> float:
        """How likely ``text`` is toxic, from 0 to 1."""
        by_sum, by_length = self.features(text)
        bias, a, b = self._curve
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + a * by_sum + b * by_length))))


def learn_lexicon(examples: list[tuple[int, set[str]]], least_z: float = 3.2) -> dict[str, float]:
    """Word beginnings with their log odds between toxic (1) and other (0) examples of distinct folded words.

    A beginning is kept if its log odds are ``least_z`` standard errors above
    zero, unless a longer one accounts for nearly all its toxic documents.
    """
    seen, documents = {0: Counter(), 1: Counter()}, Counter(label for label, _ in examples)
    for wanted in (1, 0):
        for label, words in examples:
            if label == wanted:
                starts = {w[:n] for w in words for n in range(min(SHORTEST, len(w)), min(LONGEST, len(w)) + 1)}
                seen[label].update(starts if wanted else starts & seen[1].keys())
    odds = {}
    for term, toxic in seen[1].items():
        other = seen[0][term]
        weight = math.log((toxic + 0.5) / (documents[1] + 1)) - math.log((other + 0.5) / (documents[0] + 1))
        if len(term) >= SHORTEST and weight > least_z * math.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)):
            odds[term] = weight
    covered = {term[:-1] for term in odds if seen[1][term] >= 0.8 * seen[1][term[:-1]]}
    return {term: weight for term, weight in odds.items() if term not in covered}


def fit_curve(features: np.ndarray, labels: np.ndarray, rounds: int = 25) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a weak pull to zero."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 0.1, 0.1])
        weights = weights + np.linalg.solve(curvature, x.T @ (labels - p) - np.array([1e-3, 0.1, 0.1]) * weights)
    return tuple(weights.tolist())


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 8000, exceptions: tuple[str, ...] = EXCEPTIONS
) -> ToxicityModel:
    """Learn a model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts they belong to.

    At most ``max_examples`` labelled rows are used, chosen by a hash of their
    id; of each only its distinct words reach the driver.  Rows without a
    label or document are left out.  Without toxic or without other examples
    every score is 0.
    """
    chosen = labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [" ".join(set(fold(text.as_py()).split())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.string())], ["toxic", "words"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    examples = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = examples.mapInArrow(distinct_words, "toxic int, words string").collect()
    labelled = [(row[0], set(row[1].split())) for row in rows]
    if len({label for label, _ in labelled}) < 2:
        return ToxicityModel({}, exceptions, (-30.0, 0.0, 0.0))
    lexicon = learn_lexicon(labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityScorer(ToxicityModel(lexicon, exceptions, (0.0, 0.0, 0.0)))
        for batch in batches:
            found = [own.features(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["toxic", "a", "b"])

    measured = np.array(examples.mapInArrow(measure, "toxic int, a double, b double").collect(), float)
    return ToxicityModel(lexicon, exceptions, fit_curve(measured[:, 1:], measured[:, 0]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document's whole ``text``; null and empty texts get the score of no finding.

    Repeated rows are scored each; further columns are left out.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model)
        for batch in batches:
            scores = pa.array([scorer.score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with all their columns as they are."""

    at = documents.columns.index("text")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(text.as_py()) < threshold for text in batch.column(at)], pa.bool_()))

    return documents.mapInArrow(drop, documents.schema)
