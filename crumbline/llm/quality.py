"""Quality rules over character classes, common words and repetition, as plain column expressions.

A text's shares of character classes and its shares of common words are
compared with those of each language by Jensen-Shannon distance, and the
nearest language counts.  The language shares are means over all documents
of that language.  Texts too short to have stable shares are judged by
length and repetition alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words, as a class of a regular expression.
SPACE = r"[\x20\x09-\x0D]"

# Frequent words of four languages; their shares tell prose from lists, tables and word salad.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
}

# Regular expressions whose matches are counted; what no class has is the last share.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:!?'\"()-]", r"[#*$%&|<>=@_+/\\^~{}\[\]]", SPACE)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Guards: shares of fewer characters or words say little.
MIN_CHARACTERS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 80
MAX_CLASS_DISTANCE = 0.30
MAX_COMMON_DISTANCE = 0.275


def words_of(text: Column) -> Column:
    """The words of a text; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def class_counts(text: Column) -> Column:
    """How many characters of ``text`` each character class has."""
    return F.array(*[_matches(text, pattern) for pattern in CHARACTER_CLASSES])


def shares(counts: Column, total: Column) -> Column:
    """``counts`` as shares of ``total``, and as the last share what none of them has."""
    rest = total - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def common_only(words: Column) -> Column:
    """The words that are common in some language; what the shares are counted from."""
    return F.filter(words, lambda w: w.isin(*sorted({w for common in COMMON_WORDS.values() for w in common})))


def common_counts(found: Column, language: str) -> Column:
    """How often each common word of a language is in ``found``, which is from ``common_only``."""
    listed = F.array(*map(F.lit, COMMON_WORDS[language]))
    return F.transform(listed, lambda word: F.size(found) - F.size(F.array_remove(found, word)))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """The square root of the divergence in bits: 0 for equal shares, 1 for disjoint ones."""
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (term(x, (x + y) / 2) + term(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def with_run_hashes(frame: DataFrame, words: str, into: str) -> DataFrame:
    """``frame`` with a hash of every run of ``REPEAT_WINDOW`` (8) words, in text order, in column ``into``.

    Hashes of single words are joined to those of 2, then 4, then 8 words,
    each step in a projection of its own, so that none is computed twice.
    """
    frame = frame.withColumn(into, F.transform(words, lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        later = F.slice(into, F.lit(step + 1), F.size(into))
        frame = frame.withColumn(into, F.zip_with(into, later, lambda a, b: F.xxhash64(a, b)))
    return frame.withColumn(into, F.slice(into, F.lit(1), F.greatest(F.size(into) - (REPEAT_WINDOW - 1), F.lit(0))))


def repeated_words(hashes: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that the text has twice or more.

    Texts whose runs all differ, which are most, have none.  In the others,
    equal hashes are brought together by sorting, and their runs are joined
    where they overlap.
    """
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, y: F.coalesce(x.h == y.h, F.lit(False))
    again = _once(placed, lambda p: F.filter(p, lambda x, k: same(x, F.get(p, k - 1)) | same(x, F.get(p, k + 1))))
    starts = F.array_sort(F.transform(again, lambda x: x.i))
    sizes = _once(starts, lambda s: F.transform(
        s, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(s, k + 1) - i, F.lit(window)))
    ))
    covered = F.aggregate(sizes, F.lit(0), lambda a, b: a + b)
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered).cast("long")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def language_references(documents: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Mean class shares and common-word shares of each language that has common words, over all its documents.

    Documents below the length guards don't count.  A language without
    documents has no reference.  The result is a few numbers per language.
    """
    measured = _with_words(documents.where(F.col("lang").isin(*COMMON_WORDS)).select("lang", "text"))
    long_enough = (F.char_length("_text") >= MIN_CHARACTERS_FOR_CLASSES) & (F.size("_words") >= MIN_WORDS_FOR_COMMON)
    by_language = F.coalesce(*[
        F.when(F.col("lang") == lang, common_counts(F.col("_common"), lang)) for lang in COMMON_WORDS
    ])
    measured = measured.withColumns({"_class_counts": class_counts(F.col("_text")), "_common_counts": by_language}).select(
        "lang",
        F.when(long_enough, shares(F.col("_class_counts"), F.char_length("_text"))).alias("classes"),
        F.when(long_enough, shares(F.col("_common_counts"), F.size("_words"))).alias("common"),
    )
    n_classes = len(CHARACTER_CLASSES) + 1
    n_common = {lang: len(words) + 1 for lang, words in COMMON_WORDS.items()}
    means = [F.avg(F.get("classes", F.lit(i))) for i in range(n_classes)]
    means += [F.avg(F.get("common", F.lit(i))) for i in range(max(n_common.values()))]
    found = measured.groupBy("lang").agg(*[m.alias(f"m{i}") for i, m in enumerate(means)]).where("m0 IS NOT NULL").collect()
    return {row[0]: (list(row[1 : 1 + n_classes]), list(row[1 + n_classes : 1 + n_classes + n_common[row[0]]])) for row in found}


def _with_words(documents: DataFrame) -> DataFrame:
    """``documents`` with the text, its words and its common words as columns of their own."""
    named = documents.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", words_of(F.col("_text")))
    return named.withColumn("_common", common_only(F.col("_words")))


def measure_quality(documents: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """``documents`` with a column ``_quality`` of counts, distances and the verdict ``kept``.

    ``_quality`` holds ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``; the distances to the nearest reference, null
    below the length guards or without references; ``base_failed`` for texts
    that are too short or repeat too much; and ``kept``.  A null text counts
    as an empty one, repeated rows are judged alike, and every other column
    stays as it is, whatever its name; only an earlier ``_quality`` is replaced.

    Write the result before filtering on it: Spark moves a filter below the
    projections it reads and then computes their expressions again and again.
    """
    row = F.struct(*[documents[name] for name in documents.columns if name != "_quality"]).alias("_row")
    documents = documents.select(row, "text")
    text, words, found = F.col("_text"), F.col("_words"), F.col("_common")
    n_words = F.size(words).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    literal = lambda shares: F.array(*map(F.lit, shares))
    nearest = lambda distances: F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")
    class_distance = nearest([jensen_shannon_distance(F.col("_classes"), literal(c)) for c, _ in references.values()])
    common_distance = nearest([
        jensen_shannon_distance(shares(F.col(f"_common_{lang}"), n_words), literal(c)) for lang, (_, c) in references.items()
    ])
    measured = (
        with_run_hashes(_with_words(documents), "_words", "_runs")
        .withColumns({f"_common_{lang}": common_counts(found, lang) for lang in references})
        .withColumn("_classes", class_counts(text))
        .withColumn("_classes", shares(F.col("_classes"), F.char_length(text)))
        .withColumn("_lines", lines)
        .select(
            "_row",
            n_words.alias("_n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("_word_chars"),
            _matches(text, r"[#*$%&|<>]").cast("long").alias("_n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("_n_dup_lines"),
            repeated_words(F.col("_runs")).alias("_n_repeat_words"),
            F.when(F.char_length(text) >= MIN_CHARACTERS_FOR_CLASSES, class_distance).alias("_class_distance"),
            F.when(n_words >= MIN_WORDS_FOR_COMMON, common_distance).alias("_common_distance"),
        )
    )
    failed = (F.col("_n_words") < MIN_WORDS) | (100 * F.col("_n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_n_words"))
    far = (F.coalesce("_class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE) | (
        F.coalesce("_common_distance", F.lit(0.0)) > MAX_COMMON_DISTANCE
    )
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "common_distance")
    quality = F.struct(*[F.col(f"_{name}").alias(name) for name in counted], failed.alias("base_failed"), (~failed & ~far).alias("kept"))
    return measured.select("_row.*", quality.alias("_quality"))
