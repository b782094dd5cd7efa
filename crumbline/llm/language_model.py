"""Document scores from a hierarchical Pitman-Yor language model.

Each word of a language is a context: the words that follow it are customers
of its restaurant.  Every table they open sends one customer to the restaurant
of the language, whose tables send theirs to one restaurant over the whole
corpus.  That one draws from a uniform distribution over the known words and
one outcome for all others, so an unknown word costs more than any known one.

Seatings are sampled by Gibbs sweeps: each sweep seats the customers of every
word anew, given the tables of all others as the sweep before left them, with
the numbers of tables counted over the whole corpus.  Customers only matter by
how many tables they open, so the sampler draws the waiting time until a word's
next table instead of seating each customer.  A pair of words seen once always
has one table, so only repeated pairs are sampled.  The predictive
probabilities of several sweeps are averaged.

Pairs are counted in blocks of documents.  A document keeps its pairs as
numbers within its block, and each block gets the probabilities of its own
pairs back, so neither texts nor the vocabulary ever have to be in one place.
Between blocks a word is a hash of 64 bits; among a billion words, two share
one with a chance of 3 %.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crumbline.llm.scratch import written

END = b"\n"  # no word holds white space; it also precedes the first word

_BLOCKS = "block long, doc_id long, tokens binary, lang string, word long, prev long, key long, place int, n long"
_BATCH_ROWS = 100_000


def _hash(value: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(value, digest_size=8).digest(), "little")


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Each unsigned 64-bit number's bits well mixed, no two alike (the last step of SplitMix64)."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


class _Block:
    """Documents of one language with their words numbered in order of first use."""

    def __init__(self) -> None:
        self.places: dict[bytes, int] = {}
        self.documents: list[tuple[int, bool]] = []
        self.tokens: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, doc_id: int, training: bool, text: str | None) -> None:
        places = self.places
        words = (text or "").encode().lower().split()
        words.append(END)
        self.tokens.append(np.array([places.setdefault(word, len(places)) for word in words], np.int64))
        self.documents.append((doc_id, training))
        self.n_tokens += len(words)

    def rows(self, number: int, lang: str) -> Iterator[pa.RecordBatch]:
        """The documents, then the distinct words, then the distinct pairs, both with their counts in training."""
        schema = pa.schema([
            ("block", pa.int64()), ("doc_id", pa.int64()), ("tokens", pa.binary()), ("lang", pa.string()), ("word", pa.int64()),
            ("prev", pa.int64()), ("key", pa.int64()), ("place", pa.int32()), ("n", pa.int64()),
        ])
        doc_ids, training = zip(*self.documents)
        lengths = [len(tokens) for tokens in self.tokens]
        words, counted = np.concatenate(self.tokens), np.repeat(training, lengths)
        # Every document ends with END, so the token before a document's first is END too.
        pairs, numbers = np.unique(np.roll(words, 1) << 32 | words, return_inverse=True)
        hashes = np.fromiter(map(_hash, self.places), np.uint64, len(self.places))
        # Mixed before the language is added, so that "de" in an English text isn't "en" in a German one.
        keys = _mixed(_mixed(hashes) + np.uint64(_hash(lang.encode()))).view(np.int64)
        texts = [part.tobytes() for part in np.split(numbers.astype("<u4"), np.cumsum(lengths)[:-1])]
        for own in (
            {"doc_id": doc_ids, "tokens": texts},
            {"lang": [lang] * len(keys), "word": hashes.view(np.int64), "key": keys, "n": np.bincount(words[counted], minlength=len(keys))},
            {
                "prev": keys[pairs >> 32], "key": keys[pairs & 0xFFFFFFFF], "place": np.arange(len(pairs)),
                "n": np.bincount(numbers[counted], minlength=len(pairs)),
            },
        ):
            n = len(next(iter(own.values())))
            own["block"] = np.full(n, number)
            columns = [pa.array(own[f.name], f.type) if f.name in own else pa.nulls(n, f.type) for f in schema]
            batch = pa.RecordBatch.from_arrays(columns, schema=schema)
            for start in range(0, n, _BATCH_ROWS):
                yield batch.slice(start, _BATCH_ROWS)


def count_in_blocks(documents: DataFrame, training: Column, block_tokens: int = 2_000_000) -> DataFrame:
    """Rows for documents (with ``tokens``), each block's distinct words (with ``word``) and its distinct pairs (with ``prev``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        open_blocks: dict[str, _Block] = {}
        for batch in batches:
            for doc_id, text, lang, trains in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                block = open_blocks.setdefault(lang, _Block())
                block.add(doc_id, trains, text.as_py())
                if block.n_tokens >= block_tokens:
                    yield from open_blocks.pop(lang).rows(number, lang)
                    number += 1
        for lang, block in open_blocks.items():
            yield from block.rows(number, lang)
            number += 1

    chosen = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("lang"), F.lit("")).alias("lang"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    return chosen.mapInArrow(count, _BLOCKS)


def tables_opened(customers: np.ndarray, mass: np.ndarray, discount: float, keys: np.ndarray) -> np.ndarray:
    """How many tables each word's ``customers`` open, when ``mass`` is its weight for a new table.

    With ``n`` customers at ``t`` tables, the next one opens a table with
    probability ``mass / (n - discount * t + mass)``.  Random numbers follow
    from ``keys`` (unsigned, 64 bits), so a row draws the same ones wherever
    it is computed.
    """
    seated, tables = (customers > 0).astype(float), (customers > 0).astype(np.int64)
    active = np.flatnonzero((customers > 1) & (mass > 0))
    state = _mixed(keys)

    def draw() -> np.ndarray:
        state[active] += np.uint64(0x9E3779B97F4A7C15)
        return ((_mixed(state[active]) >> np.uint64(11)).astype(float) + 0.5) / 2**53

    while len(active):
        weight, room = mass[active], seated[active] - discount * tables[active]
        now = draw() < weight / (room + weight)
        middle = room + 0.5 + weight / 2
        with np.errstate(over="ignore", divide="ignore"):
            wait = middle * (draw() ** (-1 / weight) - 1)
        seated[active] += np.where(now, 1, 2 + np.floor(wait))
        opened = seated[active] <= customers[active]
        active = active[opened]
        tables[active] += 1
        active = active[seated[active] < customers[active]]
    return tables


def _seated(customers: Column, mass: Column, key: Column, discount: float, seed: int) -> Column:
    @F.pandas_udf("long")
    def seat(customers: pd.Series, mass: pd.Series, key: pd.Series) -> pd.Series:
        keys = key.to_numpy(np.int64).view(np.uint64) ^ np.uint64(seed)
        return pd.Series(tables_opened(customers.to_numpy(np.int64), mass.to_numpy(float), discount, keys))

    return seat(customers.cast("long"), mass.cast("double"), key)


def _by_word(pairs: DataFrame, tables: Column, after: str, before: str) -> DataFrame:
    """The sum of ``tables`` over the pairs that each word begins (``after``) and ends (``before``)."""
    none = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("prev").alias("key"), tables.alias(after), none.alias(before)),
        F.struct(F.col("key").alias("key"), none.alias(after), tables.alias(before)),
    )
    return pairs.select(F.inline(ends)).groupBy("key").agg(F.sum(after).alias(after), F.sum(before).alias(before))


def price_pairs(pairs: DataFrame, words: DataFrame, discount: float, strength: float, sweeps: int, burn_in: int, seed: int) -> DataFrame:
    """``log_p`` of each pair's second word after its first, averaged over the sweeps after ``burn_in``, and that word's ``total``.

    ``pairs`` has ``prev``, ``key`` and the count ``c``; ``words`` has ``key``,
    ``lang``, ``word``, the count ``n`` in the language and ``total`` in the corpus.
    """
    outcomes = words.where("total > 0").agg(F.count_distinct("word")).first()[0] + 1
    once = _by_word(pairs.where("c = 1"), F.col("c"), "once_after", "once_before")
    words = words.join(once, "key", "left").na.fill(0, ["once_after", "once_before"])
    words = words.withColumns({"mass": F.lit(0.0), "rooms": F.array().cast("array<double>"), "shares": F.array().cast("array<double>")})
    repeated = pairs.where("c > 1").select("prev", "key", "c", F.lit(1).cast("long").alias("t"), F.lit(0).cast("long").alias("t_sum"))
    corpus_mass, fixed = 0.0, ["key", "lang", "word", "n", "total", "once_after", "once_before", "rooms", "shares"]
    for sweep in range(sweeps):
        draws = seed + 2 * sweep
        seats = words.join(_by_word(repeated, F.col("t"), "after", "before"), "key", "left").na.fill(0, ["after", "before"])
        seats = seats.select(*fixed, "mass", (F.col("once_after") + F.col("after")).alias("opened"), (F.col("once_before") + F.col("before")).alias("guests"))
        seats = seats.withColumn("tables", _seated(F.col("guests"), F.col("mass"), F.col("key"), discount, draws))
        seats = seats.withColumn("corpus_guests", F.sum("tables").over(Window.partitionBy("word")))
        seats = seats.withColumn("corpus_tables", _seated(F.col("corpus_guests"), F.lit(corpus_mass), F.col("word"), discount, draws))
        seats = written(seats.drop("mass"), "words")

        # A word's corpus tables are shared out over its languages, so that each counts once.
        shared = F.when(F.col("tables") > 0, F.col("corpus_tables") * F.col("tables") / F.col("corpus_guests")).otherwise(0.0)
        languages = written(seats.groupBy("lang").agg(F.sum("guests").alias("lang_guests"), F.sum("tables").alias("lang_tables"), F.sum(shared).alias("shared")), "languages")
        corpus = languages.agg(F.coalesce(F.sum("lang_tables"), F.lit(0)), F.coalesce(F.sum("shared"), F.lit(0.0))).first()
        corpus_mass = (strength + discount * round(corpus[1])) / outcomes
        in_corpus = (F.col("corpus_guests") - discount * F.col("corpus_tables") + corpus_mass) / (strength + corpus[0])
        words = seats.join(F.broadcast(languages), "lang").withColumn("mass", (strength + discount * F.col("lang_tables")) * in_corpus)
        words = words.withColumn("room", strength + discount * F.col("opened"))
        words = words.withColumn("share", (F.col("guests") - discount * F.col("tables") + F.col("mass")) / (strength + F.col("lang_guests")))
        if sweep >= burn_in:
            words = words.withColumns({"rooms": F.array_append("rooms", F.col("room")), "shares": F.array_append("shares", F.col("share"))})
            repeated = repeated.withColumn("t_sum", F.col("t_sum") + F.col("t"))
        if sweep < sweeps - 1:
            joined = repeated.join(words.select(F.col("key").alias("prev"), "room"), "prev").join(words.select("key", "share"), "key")
            t = _seated(F.col("c"), F.col("room") * F.col("share"), F.xxhash64("prev", "key"), discount, draws + 1)
            repeated = written(joined.select("prev", "key", "c", t.alias("t"), "t_sum"), "repeated")
        words = words.select(*fixed, "mass")

    kept = sweeps - burn_in
    priced = pairs.join(repeated.select("prev", "key", "t_sum"), ["prev", "key"], "left")
    priced = priced.join(words.select(F.col("key").alias("prev"), "rooms", F.col("n").alias("prev_n")), "prev")
    priced = priced.join(words.select("key", "shares", "total"), "key")
    new = F.aggregate(F.zip_with("rooms", "shares", lambda room, share: room * share), F.lit(0.0), lambda a, b: a + b) / kept
    tables = F.coalesce(F.col("t_sum") / kept, F.col("c"))
    return priced.select("prev", "key", F.log10((F.col("c") - discount * tables + new) / (strength + F.col("prev_n"))).alias("log_p"), "total")


def score_documents(
    documents: DataFrame, training: Column, discount: float = 0.7, strength: float = 10.0,
    sweeps: int = 6, burn_in: int = 2, seed: int = 11,
) -> DataFrame:
    """Every document's log10 probability under a model of the documents that ``training`` holds for.

    Needs ``doc_id``, ``text`` and ``lang`` (null is a language of its own).
    A text is its words, A-Z as a-z, and one end, so null and empty texts
    have one token.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (counts plus one) and
    ``score``; perplexity is ``10 ** (-score / n_tokens)``.  Rows that repeat
    a ``doc_id`` are scored each; other columns are left out.
    """
    blocks = written(count_in_blocks(documents, training), "blocks")
    in_blocks = blocks.where("prev IS NOT NULL").select("block", "prev", "key", "place", "n")
    pairs = written(in_blocks.groupBy("prev", "key").agg(F.sum("n").alias("c")), "pairs")
    words = blocks.where("word IS NOT NULL").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    words = written(words.withColumn("total", F.sum("n").over(Window.partitionBy("word"))), "vocabulary")
    corpus = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_distinct(F.when(F.col("total") > 0, F.col("word"))).alias("v")).first()
    priced = price_pairs(pairs, words, discount, strength, sweeps, burn_in, seed)
    returned = in_blocks.join(priced, ["prev", "key"]).select("block", "place", F.col("log_p").cast("float").alias("log_p"), "total")
    all_counted, base_room = corpus["n"], math.log10(corpus["n"] + corpus["v"] + 1)
    held = blocks.where("tokens IS NOT NULL").select(F.col("block").alias("of_block"), "doc_id", "tokens")

    def add_up(texts: pd.DataFrame, prices: pd.DataFrame) -> pd.DataFrame:
        prices = prices.sort_values("place")
        if not np.array_equal(prices["place"], np.arange(len(prices))):
            raise ValueError("a block got prices of other pairs than its own")
        log_p, total = prices["log_p"].to_numpy(float), prices["total"].to_numpy()
        base = np.log10(total + 1.0) - base_room
        rows = []
        for doc_id, tokens in zip(texts["doc_id"], texts["tokens"]):
            places = np.frombuffer(tokens, "<u4")
            rows.append((doc_id, len(places), int((total[places] > 0).sum()), all_counted, base[places].sum(), log_p[places].sum()))
        return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return held.groupBy("of_block").cogroup(returned.groupBy("block")).applyInPandas(
        add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
