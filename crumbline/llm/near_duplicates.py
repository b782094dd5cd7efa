"""Near-duplicate groups by MinHash with one permutation, confirmed on full shingle sets.

Every shingle of a text is hashed once; the hash chooses a bin and competes
for its minimum.  Empty bins borrow from filled ones by a fixed random order
of their own (optimal densification), so short texts get full signatures.
Bands of bins make buckets.  In each bucket only edges to one member are
proposed (a star), so a bucket of n texts gives at most n - 1 candidates.
Confirmed ones join groups, and a second star with other centres follows
between the groups of each bucket.  Where buckets then still hold several
groups, the texts of different groups are compared inside the bucket, and only
links that join two groups leave it, so that no link is left to the choice of
centres and a bucket of n texts still gives few candidates.

Texts with equal shingle sets are one text throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.llm.scratch import written

N_BINS = 252
ROWS_PER_BAND = 6

# Fixed random numbers: a factor for polynomial hashes, and each bin's order of the bins it borrows from.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BORROW_ORDER = np.argsort(_RANDOM.random((N_BINS, N_BINS)), axis=1).argsort(axis=1).astype(np.uint8)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, from the zeroth on."""
    powers = np.full(n, base)
    powers[0] = 1
    return np.cumprod(powers)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, n_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``n_words`` words; A-Z count as a-z.

    A shorter text is one shingle of all its words; without words it has none.
    Each hash is that of the run's characters with single spaces, taken from
    running sums over the whole text.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(n_words, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1 :]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[line] * _powers(_BASE, len(line)))])
    # Equal runs at different places differ by a power of the base: bring all to the first place.
    return np.unique(_mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(line))[starts]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each of ``N_BINS`` bins, empty ones filled from others."""
    spread = _mix(shingles + _BASE)
    bins = (spread % np.uint64(N_BINS)).astype(np.int64)
    order = np.argsort(spread)[::-1]
    least = np.zeros(N_BINS, np.uint64)
    least[bins[order]] = spread[order]  # the last to be written, the smallest, stays
    filled = np.zeros(N_BINS, bool)
    filled[bins] = True
    if not filled.all():
        full = np.flatnonzero(filled)
        least[~filled] = least[full[np.argmin(_BORROW_ORDER[np.ix_(~filled, filled)], axis=1)]]
    return least


def _bands(least: np.ndarray) -> np.ndarray:
    """One bucket number for each band of the signature."""
    rows = least.reshape(-1, ROWS_PER_BAND)
    number = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        number = _mix(number * _BASE + column)
    return number


def sign_documents(documents: DataFrame, n_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_code`` (equal for equal shingle sets) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py(), n_words)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None))
                    continue
                code = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(), len(shingles)], np.uint64).tobytes()
                rows.append((doc_id, len(shingles), code, _bands(signature(shingles)).view(np.int64)))
            kinds = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_code": pa.binary(), "bands": pa.list_(pa.int64())}
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_code binary, bands array<long>"
    )


def confirm_links(pairs: DataFrame, documents: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets have at least ``percent`` hundredths of their union in common."""
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None  # rows come sorted by a
        for batch in batches:
            keep = []
            for a, text, other in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:
                    last, known = a, shingle_set(text.as_py(), n_words)
                shingles = shingle_set(other.as_py(), n_words)
                common = len(np.intersect1d(known, shingles, assume_unique=True))
                keep.append(100 * common >= percent * (len(known) + len(shingles) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    joined = joined.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return joined.select("a", "b", "text_a", "text_b").sortWithinPartitions("a").mapInArrow(confirm, "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable over ``links`` (``a``, ``b``), for every linked id.

    Each round points every id at the smallest root among its neighbours and
    then at that root's own root, until nothing changes; every round is
    written to the shared folder.
    """
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
    edges = written(both.where("id <> other").distinct(), "edges")
    roots = written(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("root")), "roots")
    while True:
        of_other = roots.select(F.col("id").alias("other"), F.col("root").alias("near"))
        near = edges.join(of_other, "other").groupBy("id").agg(F.min("near").alias("near"))
        closer = roots.join(near, "id").select("id", F.least("root", "near").alias("next"), "root")
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("far"))
        moved = written(closer.join(jump, "next", "left").select(
            "id", F.least("next", F.coalesce("far", "next")).alias("root"), F.col("root").alias("before")
        ), "roots")
        roots = moved.select("id", "root")
        if not moved.where("root <> before").limit(1).count():
            return roots


def _star(grouped: DataFrame, seed: int) -> DataFrame:
    """Candidates from one member of each bucket to those of other groups; ``grouped``: ``bucket``, ``id``, ``root``.

    All buckets choose by one order of the ids, which ``seed`` changes, so
    that buckets of the same texts propose the same pairs.
    """
    centres = grouped.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", F.lit(seed)), "id", "root")).alias("centre"))
    pairs = grouped.join(centres, "bucket").where("root <> centre.root")
    return pairs.select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct()


def _joined_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (``id``, ``root``) after the groups that ``links`` lie between have become one."""
    root_of = lambda side: roots.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}"))
    between = links.join(root_of("a"), "a").join(root_of("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    merged = connect(between).select(F.col("id").alias("root"), F.col("root").alias("merged"))
    return written(roots.join(merged, "root", "left").select("id", F.coalesce("merged", "root").alias("root")), "groups")


def all_hashes(documents: DataFrame, n_words: int) -> DataFrame:
    """``id`` and ``hashes``: the upper halves of all shingle hashes of each text, in order."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(shingle_set(text.as_py(), n_words) >> np.uint64(32)).astype("<u4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary())], ["id", "hashes"])

    return documents.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(take, "id long, hashes binary")


def alike(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` share at least ``percent`` hundredths of the union with ``one``, by their hashes."""
    sizes = np.array([len(x) for x in others])
    values = np.concatenate(others)
    in_both = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    common = np.add.reduceat(in_both.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(one) + sizes - common)


def _missed_links(members: DataFrame, percent: int, block_rows: int = 2048) -> DataFrame:
    """Likely links between groups that share a bucket; ``members``: ``bucket``, ``id``, ``root``, ``bands``, ``hashes``.

    A bucket is compared in blocks, each pair in the first bucket that it
    shares.  Groups that a link joins count as one from then on, so a task
    returns fewer links than it has texts.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        bucket, within = group["bucket"].iat[0], group["low"].iat[0] == group["high"].iat[0]
        ids, roots, blocks = (group[c].to_numpy(copy=True) for c in ("id", "root", "block"))
        bands, hashes = np.stack(group["bands"]), [np.frombuffer(h, "<u4") for h in group["hashes"]]
        links = []
        for i in range(len(ids) - 1):
            others = i + 1 + np.flatnonzero((roots[i + 1 :] != roots[i]) & (within | (blocks[i + 1 :] != blocks[i])))
            first_shared = bands[i][(bands[others] == bands[i]).argmax(axis=1)]
            others = others[first_shared == bucket]
            if not len(others):
                continue
            for j in others[alike(hashes[i], [hashes[j] for j in others], percent)]:
                if roots[j] != roots[i]:
                    links.append((ids[i], ids[j]))
                    roots[roots == roots[j]] = roots[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    dealt = members.join(sizes.select("bucket", F.ceil(F.col("n") / block_rows).alias("n_blocks")), "bucket")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return dealt.groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long").distinct()


def group_near_duplicates(documents: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their sets of ``n_words``-word shingles have at
    least ``percent`` hundredths of their union in common.  ``component_id``
    is the smallest ``doc_id`` reachable over links, and the document with
    that id is the one ``kept``.  Documents without words have no shingles
    and stand alone.  Rows that repeat a ``doc_id`` repeat its result; other
    columns are left out.
    """
    signed = written(sign_documents(documents, n_words), "signed")
    filled = signed.where("n_shingles > 0")
    first = filled.groupBy("set_code").agg(F.min("doc_id").alias("id"))
    texts = written(
        first.join(filled.select("set_code", F.col("doc_id").alias("id"), "bands"), ["set_code", "id"])
        .dropDuplicates(["id"]), "texts"
    )
    in_buckets = texts.select("id", F.explode("bands").alias("bucket"))
    many = in_buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    shared = written(in_buckets.join(many, "bucket"), "buckets")
    roots = texts.select("id", F.col("id").alias("root"))
    for seed in range(2):
        found = confirm_links(_star(shared.join(roots, "id"), seed), documents, n_words, percent)
        roots = _joined_groups(roots, written(found, "links"))
    grouped = shared.join(roots, "id")
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 <> r1")
    open_texts = written(grouped.join(mixed.select("bucket"), "bucket"), "open")
    compared = documents.join(open_texts.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    hashes = texts.select("id", "bands").join(all_hashes(compared, n_words), "id")
    missed = _missed_links(open_texts.join(hashes, "id"), percent)
    roots = _joined_groups(roots, written(confirm_links(missed, documents, n_words, percent), "links"))
    members = first.join(roots, "id").select("set_code", "root")
    result = signed.select("doc_id", "n_shingles", "set_code").join(members, "set_code", "left")
    component = F.coalesce("root", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
