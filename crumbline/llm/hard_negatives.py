"""Hard negatives: for an anchor and each of its nearest rows of the same label, rows of other labels that score just below.

Scores are exact inner products of integer vectors, computed by fast matrix
products of 32-bit floats.  Both matrices are reduced modulo several small
primes, so small that every sum of a product stays below 2**24 and is exact;
the scores follow from their remainders by the Chinese remainder theorem.

Rows are dealt into blocks of bounded size, and so are anchors; every pair of
blocks is one product.  Positives are looked for among blocks of the anchor's
label only.  A block returns no more rows for an anchor than are wanted in the
end, and the best of all blocks are chosen by a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EXACT = 1 << 24  # 32-bit floats hold all integers up to here


def residue_primes(width: int, largest: int) -> list[int]:
    """Primes whose product exceeds twice ``largest``, each so small that ``width`` products of remainders sum exactly."""
    limit = 2 * math.isqrt(_EXACT // max(1, width))
    sieve = np.ones(limit + 1, bool)
    sieve[:3] = False
    sieve[4::2] = False
    for number in range(3, math.isqrt(limit) + 1, 2):
        sieve[number * number :: 2 * number] = False
    chosen, product = [], 1
    for prime in np.flatnonzero(sieve)[::-1].tolist():
        if product > 2 * largest:
            break
        chosen.append(prime)
        product *= prime
    if not largest < 1 << 62 or product <= 2 * largest:
        raise ValueError("scores of these vectors don't fit in 64 bits")
    return chosen


def _centred(numbers: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between minus and plus half of ``prime``."""
    half = prime // 2
    return (numbers + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` for integer matrices, exactly, by products of 32-bit floats."""
    size = lambda matrix: max(map(abs, (int(matrix.max(initial=0)), int(matrix.min(initial=0)))))
    score, product = np.zeros((len(left), len(right)), np.int64), 1
    for prime in residue_primes(left.shape[1], left.shape[1] * size(left) * size(right)):
        parts = [_centred(matrix, prime).astype(np.float32) for matrix in (left, right)]
        remainders = (parts[0] @ parts[1].T).astype(np.int64)
        # The next digit of the score in the mixed base of the primes so far; centred digits give its sign.
        score += product * _centred((remainders - score) % prime * pow(product, -1, prime), prime)
        product *= prime
    return score


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _ranked(anchors: np.ndarray, rows: np.ndarray, at_once: int = 64) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its number, all scores, and the rows' order by score, highest first and then as they are."""
    for start in range(0, len(anchors), at_once):
        scores = exact_products(anchors[start : start + at_once], rows)
        for number, (score, order) in enumerate(zip(scores, np.argsort(-scores, axis=1, kind="stable")), start):
            yield number, score, order


def _best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` of each key with their ``rank``, by ``score`` and then the smaller ``vec_id``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _renamed(frame: DataFrame) -> DataFrame:
    """The same columns as new ones, so that ``frame`` can meet others made from the same rows."""
    return frame.select(*[F.col(name).alias(name) for name in frame.columns])


def _in_every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def find_positives(vectors: DataFrame, is_anchor: Column, k: int = 5, block_rows: int = 8192, block_anchors: int = 2048) -> DataFrame:
    """``anchor_id``, ``vec_id``, ``score`` and ``rank``: the ``k`` best other rows of each anchor's label."""

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, anchor_ids = rows["vec_id"].to_numpy(), anchors["vec_id"].tolist()
            for number, score, order in _ranked(_matrix(anchors["vector"]), _matrix(rows["vector"])):
                best = order[: k + np.count_nonzero(ids == anchor_ids[number])]
                best = best[ids[best] != anchor_ids[number]][:k]
                found += zip([anchor_ids[number]] * len(best), ids[best].tolist(), score[best].tolist())
        return pd.DataFrame(found, columns=["anchor_id", "vec_id", "score"], dtype="int64")

    # A label is cut into as many blocks of rows and of anchors as it needs, each pair of which is a group.
    blocks = vectors.groupBy("label").agg(
        F.ceil(F.count(F.lit(1)) / block_rows).alias("n_blocks"), F.ceil(F.count_if(is_anchor) / block_anchors).alias("n_parts")
    )
    sized = vectors.join(blocks.where("n_parts > 0"), "label")
    block, part = F.pmod(F.xxhash64("vec_id"), "n_blocks"), F.pmod(F.xxhash64("vec_id", F.lit(1)), "n_parts")
    rows = sized.withColumns({"block": block, "part": _in_every(F.col("n_parts"))})
    anchors = sized.where(is_anchor).withColumns({"part": part, "block": _in_every(F.col("n_blocks"))})
    keys = ["label", "block", "part"]
    found = anchors.groupBy(*keys).cogroup(_renamed(rows).groupBy(*keys)).applyInPandas(
        search, "anchor_id long, vec_id long, score long"
    )
    return _best(found, ["anchor_id"], k)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, percent: tuple[int, int] = (30, 90),
    block_rows: int = 8192, block_anchors: int = 2048,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (integers, all of one
    length); other columns and rows with nulls in these are left out.  An
    anchor's positives are its ``n_positives`` best other rows of its label.
    For each, the best rows of other labels follow whose score lies between
    ``percent`` hundredths of the positive's, so a positive below zero has
    none.  Equal scores go by ``vec_id``.  Anchors that repeat an id count as
    one row with several vectors; rows are never their own positives.
    """
    low, high = percent
    vectors = vectors.select("vec_id", "label", "vector").dropna()
    positives = find_positives(vectors, is_anchor, n_positives, block_rows, block_anchors)
    wanted = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")
    )

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            rows, anchors = rows.sort_values("vec_id"), anchors.reset_index(drop=True)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for number, score, order in _ranked(_matrix(anchors["vector"]), _matrix(rows["vector"])):
                anchor = anchors.loc[number]
                order = order[labels[order] != anchor["label"]]
                falling = -100 * score[order]
                for positive_id, positive in zip(anchor["positive_ids"], anchor["positive_scores"]):
                    first, last = np.searchsorted(falling, -high * positive), np.searchsorted(falling, -low * positive, "right")
                    best = order[first : min(last, first + n_negatives)]
                    found += zip(*([x] * len(best) for x in (anchor["vec_id"], positive_id, positive)), ids[best].tolist(), score[best].tolist())
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"], dtype="int64")

    n_blocks, anchors = vectors.count() // block_rows + 1, vectors.where(is_anchor)
    n_parts = anchors.count() // block_anchors + 1
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_parts))
    asked = anchors.join(wanted, "vec_id").withColumns({"part": part, "block": _in_every(F.lit(n_blocks))})
    rows = vectors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)), "part": _in_every(F.lit(n_parts))})
    found = asked.groupBy("block", "part").cogroup(_renamed(rows).groupBy("block", "part")).applyInPandas(
        search, "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    return _best(found, ["anchor_id", "positive_id"], n_negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
