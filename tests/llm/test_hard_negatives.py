"""Hard negatives against brute force, on small vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crumbline.llm import hard_negatives, vector_search


def test_products_are_exact_at_every_size():
    random = np.random.default_rng(3)
    for largest in (1, 300, 10**6, 1 << 27):
        left, right = (random.integers(-largest, largest + 1, (n, 65)) for n in (9, 20))
        assert (hard_negatives.exact_products(left, right) == left @ right.T).all()
    extreme = np.full((2, 64), -(1 << 27))
    assert (hard_negatives.exact_products(extreme, extreme) == 64 << 54).all()
    with pytest.raises(ValueError):
        hard_negatives.exact_products(extreme << 4, extreme << 4)


def _brute_force(rows, every, k_positive=5, k_negative=10):
    found = []
    score = lambda a, b: int(np.dot(a[2], b[2]))
    for anchor in (row for row in rows if row[0] % every == 0):
        ranked = sorted((-score(anchor, row), row[0], row[1]) for row in rows if row[0] != anchor[0])
        for minus, positive_id, _ in [row for row in ranked if row[2] == anchor[1]][:k_positive]:
            fits = [row for row in ranked if row[2] != anchor[1] and 30 * -minus <= 100 * -row[0] <= 90 * -minus]
            found += [(anchor[0], positive_id, rank, row[1], -minus, -row[0]) for rank, row in enumerate(fits[:k_negative], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_mined_negatives_equal_brute_force(spark, block_rows):
    random = np.random.default_rng(4)
    rows = [(i, int(random.choice([1, 1, 1, 2, 3])), random.integers(-4, 9, 6).tolist()) for i in range(400)]
    rows += [(i, 1 + i % 2, rows[0][2]) for i in range(400, 450)]  # copies of one vector, so that scores tie
    rows.append((460, 9, rows[1][2]))  # the only one of its label
    odd = [(470, None, rows[2][2]), (480, 1, None)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], "vec_id long, label int, vector array<long>, block string")
    mined = hard_negatives.mine_negatives(table, F.col("vec_id") % 20 == 0, block_rows=block_rows, block_anchors=7)
    got = sorted(tuple(row) for row in mined.collect())
    assert got == _brute_force(rows, 20) and len(got) > 500
    assert hard_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_whole_vectors_keep_labels_and_leave_out_what_is_not_finite(spark):
    rows = [(1, [0.5, -0.001], 3), (2, [float("nan"), 1.0], 3), (3, [None, 1.0], 3), (4, None, 3), (5, [float("inf"), 0.0], 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert [tuple(row) for row in vector_search.whole_vectors(table, others=["label"]).collect()] == [(1, 3, [128, -1])]
