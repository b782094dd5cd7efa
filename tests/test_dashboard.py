"""The dashboard cube against a plain count over every combination (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from decimal import Decimal

from crumbline import jobs

T = dt.datetime
MEMBERSHIPS = [  # overlapping, adjacent, open, and one that ends before it starts
    (1, 1, T(2025, 1, 10), T(2025, 1, 20)), (2, 1, T(2025, 1, 15), T(2025, 2, 5)), (3, 1, T(2025, 2, 5), T(2025, 2, 6)),
    (4, 2, T(2025, 1, 31), None), (5, 2, T(2025, 2, 1), T(2025, 2, 2)), (6, 3, T(2025, 2, 1), T(2025, 1, 1)),
]
SALES = [
    (1, 1, 1, T(2025, 1, 9, 23)), (2, 1, 1, T(2025, 1, 16)), (3, 1, 2, T(2025, 1, 16)), (4, 1, 2, T(2025, 2, 5)), (5, 1, 1, T(2025, 2, 6)),
    (6, 2, 1, T(2025, 2, 1, 12)), (7, 2, 1, T(2025, 2, 1, 12)), (8, 2, 3, T(2025, 1, 30)), (9, 3, 3, T(2025, 1, 15)), (10, 3, 1, None),
    (11, 1, 3, None),
]
PRICES = {1: Decimal("4.50"), 2: Decimal("6.00"), 3: None}


def brute_force(sales, prices, memberships):
    """The cube row by row: every sale under all eight of its combinations."""
    cells = {}
    for customer, product, at in sales:
        member = at is not None and any(c == customer and s <= at and (e is None or at < e) for c, s, e in memberships)
        month = at.date().replace(day=1) if at is not None else None
        for months, products, buyers in itertools.product((False, True), repeat=3):
            key = (months, None if months else month, None if products else product, None if buyers else "member" if member else "other")
            cells.setdefault(key, []).append((prices.get(product), customer))
    out = {}
    for key, found in cells.items():
        known = [price for price, _ in found if price is not None]
        out[key] = (sum(known) if known else None, len(found), len({customer for _, customer in found}))
    return out


def _cube(frame):
    rows = frame.collect()
    cells = {tuple(row)[:4]: tuple(row)[4:] for row in rows}
    assert len(cells) == len(rows)
    return cells


def test_cube_of_the_sample_tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    model = jobs.model_for(spark, base)
    rows = lambda frame, *names: [tuple(row) for row in frame.select(*names).collect()]
    want = brute_force(
        rows(model.sales, "customer_id", "product_id", "sold_at"), dict(rows(model.products, "product_id", "price")),
        rows(model.memberships, "customer_id", "started_at", "ended_at"),
    )
    assert _cube(jobs.dashboard_cube(spark, base)) == want
