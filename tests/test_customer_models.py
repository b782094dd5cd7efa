"""Recommendations against a plain version, and return estimates on days that they never saw (small rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from crumbline import jobs
from crumbline.plans import returning

SALES = "customer_id long, product_id long, sold_at timestamp_ntz"


def brute_force(sales, active):
    """Score of each product that an active customer never bought, pair by pair."""
    baskets, buyers = defaultdict(set), defaultdict(set)
    for customer, product in sales:
        baskets[customer].add(product)
        buyers[product].add(customer)
    alike = lambda a, b: len(buyers[a] & buyers[b]) / math.sqrt(len(buyers[a]) * len(buyers[b]))
    return {c: {p: s for p in buyers if p not in baskets[c] and (s := sum(alike(p, q) for q in baskets[c]))} for c in active & baskets.keys()}


def check_recommendations(rows, scores, k=10):
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.customer_id, r.rank)):
        got[r.customer_id].append(r)
    assert got.keys() == {c for c, found in scores.items() if found}
    for customer, found in got.items():
        assert [r.rank for r in found] == list(range(1, len(found) + 1)) and len({r.product_id for r in found}) == len(found)
        assert [r.score for r in found] == pytest.approx([scores[customer][r.product_id] for r in found])
        assert [r.score for r in found] == pytest.approx(sorted(scores[customer].values(), reverse=True)[:k])


def test_recommendations_of_the_sample_tables_equal_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    m = jobs.model_for(spark, base)
    bought = [(r.customer_id, r.product_id) for r in m.sales.select("customer_id", "product_id").collect()]
    active = {r.customer_id for r in m.curated.customers.where("NOT is_deleted").collect()}
    check_recommendations(jobs.recommend_products(spark, base).collect(), brute_force(bought, active))


def test_return_estimates_beat_the_share_of_active_spans(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    sales = [(r.customer_id, r.sold_at.date()) for r in jobs.model_for(spark, base).sales.where("sold_at IS NOT NULL").collect()]
    cutoff = max(day for _, day in sales) - dt.timedelta(days=28)
    spans, back = defaultdict(set), set()
    for customer, day in sales:
        if day > cutoff:
            back.add(customer)
        else:
            spans[customer].add((cutoff - day).days // 28)
    got = jobs.predict_returning_customers(spark, base).collect()
    assert {r.customer_id: r.returned for r in got} == {c: c in back for c in spans} and len(got) == len(spans)
    error = lambda estimate: sum((estimate(r) - r.returned) ** 2 for r in got) / len(got)
    assert error(lambda r: r.probability) < error(lambda r: len(spans[r.customer_id] & set(range(6))) / 6)


def test_later_sales_never_change_an_estimate(spark):
    cutoff = dt.date(2025, 6, 30)
    at = lambda days: dt.datetime(2025, 6, 30, 9) - dt.timedelta(days=days)
    earlier = [(c, 1, at(28 * span + c % 28)) for c in range(1, 60) for span in range(12) if (c * span) % 5 < 3] + [(99, 1, at(4000)), (98, 1, None)]
    later = [(c, 1, at(-days)) for c in range(1, 90, 2) for days in (1, 28, 29)] + [(2, 1, at(-29))]
    run = lambda rows: {r.customer_id: (r.probability, r.returned) for r in returning.predict_returning(spark.createDataFrame(rows, SALES), cutoff).collect()}
    alone, both = run(earlier), run(earlier + later)
    assert {c: p for c, (p, _) in alone.items()} == {c: p for c, (p, _) in both.items()} and set(alone) == {*range(1, 60), 99}
    assert all(0 <= p <= 1 for p, _ in alone.values()) and not any(r for _, r in alone.values())
    assert {c for c, (_, r) in both.items() if r} == set(range(1, 60, 2))
    assert returning.predict_returning(spark.createDataFrame([], SALES)).count() == 0
