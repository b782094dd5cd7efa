"""Approximate and sampled jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from crumbline import jobs
from crumbline.plans import analytics


def _base(data_dir):
    return f"{data_dir}/sf0.01"


def test_daily_distinct_customers_within_bound(spark, data_dir):
    m = jobs.model_for(spark, _base(data_dir))
    approx = {r.sale_date: r.approx_customers for r in analytics.approx_daily_distinct_customers(m).collect()}
    exact = {
        r.d: r.n
        for r in m.sales.where("sold_at IS NOT NULL").groupBy(F.to_date("sold_at").alias("d")).agg(
            F.count_distinct("customer_id").alias("n")
        ).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= max(0.05 * exact[d], 2) for d in exact)


def test_product_reach_within_bound(spark, data_dir):
    m = jobs.model_for(spark, _base(data_dir))
    approx = {r.product_id: r.approx_customers for r in analytics.approx_product_reach(m).collect()}
    exact = {r.product_id: r.n for r in m.sales.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[p] - exact[p]) <= max(0.05 * exact[p], 2) for p in exact)


def test_spend_quantiles_rank_bound(spark, data_dir):
    m = jobs.model_for(spark, _base(data_dir))
    totals = sorted(
        r.t for r in m.priced_sales().groupBy("customer_id").agg(
            F.sum(F.coalesce("price", F.lit(0))).alias("t")
        ).collect()
    )
    n = len(totals)
    for r in analytics.approx_customer_spend_quantiles(m).collect():
        ranks = [i + 1 for i, t in enumerate(totals) if t == r.total_spent]
        assert ranks, r
        assert any(abs(k - r.p * n) <= 0.01 * n + 1 for k in ranks), (r, ranks[:3], n)


def test_monthly_sample_is_repeatable_and_sized(spark, data_dir):
    m = jobs.model_for(spark, _base(data_dir))
    a = analytics.sample_sales_by_month(m, seed=7)
    b = analytics.sample_sales_by_month(m, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    drawn = {r.sale_month: r.k for r in a.groupBy("sale_month").agg(F.count(F.lit(1)).alias("k")).collect()}
    per_month = m.sales.where("sold_at IS NOT NULL").groupBy(F.trunc(F.to_date("sold_at"), "month").alias("m")).count()
    for r in per_month.collect():
        k = drawn.get(r.m, 0)
        assert abs(k - 0.01 * r["count"]) <= 4 * math.sqrt(0.01 * r["count"]) + 2
    assert a.select("sale_id").distinct().count() == a.count()
