"""Invariants between jobs on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from crumbline import jobs


def _base(data_dir):
    return f"{data_dir}/sf0.001"


def test_quarantine_counts_equal_violations(spark, data_dir):
    base = _base(data_dir)
    q = {(r.table_name, r.rule): r["count"] for r in jobs.quarantined_rows(spark, base).groupBy("table_name", "rule").count().collect()}
    v = {(r.table_name, r.rule): r.violations for r in jobs.enforce_load_checks(spark, base).collect()}
    assert len(v) == 15
    assert {k: n for k, n in v.items() if n} == q


def test_spend_and_daily_figures_add_up_to_totals(spark, data_dir):
    base = _base(data_dir)
    totals = jobs.kpi_totals(spark, base).first()
    spend = jobs.customer_spend(spark, base).agg(F.sum("total_spent")).first()[0]
    assert spend == totals.revenue
    daily = jobs.kpi_daily(spark, base).agg(F.sum("sales_volume")).first()[0]
    undated = jobs.curate_sales(spark, base).where("sold_at IS NULL").count()
    assert daily + undated == totals.sales_volume


def test_every_extracted_row_gets_one_verdict(spark, data_dir):
    base = _base(data_dir)
    extracted = jobs.extract_sale_pages(spark, base)
    verdicts = jobs.admit_arriving_sales(spark, base)
    assert verdicts.count() == extracted.count() == verdicts.select("page_id", "row_pos").distinct().count()


def test_published_counts_equal_curated_counts(spark, data_dir):
    base = _base(data_dir)
    counts = {r.table_name: r.row_count for r in jobs.load_with_quarantine(spark, base).collect()}
    assert counts["products"] == jobs.curate_products(spark, base).count()
    assert counts["customers"] == jobs.curate_customers(spark, base).count()
    assert counts["memberships"] == jobs.curate_memberships(spark, base).count()
    assert counts["sales"] == jobs.curate_sales(spark, base).count()
    assert counts["quarantine"] == jobs.quarantined_rows(spark, base).count()
