"""Plan shape: no cartesian products, no Python outside page parsing, pushdown to the scan."""

from __future__ import annotations

import pytest

from crumbline import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAGE_JOBS = {"extract_sale_pages", "admit_arriving_sales", "append_sales_with_ids", "late_sales_report"}

REPORTS = [
    "customer_spend", "visit_days", "first_purchase", "first_purchase_per_customer", "best_seller", "favorite_products",
    "loyalty_points", "top_products", "kpi_totals", "order_detail", "first_purchase_as_member",
    "last_purchase_before_membership", "items_before_membership", "spend_before_membership", "welcome_week_points",
    "welcome_week_points_calendar", "spend_around_membership_start", "membership_report", "members_by_month",
    "membership_overlaps", "kpi_daily", "customer_profile", "product_pairs_same_visit", "running_points_balance",
    "cohort_retention", "visit_streaks", "enforce_load_checks", "quarantined_rows", "late_sales_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"
    if name not in PAGE_JOBS:
        for node in PYTHON_NODES:
            assert node not in plan, f"{name} runs Python ({node})"


def test_filter_and_projection_reach_the_raw_scan(spark, data_dir):
    from crumbline.tables import read_raw

    df = read_raw(spark, f"{data_dir}/sf0.001", "customer_records").where("id = 3").select("nome")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,3)]" in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<id:bigint,nome:string>"


def test_sales_are_deduplicated_without_sorting(spark):
    import scenario as sc
    from crumbline.plans.curation import check_sales, curate

    raw = sc.raw_tables(spark)
    curated = curate(raw)
    plan = _plan(check_sales(raw.sale_rows, curated.customers, curated.overrides, curated.products).examined)
    first = plan[plan.rindex("min("):]  # the aggregate next to the scan
    assert "HashAggregate" in plan and "SortAggregate" not in first


@pytest.mark.parametrize("keys", [("customer_name", "sold_at"), ("customer_id", "customer_name", "sold_at")])
def test_sales_are_counted_before_they_are_shuffled_by_customer(spark, data_dir, keys):
    counted = jobs.model_for(spark, f"{data_dir}/sf0.001").counted_sales(*keys)
    lines = _plan(counted).splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if f"Exchange hashpartitioning({keys[0]}" in line and "sold_at" in line]
    assert below and all("partial_count(1)" in line for line in below)


def test_sales_are_shuffled_once_for_copies_and_names(spark):
    import scenario as sc
    from crumbline.plans.curation import check_sales, curate

    raw = sc.raw_tables(spark)
    curated = curate(raw)
    examined = check_sales(raw.sale_rows, curated.customers, curated.overrides, curated.products).examined
    shuffles = [line for line in _plan(examined).splitlines() if "Exchange hashpartitioning" in line and "_slice" in line]
    assert len(shuffles) == 2, "one shuffle of the sales and one of the names"
    assert "InMemoryTableScan" not in _plan(curated.sales_checked.examined)


def test_sales_are_dealt_over_more_tasks_for_more_sales(spark, monkeypatch):
    import scenario as sc
    from crumbline.plans.curation import check_sales, curate

    monkeypatch.setattr("crumbline.session._TASK_ROWS", 1)
    raw = sc.raw_tables(spark)
    curated = curate(raw)
    checked = check_sales(raw.sale_rows, curated.customers, curated.overrides, curated.products)
    shuffles = [line for line in _plan(checked.examined).splitlines() if "Exchange hashpartitioning" in line and "_slice" in line]
    assert len(shuffles) == 2 and all(f", {len(sc.SALES)})" in line for line in shuffles)
    assert checked.valid().count() == 11


@pytest.mark.parametrize("name", ["items_before_membership_by_id", "favorite_products", "customer_profile"])
def test_sales_are_grouped_without_sorting(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    counting = [line for line in plan.splitlines() if "Aggregate(" in line and ("count(1)" in line or "sum(n#" in line)]
    assert counting and all("HashAggregate(" in line for line in counting)
