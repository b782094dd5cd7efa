"""Named jobs: one ``(spark, base_dir)`` function each, reading the raw tables in ``base_dir``.

Jobs over curated data share one curation per session and input folder:
the raw tables are curated once (sales ids are assigned over a
checkpointed copy) and every report reads those curated tables, the way a
team would publish the curated tables once and report from them.
"""

from __future__ import annotations

import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crumbline.plans import (
    admission, analytics, audits, dashboard, erasure, forecasting, identities, loading, membership,
    recommendations, reconciliation, recovery, refresh, reports, returning,
)
from crumbline.plans.curation import curate
from crumbline.plans.model import Model
from crumbline.session import scratch_path
from crumbline.sources import html_tables
from crumbline.tables import RawTables, read_raw

_models: dict[tuple[str, str], Model] = {}
_published: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def model_for(spark: SparkSession, base_dir: str) -> Model:
    """The curated model of ``base_dir`` for this session, built on first use."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    with _lock:
        found = _models.get(key)
        if found is None:
            found = Model(curate(RawTables.load(spark, base_dir)))
            _models[key] = found
        return found


def forget_models() -> None:
    """Drop cached curated models (for example after the raw tables change)."""
    with _lock:
        _models.clear()


# --- reports by customer name group -------------------------------------------

def customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spent per customer name group at current menu prices, by name."""
    return reports.customer_spend(model_for(spark, base_dir))


def visit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct calendar days with a sale, per customer name group."""
    return reports.visit_days(model_for(spark, base_dir))


def first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales made at *any* group's first purchase time (uncorrelated match)."""
    return reports.first_purchase(model_for(spark, base_dir))


def first_purchase_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale at its own name group's earliest purchase time."""
    return reports.first_purchase_per_customer(model_for(spark, base_dir))


def best_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most-sold product name group; a tie goes to the smaller name."""
    return reports.best_seller(model_for(spark, base_dir))


def favorite_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer group's most-bought product name groups, every tie kept."""
    return reports.favorite_products(model_for(spark, base_dir))


def loyalty_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points per customer name group: 10 per currency unit, 20 on the bonus product."""
    return reports.loyalty_points(model_for(spark, base_dir))


def top_customers_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customer name groups that spent most, ties at the cut kept."""
    return reports.top_customers_by_spend(model_for(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-selling product ids by number of sales, ties at the cut kept."""
    return reports.top_products(model_for(spark, base_dir))


def kpi_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: revenue, sales volume and the share of active customers who are members."""
    return reports.kpi_totals(model_for(spark, base_dir))


def order_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sale with customer, product and price; optional dashboard filters."""
    return reports.order_detail(model_for(spark, base_dir))


# --- purchases around membership ---------------------------------------------

def first_purchase_as_member(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name group, the earliest sale at or after any of the group's membership starts."""
    return membership.first_purchase_as_member(model_for(spark, base_dir))


def first_purchase_as_member_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member id, the earliest sale at or after their own earliest start."""
    return membership.first_purchase_as_member_by_id(model_for(spark, base_dir))


def last_purchase_before_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name group, the latest sale strictly before any of the group's starts."""
    return membership.last_purchase_before_membership(model_for(spark, base_dir))


def items_before_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name group, sale x membership pairs with the sale before the start."""
    return membership.items_before_membership(model_for(spark, base_dir))


def items_before_membership_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member id, the number of their sales before their earliest start."""
    return membership.items_before_membership_by_id(model_for(spark, base_dir))


def spend_before_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name group, the price summed over pairs with the sale before the start."""
    return membership.spend_before_membership(model_for(spark, base_dir))


def spend_before_membership_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member id, the price summed over their sales before their earliest start."""
    return membership.spend_before_membership_by_id(model_for(spark, base_dir))


def welcome_week_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points to the end of February 2025 over sale x membership pairs, doubled within 144 hours of a start."""
    return membership.welcome_week_points(model_for(spark, base_dir))


def welcome_week_points_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member id, points through 28 February 2025, doubled in the first seven calendar days."""
    return membership.welcome_week_points_calendar(model_for(spark, base_dir))


def spend_around_membership_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member id, sales and spend in the 30 days before and after their earliest start."""
    return membership.spend_around_membership_start(model_for(spark, base_dir))


def membership_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each membership with its length in days and the customer's purchases while in force."""
    return membership.membership_report(model_for(spark, base_dir))


def membership_status_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's membership status on 2026-01-01: active, former or never."""
    return membership.membership_status_snapshot(model_for(spark, base_dir))


def members_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and cumulative members per month of their earliest start, gaps filled."""
    return membership.members_by_month(model_for(spark, base_dir))


def lapsed_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members in force at the end of the data who have not bought for 30 days."""
    return membership.lapsed_members(model_for(spark, base_dir))


def membership_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one customer's memberships whose ``[start, end)`` periods share an instant."""
    return membership.membership_overlaps(model_for(spark, base_dir))


def membership_after_deletion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memberships that start after their customer was deleted."""
    return membership.membership_after_deletion(model_for(spark, base_dir))


# --- analytics by customer id --------------------------------------------------

def approx_daily_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per calendar date (HyperLogLog++)."""
    return analytics.approx_daily_distinct_customers(model_for(spark, base_dir))


def approx_customer_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of total spend per customer (NULL prices count as 0)."""
    return analytics.approx_customer_spend_quantiles(model_for(spark, base_dir))


def sample_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable Bernoulli sample of dated sales, with each sale's month."""
    return analytics.sample_sales_by_month(model_for(spark, base_dir))


def approx_product_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog++)."""
    return analytics.approx_product_reach(model_for(spark, base_dir))


def visit_gap_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and longest gap in days between consecutive visit dates, per customer."""
    return analytics.visit_gap_stats(model_for(spark, base_dir))


def visit_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive visit days per customer, and where the first such run starts."""
    return analytics.visit_streaks(model_for(spark, base_dir))


def product_pairs_same_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products bought in the same customer minute, with how many baskets hold both."""
    return analytics.product_pairs_same_visit(model_for(spark, base_dir))


def running_points_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points earned per customer and day, and the running balance through each day."""
    return analytics.running_points_balance(model_for(spark, base_dir))


def new_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose first dated purchase falls in each month."""
    return analytics.new_customers_by_month(model_for(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per first-purchase month cohort: active customers in each later month, and cohort size."""
    return analytics.cohort_retention(model_for(spark, base_dir))


def inactive_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active customers with no sale at all, and whether they hold a membership."""
    return analytics.inactive_customers(model_for(spark, base_dir))


def kpi_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar date: revenue, number of sales and distinct buying customers."""
    return analytics.kpi_daily(model_for(spark, base_dir))


def monthly_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales count and revenue per product per month."""
    return analytics.monthly_product_revenue(model_for(spark, base_dir))


def hourly_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales and revenue by ISO weekday (1 = Monday) and hour of day."""
    return analytics.hourly_sales_profile(model_for(spark, base_dir))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per buying customer."""
    return analytics.customer_profile(model_for(spark, base_dir))


def sales_to_deleted_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales history of deleted customers, including sales after the deletion time."""
    return analytics.sales_to_deleted_customers(model_for(spark, base_dir))


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, sales and distinct customers by month, product and buyer's membership, with every total."""
    m = model_for(spark, base_dir)
    return dashboard.dashboard_cube(m.sales, m.curated.products, m.memberships)


def forecast_product_demand(spark: SparkSession, base_dir: str, cutoff: date | None = None) -> DataFrame:
    """Expected and actual sales of each product on the 28 days after ``cutoff``, by default the last 28 with sales."""
    m = model_for(spark, base_dir)
    return forecasting.forecast_demand(m.sales, m.curated.products, cutoff)


def recommend_products(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` products that each active customer never bought, by what similar customers buy."""
    m = model_for(spark, base_dir)
    return recommendations.recommend_products(m.sales, m.curated.customers, k)


def predict_returning_customers(spark: SparkSession, base_dir: str, cutoff: date | None = None) -> DataFrame:
    """Each customer's chance of a sale on the 28 days after ``cutoff``, and whether there was one."""
    return returning.predict_returning(model_for(spark, base_dir).sales, cutoff)


# --- checks, quarantine and publishing ----------------------------------------

def enforce_load_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per (table, rule) for every curation rule, zeros included."""
    return loading.enforce_load_checks(model_for(spark, base_dir).curated)


def quarantined_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every examined source row that broke a rule, once per broken rule."""
    return loading.quarantined_rows(model_for(spark, base_dir).curated)


def curate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated products: first line per id, exact prices, stripped names, rules passed."""
    return model_for(spark, base_dir).curated.products


def curate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated customers: cleaned names, first record per id, delete flag and time, rules passed."""
    return model_for(spark, base_dir).curated.customers


def curate_memberships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated memberships: first record per id, wall-clock times, known customer."""
    return model_for(spark, base_dir).curated.memberships


def curate_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated sales with gap-free ids in page order."""
    return model_for(spark, base_dir).curated.sales_table


def load_bakery_tables(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Gate and publish; ``target`` defaults to a new folder under the checkpoint folder."""
    target = target or scratch_path(spark, "published")
    return loading.load_bakery_tables(spark, model_for(spark, base_dir).curated, target)


def load_with_quarantine(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish valid rows and the quarantine; ``target`` defaults as in :func:`load_bakery_tables`."""
    target = target or scratch_path(spark, "published")
    return loading.load_with_quarantine(spark, model_for(spark, base_dir).curated, target)


def load_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source row of the load as published, dropped as a repeat, or rejected; sales by page."""
    return reconciliation.load_reconciliation(RawTables.load(spark, base_dir), model_for(spark, base_dir).curated)


def unify_customer_identities(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish memberships and sales under surviving customer ids, and count them for each customer id."""
    target, sale_rows = target or scratch_path(spark, "unified"), read_raw(spark, base_dir, "sale_rows")
    return identities.publish_unified(spark, model_for(spark, base_dir).curated, sale_rows, target)


def erase_deleted_customers(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish the load, then put ids for the names of deleted customers in its customers and sales."""
    target = target or scratch_path(spark, "erased")
    if loading.latest_run(spark, target) is None:
        loading.load_with_quarantine(spark, model_for(spark, base_dir).curated, target)
    return erasure.erase_deleted_customers(spark, target)


def recover_rejected_sales(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Publish the load, then bring back sales rejected for a misspelt or shared name that fits one customer."""
    m, target = model_for(spark, base_dir), target or scratch_path(spark, "recovered")
    if loading.latest_run(spark, target) is None:
        loading.load_with_quarantine(spark, m.curated, target)
    return recovery.recover_rejected_sales(spark, m.curated, target)


def run_daily_refresh(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw tables and all arriving pages, publish them together and return the daily figures."""
    rows = html_tables.extract_sale_pages(read_raw(spark, base_dir, "sale_pages"))
    return refresh.run_daily_refresh(spark, model_for(spark, base_dir).curated, rows, target or scratch_path(spark, "refreshed"))


# --- audits ---------------------------------------------------------------------

def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids repeated within the product, customer and membership exports."""
    return audits.duplicate_key_report(RawTables.load(spark, base_dir))


def ambiguous_customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact customer names held by several ids, with the override that settles them."""
    return audits.ambiguous_customer_names(model_for(spark, base_dir))


def sale_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale names that miss exact lookup only by case or accents, with how often they occur."""
    return audits.sale_name_variants(RawTables.load(spark, base_dir), model_for(spark, base_dir))


def folded_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name groups that merge two or more distinct exact customer name spellings."""
    return audits.folded_name_collisions(model_for(spark, base_dir))


def shared_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product name groups used by several product ids, with their price range."""
    return audits.shared_product_names(model_for(spark, base_dir))


def relanded_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages landed more than once, in the sales history and in the arriving pages."""
    return audits.relanded_pages(read_raw(spark, base_dir, "sale_rows"), read_raw(spark, base_dir, "sale_pages"))


# --- arriving sales pages ---------------------------------------------------------

def extract_sale_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows of every landed page: ``page_id, row_pos, cliente, produto, data_da_venda, fetched_at``."""
    return html_tables.extract_sale_pages(read_raw(spark, base_dir, "sale_pages"))


def admit_arriving_sales(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Judge arriving rows and write admitted and rejected rows to separate folders."""
    rows = html_tables.extract_sale_pages(read_raw(spark, base_dir, "sale_pages")).persist()  # read for names and for rows
    judged = admission.admit_arriving_sales(rows, model_for(spark, base_dir).customers)
    target = target or scratch_path(spark, "admission")
    admission.write_admission(judged, target)
    rows.unpersist()
    _, run_dir = loading.latest_run(spark, target)
    return spark.read.parquet(f"{run_dir}/admitted").unionByName(spark.read.parquet(f"{run_dir}/rejected"))


def published_folder(spark: SparkSession, base_dir: str) -> str:
    """Where this session publishes the tables of ``base_dir`` that later jobs append to."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"))
    with _lock:
        return _published.setdefault(key, scratch_path(spark, "published"))


def append_sales_with_ids(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Append arriving sales that are admitted and pass all rules to the published sales; returns all that were appended.

    The curated tables are published to ``target`` first if nothing is there.
    """
    m = model_for(spark, base_dir)
    target = target or published_folder(spark, base_dir)
    if loading.latest_run(spark, target) is None:
        loading.load_with_quarantine(spark, m.curated, target)
    rows = html_tables.extract_sale_pages(read_raw(spark, base_dir, "sale_pages"))
    last = loading.read_published(spark, target, "sales").agg(F.max("sale_id")).first()[0] or 0
    admission.append_new_pages(rows, m.customers, m.curated.overrides, m.curated.products, target, last)
    return loading.read_appended_sales(spark, target)


def insert_pages_all_or_none(spark: SparkSession, base_dir: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Insert each arriving page whole, or not at all where one of its customers is unknown or deleted."""
    rows = html_tables.extract_sale_pages(read_raw(spark, base_dir, "sale_pages"))
    target = target or scratch_path(spark, "inserted")
    return admission.insert_pages(rows, model_for(spark, base_dir).customers, target, strict)


def late_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arriving rows whose sale time is more than 7 x 24 hours before their page landed."""
    return admission.late_sales_report(html_tables.extract_sale_pages(read_raw(spark, base_dir, "sale_pages")))
