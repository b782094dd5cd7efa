"""Dashboard and behaviour analytics over curated sales, keyed by customer id.

Per-customer windows (visit gaps, streaks, running balances) run over
*distinct visit dates*, so a customer's window partition is bounded by the
number of days in the data, not by how many sales the customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.money import points_for
from crumbline.plans.model import Model

MONEY = "decimal(20,2)"
POINTS = "decimal(38,2)"

# Relative standard deviation for HyperLogLog++ distinct counts; about 1 %
# keeps the estimate within a few percent while the sketches stay small.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile sketches (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_customers(model: Model) -> DataFrame:
    """Estimated distinct buying customers per calendar date (HyperLogLog++)."""
    dated = model.sales.where(F.col("sold_at").isNotNull())
    return dated.groupBy(F.to_date("sold_at").alias("sale_date")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("approx_customers")
    )


def approx_product_reach(model: Model) -> DataFrame:
    """Estimated distinct customers per product (HyperLogLog++)."""
    return model.sales.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("approx_customers")
    )


def approx_customer_spend_quantiles(model: Model, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of total spend per customer (NULL prices count as 0)."""
    totals = model.priced_sales().groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)"))).alias("total")
    )
    q = totals.agg(F.percentile_approx("total", list(probabilities), QUANTILE_ACCURACY).alias("q"))
    rows = q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q"))).alias("z"))
    return rows.select(F.col("z.p").cast("double").alias("p"), F.col("z.q").cast(MONEY).alias("total_spent"))


def sample_sales_by_month(model: Model, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of dated sales, with each sale's month.

    Each sale is kept when a seeded 64-bit hash of its id falls below
    ``fraction``; the draw depends only on the id and the seed, so it is
    the same however the data is partitioned or re-read.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col("sale_id"), F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    dated = model.sales.where(F.col("sold_at").isNotNull())
    return dated.where(u < F.lit(fraction)).select(
        "sale_id", F.trunc(F.to_date("sold_at"), "month").alias("sale_month")
    )


def _visit_dates(model: Model) -> DataFrame:
    return model.sales.where(F.col("sold_at").isNotNull()).select(
        "customer_id", F.to_date("sold_at").alias("d")
    ).distinct()


def visit_gap_stats(model: Model) -> DataFrame:
    """Mean and longest gap in days between consecutive visit dates, per customer."""
    dates = _visit_dates(model)
    gaps = dates.withColumn("_gap", F.datediff("d", F.lag("d").over(Window.partitionBy("customer_id").orderBy("d"))))
    agg = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("d").alias("_first"),
        F.max("d").alias("_last"),
        F.max("_gap").alias("max_gap_days"),
    ).where(F.col("visit_days") >= 2)
    return agg.select(
        "customer_id",
        F.col("visit_days").cast("long").alias("visit_days"),
        (F.datediff("_last", "_first") / (F.col("visit_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def visit_streaks(model: Model) -> DataFrame:
    """Longest run of consecutive visit days per customer, and where the first such run starts."""
    dates = _visit_dates(model)
    island = F.date_sub("d", F.row_number().over(Window.partitionBy("customer_id").orderBy("d")).cast("int"))
    runs = dates.withColumn("_island", island).groupBy("customer_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("d").alias("_start")
    )
    best = runs.groupBy("customer_id").agg(F.min(F.struct((-F.col("_len")).alias("neg"), F.col("_start").alias("s"))).alias("b"))
    return best.select(
        "customer_id", (-F.col("b.neg")).cast("int").alias("longest_streak"), F.col("b.s").alias("streak_start")
    )


def product_pairs_same_visit(model: Model, min_baskets: int = 5) -> DataFrame:
    """Pairs of products bought in the same customer minute, with how many baskets hold both.

    Baskets are first reduced to their distinct product sets and identical
    sets are counted together, so pairs are generated once per distinct
    basket content (weighted by its count) rather than once per basket.
    Products found in fewer than ``min_baskets`` baskets can't be part of a
    pair that is, so they leave the baskets before any pair is formed.
    """
    bought = model.sales.where(F.col("sold_at").isNotNull()).select("customer_id", "sold_at", "product_id").distinct()
    frequent = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    baskets = (
        bought.join(frequent.select(F.col("product_id").alias("_frequent")), F.col("product_id") == F.col("_frequent"), "left_semi")
        .groupBy("customer_id", "sold_at")
        .agg(F.array_sort(F.collect_list("product_id")).alias("items"))
        .where(F.size("items") >= 2)
    )
    contents = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("w"))
    pairs = contents.select(
        F.explode(
            F.flatten(
                F.transform(
                    "items",
                    lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("pair"),
        "w",
    )
    counted = pairs.groupBy(F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b")).agg(
        F.sum("w").cast("long").alias("baskets")
    )
    return counted.where(F.col("baskets") >= min_baskets)


def running_points_balance(model: Model) -> DataFrame:
    """Points earned per customer and day, and the running balance through each day."""
    earned = F.coalesce(points_for(F.col("price"), F.col("is_bonus")), F.lit(0))
    daily = (
        model.priced_sales()
        .where(F.col("sold_at").isNotNull())
        .groupBy("customer_id", F.to_date("sold_at").alias("sale_date"))
        .agg(F.sum(earned).cast(POINTS).alias("day_points"))
    )
    upto = Window.partitionBy("customer_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("day_points").over(upto).cast(POINTS))


def _first_sale_month(model: Model) -> DataFrame:
    return (
        model.sales.groupBy("customer_id")
        .agg(F.min("sold_at").alias("_first"))
        .where(F.col("_first").isNotNull())
        .select("customer_id", F.trunc(F.to_date("_first"), "month").alias("cohort_month"))
    )


def new_customers_by_month(model: Model) -> DataFrame:
    """Customers whose first dated purchase falls in each month."""
    return _first_sale_month(model).groupBy(F.col("cohort_month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("new_customers")
    )


def cohort_retention(model: Model) -> DataFrame:
    """Per first-purchase month cohort: active customers in each later month, and cohort size."""
    cohorts = _first_sale_month(model)
    active = model.sales.where(F.col("sold_at").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("sold_at"), "month").alias("m")
    ).distinct()
    joined = active.join(cohorts, "customer_id").withColumn(
        "months_since", F.months_between("m", "cohort_month").cast("int")
    )
    counts = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).cast("long").alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return counts.join(sizes, "cohort_month")


def inactive_customers(model: Model) -> DataFrame:
    """Active customers with no sale at all, and whether they hold a membership."""
    buyers = model.sales.select("customer_id").distinct()
    members = model.memberships.select("customer_id").distinct().withColumn("_m", F.lit(True))
    idle = model.customers.where(F.col("is_deleted") == F.lit(False)).join(buyers, "customer_id", "left_anti")
    return idle.join(members, "customer_id", "left").select(
        "customer_id", "customer_name", F.coalesce("_m", F.lit(False)).alias("is_member")
    )


def kpi_daily(model: Model) -> DataFrame:
    """Per calendar date: revenue, number of sales and distinct buying customers."""
    dated = model.priced_sales().where(F.col("sold_at").isNotNull())
    return dated.groupBy(F.to_date("sold_at").alias("sale_date")).agg(
        F.sum("price").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("sales_volume"),
        F.count_distinct("customer_id").cast("long").alias("distinct_customers"),
    )


def monthly_product_revenue(model: Model) -> DataFrame:
    """Sales count and revenue per product per month."""
    dated = model.sales.where(F.col("sold_at").isNotNull())
    counts = dated.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("month"), "product_id").agg(
        F.count(F.lit(1)).cast("long").alias("sales_count")
    )
    priced = counts.join(model.products.select("product_id", "product_name", "price"), "product_id", "left")
    return priced.select(
        "month", "product_id", "product_name", "sales_count", (F.col("price") * F.col("sales_count")).cast(MONEY).alias("revenue")
    )


def hourly_sales_profile(model: Model) -> DataFrame:
    """Sales and revenue by ISO weekday (1 = Monday) and hour of day."""
    dated = model.priced_sales().where(F.col("sold_at").isNotNull())
    return dated.groupBy(
        (F.weekday("sold_at") + 1).cast("int").alias("weekday"), F.hour("sold_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).cast("long").alias("sales_count"), F.sum("price").cast(MONEY).alias("revenue"))


def customer_profile(model: Model) -> DataFrame:
    """One summary row per buying customer.

    Sales are first reduced to one row per (customer, product, day); the
    profile figures, the favourite product and the visit count all come
    from that much smaller table.
    """
    earned = points_for(F.col("price"), F.col("is_bonus"))
    cpd = (
        model.priced_sales()
        .groupBy("customer_id", "product_id", F.to_date("sold_at").alias("d"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("spend"),
            F.sum(earned).alias("pts"),
            F.min("sold_at").alias("first_sale"),
            F.max("sold_at").alias("last_sale"),
        )
    )
    base = cpd.groupBy("customer_id").agg(
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.sum("n").cast("long").alias("sales_count"),
        F.count_distinct("d").cast("long").alias("visit_days"),
        F.sum("spend").cast(MONEY).alias("total_spent"),
        F.sum("pts").cast(POINTS).alias("points"),
    )
    per_product = cpd.groupBy("customer_id", "product_id").agg(F.sum("n").alias("n"))
    favorite = per_product.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("product_id").alias("p"))).alias("f")
    ).select("customer_id", F.col("f.p").alias("favorite_product_id"))
    latest = model.latest_sale
    latest_date = F.to_date(F.lit(str(latest)).cast("timestamp_ntz")) if latest is not None else F.lit(None).cast("date")
    members = model.memberships.select("customer_id").distinct().withColumn("_m", F.lit(True))
    return model.with_names(base).join(favorite, "customer_id").join(members, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "first_sale",
        "last_sale",
        "sales_count",
        "visit_days",
        "total_spent",
        "points",
        "favorite_product_id",
        F.datediff(latest_date, F.to_date("last_sale")).cast("int").alias("days_since_last"),
        F.coalesce("_m", F.lit(False)).alias("is_member"),
    )


def sales_to_deleted_customers(model: Model) -> DataFrame:
    """Sales history of deleted customers, including sales after the deletion time."""
    deleted = model.customers.where(F.col("is_deleted")).select("customer_id", "customer_name", "deleted_at")
    sales = model.sales.select("customer_id", "sold_at").join(
        deleted.select("customer_id", "deleted_at"), "customer_id"
    )
    agg = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("sales_count"),
        F.count_if(F.col("sold_at") > F.col("deleted_at")).cast("long").alias("sales_after_deletion"),
        F.max("sold_at").alias("last_sale"),
    )
    return deleted.join(agg, "customer_id").select(
        "customer_id", "customer_name", "deleted_at", "sales_count", "sales_after_deletion", "last_sale"
    )
