"""Reports relating purchases to membership starts.

Two families:

* **By name group** (``first_purchase_as_member``, ...): a sale pairs
  with every membership of every customer in the sale's name group,
  deleted customers and ended memberships included, and pairs multiply.
  Instead of materialising the sale x membership pairs, the sales are
  aggregated per (group, minute) and merged with the membership starts in
  one time-ordered window per group; a running count of starts tells each
  sale how many memberships start before or after it.  A group's window
  partition holds at most one row per distinct sale minute plus its
  starts, however many sales the group has.
* **By customer id** (``..._by_id``): each member's own sales against the
  start of their earliest membership, a plain join to a per-customer
  dimension.

Both count sales per customer, minute and product (``n``) before any join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crumbline.functions.money import BASE_RATE, BONUS_RATE, points_for
from crumbline.functions.text import fold_name
from crumbline.functions.timeparse import micros_ntz
from crumbline.plans.model import Model

MONEY = "decimal(20,2)"
POINTS = "decimal(38,2)"
_HOUR_MICROS = 3_600_000_000


def _ts(value: str | datetime) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def _named(names: list[str], col: str) -> F.Column:
    """True when ``col`` equals one of ``names`` ignoring case, accents and trailing spaces."""
    return F.exists(F.array(*[F.lit(n) for n in names]), lambda x: fold_name(x) == fold_name(F.col(col)))


def _grouped_sales(model: Model) -> DataFrame:
    """Priced counts of sales per name, minute and product, with the name's ``group_key`` and ``shown_name``."""
    return model.counted_sales("customer_name", "sold_at").join(
        model.sale_names.select("customer_name", "group_key", "shown_name"), "customer_name"
    )


def first_purchase_as_member(model: Model) -> DataFrame:
    """Per name group, the earliest sale at or after any of the group's membership starts.

    A sale pairs with some membership when it is at or after the group's
    *earliest* start, so memberships reduce to one start per group first.
    Ties at the earliest time go to the smallest product name.
    """
    starts = model.member_starts.groupBy("group_key").agg(F.min("started_at").alias("_s"))
    hits = _grouped_sales(model).join(starts, "group_key").where(F.col("sold_at") >= F.col("_s"))
    best = hits.groupBy("shown_name").agg(F.min(F.struct("sold_at", "product_name")).alias("_b"))
    return best.select(F.col("shown_name").alias("customer_name"), "_b.sold_at", "_b.product_name")


def last_purchase_before_membership(model: Model) -> DataFrame:
    """Per name group, the latest sale strictly before any of the group's starts.

    Reduces memberships to the group's *latest* start; ties at the latest
    time go to the smallest product name.
    """
    starts = model.member_starts.groupBy("group_key").agg(F.max("started_at").alias("_s"))
    hits = _grouped_sales(model).join(starts, "group_key").where(F.col("sold_at") < F.col("_s"))
    latest = F.struct(
        (-micros_ntz("sold_at")).alias("_neg"), F.col("product_name").alias("_p"), F.col("sold_at").alias("_t")
    )
    best = hits.groupBy("shown_name").agg(F.min(latest).alias("_b"))
    return best.select(
        F.col("shown_name").alias("customer_name"), F.col("_b._t").alias("sold_at"), F.col("_b._p").alias("product_name")
    )


def _pair_events(model: Model, sales: DataFrame) -> DataFrame:
    """Per-(group, minute) sale aggregates merged with the group's membership starts.

    Returns rows ``(group_key, t, _micros, n, priced, spend, spend_bonus,
    spend_plain, mult, k)`` where sale rows carry ``mult = 0`` and start
    rows carry only ``mult``; ``k`` is the group's number of memberships.
    """
    starts = model.member_starts.groupBy("group_key", "started_at").agg(F.count(F.lit(1)).alias("mult"))
    totals = starts.groupBy("group_key").agg(F.sum("mult").alias("k"))
    groups = totals
    zero = F.lit(0).cast("decimal(20,2)")
    worth = F.col("price") * F.col("n")
    total = lambda value: F.coalesce(F.sum(value).cast("decimal(20,2)"), zero)
    sale_rows = (
        sales.where(F.col("sold_at").isNotNull())
        .join(groups, "group_key")
        .groupBy("group_key", "sold_at")
        .agg(
            F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("n"))), F.lit(0)).alias("priced"),
            total(worth).alias("spend"),
            total(F.when(F.col("is_bonus"), worth)).alias("spend_bonus"),
            total(F.when(~F.col("is_bonus"), worth)).alias("spend_plain"),
            F.sum("n").alias("n"),
        )
        .select("group_key", F.col("sold_at").alias("t"), "n", "priced", "spend", "spend_bonus", "spend_plain",
                F.lit(0).cast("long").alias("mult"))
    )
    start_rows = starts.select(
        "group_key", F.col("started_at").alias("t"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("priced"),
        zero.alias("spend"), zero.alias("spend_bonus"), zero.alias("spend_plain"), F.col("mult").cast("long").alias("mult"),
    )
    return sale_rows.unionByName(start_rows).join(groups, "group_key").withColumn("_micros", micros_ntz("t"))


def _before_membership_pairs(model: Model) -> DataFrame:
    """Per group: pairs (sale, membership) with ``sold_at < started_at``, counted and summed."""
    events = _pair_events(model, _grouped_sales(model))
    upto = Window.partitionBy("group_key").orderBy("_micros").rangeBetween(Window.unboundedPreceding, 0)
    with_later = events.withColumn("_later", F.col("k") - F.sum("mult").over(upto))
    sales_only = with_later.where(F.col("mult") == 0)
    return sales_only.groupBy("group_key").agg(
        F.sum(F.col("n") * F.col("_later")).alias("item_count"),
        F.sum(F.col("priced") * F.col("_later")).alias("_priced_pairs"),
        F.sum(F.col("spend") * F.col("_later")).alias("_spend"),
    ).where(F.col("item_count") > 0)


def items_before_membership(model: Model) -> DataFrame:
    """Per name group, sale x membership pairs with the sale before the start."""
    pairs = _before_membership_pairs(model).join(model.group_shown, "group_key")
    return pairs.select(F.col("shown_name").alias("customer_name"), F.col("item_count").cast("long").alias("item_count"))


def spend_before_membership(model: Model) -> DataFrame:
    """Per name group, the price summed over pairs with the sale before the start."""
    pairs = _before_membership_pairs(model).join(model.group_shown, "group_key")
    return pairs.select(
        F.col("shown_name").alias("customer_name"),
        F.when(F.col("_priced_pairs") > 0, F.col("_spend")).cast(MONEY).alias("total_spent"),
    )


def welcome_week_points(
    model: Model,
    cutoff: str = "2025-02-28 00:00:00",
    names: list[str] | None = None,
    window_hours: int = 144,
) -> DataFrame:
    """Points over sale x membership pairs with everything doubled in the welcome window.

    A pair earns 20 per unit when ``started_at <= sold_at <= started_at +
    144 hours``, else 20 on the bonus product, else 10.  Each start opens its
    window and closes it just after the last instant, so one running sum over
    time gives every sale the number of windows open; pairs never materialise.
    """
    sales = _grouped_sales(model).where(F.col("sold_at") <= _ts(cutoff))
    if names is not None:
        wanted = model.group_shown.where(_named(names, "shown_name")).select("group_key")
        sales = sales.join(wanted, "group_key", "left_semi")
    events = _pair_events(model, sales)
    change = lambda micros, step: F.struct(micros.alias("_at"), step.alias("_step"))
    after = F.col("_micros") + F.lit(window_hours * _HOUR_MICROS + 1)
    changes = F.when(F.col("mult") == 0, F.array(change(F.col("_micros"), F.col("mult")))).otherwise(
        F.array(change(F.col("_micros"), F.col("mult")), change(after, -F.col("mult")))
    )
    upto = Window.partitionBy("group_key").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    swept = events.select("*", F.inline(changes)).withColumn("_in", F.sum("_step").over(upto))
    sales_only = swept.where(F.col("_step") == 0)
    earned = (
        F.col("spend_bonus") * F.lit(BONUS_RATE) * F.col("k")
        + F.col("spend_plain") * (F.lit(BONUS_RATE) * F.col("_in") + F.lit(BASE_RATE) * (F.col("k") - F.col("_in")))
    )
    per_group = sales_only.groupBy("group_key").agg(
        F.sum(earned).alias("_points"), F.sum(F.col("priced") * F.col("k")).alias("_priced_pairs")
    )
    return per_group.join(model.group_shown, "group_key").select(
        F.col("shown_name").alias("customer_name"),
        F.when(F.col("_priced_pairs") > 0, F.col("_points")).cast(POINTS).alias("points"),
    )


# ---------------------------------------------------------------- by customer id


def _member_sales(model: Model) -> DataFrame:
    """Priced counts of members' sales with ``first_start``: the start of the earliest membership of that id."""
    return model.counted_sales("customer_id", "sold_at").join(model.first_start_by_id, "customer_id")


def first_purchase_as_member_by_id(model: Model) -> DataFrame:
    """Per member id, the earliest sale at or after their own earliest start."""
    hits = _member_sales(model).where(F.col("sold_at") >= F.col("first_start"))
    best = hits.groupBy("customer_id").agg(F.min(F.struct("sold_at", "product_name")).alias("_b"))
    return model.with_names(best).select("customer_id", "customer_name", "_b.sold_at", "_b.product_name")


def items_before_membership_by_id(model: Model) -> DataFrame:
    """Per member id, the number of their sales before their earliest start."""
    counted = model.sales.groupBy("customer_id", "sold_at").agg(F.count(F.lit(1)).alias("n"))
    hits = counted.join(model.first_start_by_id, "customer_id").where(F.col("sold_at") < F.col("first_start"))
    items = hits.groupBy("customer_id").agg(F.sum("n").alias("item_count"))
    return model.with_names(items).select("customer_id", "customer_name", "item_count")


def spend_before_membership_by_id(model: Model) -> DataFrame:
    """Per member id, the price summed over their sales before their earliest start."""
    hits = _member_sales(model).where(F.col("sold_at") < F.col("first_start"))
    spent = hits.groupBy("customer_id").agg(F.sum(F.col("price") * F.col("n")).cast(MONEY).alias("total_spent"))
    return model.with_names(spent).select("customer_id", "customer_name", "total_spent")


def welcome_week_points_calendar(
    model: Model,
    before: str = "2025-03-01 00:00:00",
    names: list[str] | None = None,
    days: int = 7,
) -> DataFrame:
    """Per member id, points with everything doubled in the first ``days`` calendar days.

    Day 0 is the calendar date of the earliest membership start; sales
    before it earn the normal rates.  Only sales before ``before`` count.
    """
    sales = _member_sales(model).where(F.col("sold_at") < _ts(before))
    if names is not None:
        sales = sales.join(model.customers.where(_named(names, "customer_name")), "customer_id", "left_semi")
    offset = F.datediff(F.to_date("sold_at"), F.to_date("first_start"))
    doubled = (offset >= 0) & (offset <= days - 1)
    earned = points_for(F.col("price"), F.col("is_bonus"), doubled)
    points = sales.groupBy("customer_id").agg(F.sum(earned * F.col("n")).cast(POINTS).alias("points"))
    return model.with_names(points).select("customer_id", "customer_name", "points")


def spend_around_membership_start(model: Model, days: int = 30) -> DataFrame:
    """Per member id, sales and spend in the ``days`` before and after their earliest start."""
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    s = F.col("first_start")
    near = _member_sales(model).where((F.col("sold_at") >= s - span) & (F.col("sold_at") < s + span))
    before, worth = F.col("sold_at") < s, F.col("price") * F.col("n")
    zero = F.lit(0).cast(MONEY)
    agg = near.groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("n"))).alias("sales_before"),
        F.sum(F.when(before, worth)).alias("spend_before"),
        F.sum(F.when(~before, F.col("n"))).alias("sales_after"),
        F.sum(F.when(~before, worth)).alias("spend_after"),
    )
    return model.first_start_by_id.join(agg, "customer_id", "left").select(
        "customer_id",
        F.col("first_start").alias("started_at"),
        F.coalesce("sales_before", F.lit(0)).cast("long").alias("sales_before"),
        F.coalesce(F.col("spend_before").cast(MONEY), zero).alias("spend_before"),
        F.coalesce("sales_after", F.lit(0)).cast("long").alias("sales_after"),
        F.coalesce(F.col("spend_after").cast(MONEY), zero).alias("spend_after"),
    )


def membership_report(model: Model) -> DataFrame:
    """Each membership with its length in days and the customer's purchases while in force.

    Sales join memberships on the customer id with the validity period as a
    residual condition; each sale meets only its own customer's few
    memberships.
    """
    m = model.memberships
    sales = model.counted_sales("customer_id", "sold_at").select("customer_id", "sold_at", "price", "n")
    inside = (
        sales.join(m.select("membership_id", "customer_id", "started_at", "ended_at"), "customer_id")
        .where((F.col("sold_at") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("sold_at") < F.col("ended_at"))))
        .groupBy("membership_id")
        .agg(F.sum("n").alias("sales_count"), F.sum(F.col("price") * F.col("n")).alias("spend"))
    )
    duration = ((micros_ntz("ended_at") - micros_ntz("started_at")) / F.lit(86_400_000_000)).cast("int")
    return m.join(inside, "membership_id", "left").select(
        "membership_id",
        "customer_id",
        "started_at",
        "ended_at",
        duration.alias("duration_days"),
        F.coalesce("sales_count", F.lit(0)).cast("long").alias("sales_count"),
        F.coalesce(F.col("spend").cast(MONEY), F.lit(0).cast(MONEY)).alias("spend"),
    )


def membership_status_snapshot(model: Model, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Every customer's membership status at ``as_of``: active, former or never."""
    t = _ts(as_of)
    started = F.col("started_at") <= t
    in_force = started & (F.col("ended_at").isNull() | (t < F.col("ended_at")))
    per_customer = model.memberships.groupBy("customer_id").agg(
        F.bool_or(in_force).alias("_active"), F.bool_or(started).alias("_started")
    )
    joined = model.customers.join(per_customer, "customer_id", "left")
    status = F.when(F.coalesce("_active", F.lit(False)), F.lit("active")).when(
        F.coalesce("_started", F.lit(False)), F.lit("former")
    ).otherwise(F.lit("never"))
    return joined.select("customer_id", "is_deleted", status.alias("status"))


def members_by_month(model: Model) -> DataFrame:
    """New and cumulative members per month of their earliest start, gaps filled.

    The month calendar is generated from the first and last month with a
    ``sequence``; the running total is a window over that calendar, whose
    length is the number of months, not the number of members.
    """
    months = model.first_start_by_id.select(F.trunc(F.to_date("first_start"), "month").alias("month"))
    counts = months.groupBy("month").agg(F.count(F.lit(1)).alias("new_members"))
    bounds = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(counts, "month", "left").select(
        "month", F.coalesce("new_members", F.lit(0)).cast("long").alias("new_members")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("cumulative_members", F.sum("new_members").over(running).cast("long"))


def lapsed_members(model: Model, days: int = 30) -> DataFrame:
    """Members in force at the end of the data who have not bought for ``days`` days."""
    as_of = model.latest_sale
    if as_of is None:
        return model.customers.limit(0).select(
            "customer_id", F.lit(None).cast("timestamp_ntz").alias("last_sale"), F.lit(None).cast("int").alias("days_since")
        )
    t = _ts(as_of)
    members = (
        model.memberships.where((F.col("started_at") <= t) & (F.col("ended_at").isNull() | (t < F.col("ended_at"))))
        .select("customer_id")
        .distinct()
    )
    last = model.sales.groupBy("customer_id").agg(F.max("sold_at").alias("last_sale"))
    joined = members.join(last, "customer_id", "left")
    lapsed = joined.where(F.col("last_sale").isNull() | (F.col("last_sale") < t - F.expr(f"INTERVAL {int(days)} DAYS")))
    return lapsed.select(
        "customer_id", "last_sale", F.datediff(F.to_date(t), F.to_date("last_sale")).cast("int").alias("days_since")
    )


def membership_after_deletion(model: Model) -> DataFrame:
    """Memberships that start after their customer was deleted."""
    deleted = model.customers.where(F.col("is_deleted") & F.col("deleted_at").isNotNull()).select(
        "customer_id", "deleted_at"
    )
    return model.memberships.join(deleted, "customer_id").where(F.col("started_at") > F.col("deleted_at")).select(
        "membership_id", "customer_id", "started_at", "deleted_at"
    )


def membership_overlaps(model: Model) -> DataFrame:
    """Pairs of one customer's memberships whose ``[start, end)`` periods share an instant.

    An interval join: each membership is listed in every month it covers
    (open ends run to the last start in the data), and the later-starting
    membership of a pair is listed once, in the month it starts.  Pairs
    are only formed between memberships that share that month, then checked
    exactly, so no customer's memberships are paired all against all.
    """
    m = model.memberships.where(F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at")))
    last_start = m.agg(F.max("started_at").alias("x")).first()["x"]
    if last_start is None:
        return model.memberships.limit(0).select(
            "customer_id", F.col("membership_id").alias("membership_id_a"), F.col("membership_id").alias("membership_id_b")
        )
    horizon = _ts(last_start)
    first_month = F.trunc(F.to_date("started_at"), "month")
    covered_to = F.least(F.coalesce(F.col("ended_at"), horizon), horizon)
    last_month = F.trunc(F.to_date(covered_to), "month")
    earlier = m.select(
        "customer_id",
        F.col("membership_id").alias("id_a"),
        F.col("started_at").alias("s_a"),
        F.col("ended_at").alias("e_a"),
        F.explode(F.sequence(first_month, F.greatest(first_month, last_month), F.expr("INTERVAL 1 MONTH"))).alias("bucket"),
    )
    later = m.select(
        "customer_id",
        F.col("membership_id").alias("id_b"),
        F.col("started_at").alias("s_b"),
        first_month.alias("bucket"),
    )
    pairs = earlier.join(later, ["customer_id", "bucket"]).where(
        ((F.col("s_a") < F.col("s_b")) | ((F.col("s_a") == F.col("s_b")) & (F.col("id_a") < F.col("id_b"))))
        & (F.col("e_a").isNull() | (F.col("s_b") < F.col("e_a")))
    )
    return pairs.select(
        "customer_id",
        F.least("id_a", "id_b").alias("membership_id_a"),
        F.greatest("id_a", "id_b").alias("membership_id_b"),
    )
