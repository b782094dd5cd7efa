"""The chance that a customer buys again within the coming 28 days.

Time is cut into spans of 28 days that end at the cutoff.  A customer's
history is one number with a bit per span with a purchase.  How often
customers returned after each pattern of six spans is counted over earlier
cutoffs, so no sale after the cutoff influences an estimate.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN_DAYS, SPANS = 28, 6
_OLDEST = 40  # purchases before this span count as one in it


def purchase_spans(sales: DataFrame, cutoff: date) -> DataFrame:
    """``customer_id`` and ``spans``: bit 0 stands for the 28 days after ``cutoff``, bit 1 for those up to it, and so on back."""
    days_ago = F.datediff(F.lit(cutoff), F.to_date("sold_at"))
    span = F.least(F.floor(days_ago / SPAN_DAYS) + 1, F.lit(_OLDEST)).cast("int")
    dated = sales.where(F.col("sold_at").isNotNull()).select("customer_id", span.alias("_span")).where("_span >= 0")
    return dated.groupBy("customer_id").agg(F.expr("bit_or(shiftleft(1L, _span))").alias("spans"))


def predict_returning(sales: DataFrame, cutoff: date | None = None, earlier_cutoffs: int = 6, weight: float = 20.0) -> DataFrame:
    """``customer_id, probability, returned`` for every customer with a sale dated ``cutoff`` or earlier.

    ``cutoff`` defaults to 28 days before the latest sale.  A pattern's share
    of returns counts as much as ``weight`` cases of its number of active
    spans, and that as much as ``weight`` cases of the plain share of active
    spans, so rare patterns get sound estimates, too.
    """
    if cutoff is None:
        latest = sales.agg(F.max(F.to_date("sold_at"))).first()[0]
        cutoff = (latest or date.today()) - timedelta(days=SPAN_DAYS)
    spans = purchase_spans(sales, cutoff)
    # All earlier cutoffs in one pass: at most 64 rows come out of each task.
    shifts = spans.select("spans", F.explode(F.sequence(F.lit(1), F.lit(earlier_cutoffs))).alias("ago"))
    known = F.expr("shiftright(spans, ago + 1)")
    past = shifts.where(known > 0).groupBy(known.bitwiseAND((1 << SPANS) - 1).alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.expr("shiftright(spans, ago) & 1")).alias("back")
    ).withColumn("active", F.bit_count("pattern"))
    by_active = past.groupBy("active").agg(F.sum("n").alias("_n"), F.sum("back").alias("_back"))
    share = (F.col("_back") + weight * F.col("active") / SPANS) / (F.col("_n") + weight)
    rates = past.join(by_active.select("active", share.alias("_share")), "active").select(
        "pattern", ((F.col("back") + weight * F.col("_share")) / (F.col("n") + weight)).alias("_rate")
    )
    recent = F.shiftright("spans", 1).bitwiseAND((1 << SPANS) - 1)
    now = spans.where(F.shiftright("spans", 1) > 0).withColumn("pattern", recent).join(rates, "pattern", "left")
    returned = F.col("spans").bitwiseAND(1) == 1
    return now.select("customer_id", F.coalesce("_rate", F.bit_count("pattern") / SPANS).alias("probability"), returned.alias("returned"))
