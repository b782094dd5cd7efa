"""How many of each product will sell on each of the coming days.

A product's level is its mean daily sales over recent weeks.  How days of the
week differ, and how sales grow, is the same for all products and learned from
all of them together: a single product sells too few items on eight Fridays
to tell its own Friday from chance.  All of it is fitted by aggregates over
daily counts, one small row per product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL_DAYS = 112
TREND_DAYS = 364
HORIZON = 28


def daily_counts(sales: DataFrame) -> DataFrame:
    """``product_id, sale_date, items`` for every product and date with sales; sales without a time are left out."""
    dated = sales.where("sold_at IS NOT NULL")
    return dated.groupBy("product_id", F.to_date("sold_at").alias("sale_date")).agg(F.count(F.lit(1)).alias("items"))


def seasonal_factors(daily: DataFrame, cutoff: dt.date, level_days: int = LEVEL_DAYS, trend_days: int = TREND_DAYS, horizon: int = HORIZON) -> DataFrame:
    """``sale_date, factor`` for each of the ``horizon`` dates after ``cutoff``: expected sales as a multiple of the recent level.

    The factor is the weekday's share of an average day, times the growth from
    the middle of the level's days to the date along a straight line.  Both
    come from the last ``trend_days``, days without sales included.
    """
    last = F.lit(cutoff)
    known = daily.where((F.col("sale_date") <= last) & (F.col("sale_date") > F.date_sub(last, trend_days)))
    opened = F.least(F.greatest(daily.select(F.min("sale_date")).scalar(), F.date_sub(last, trend_days - 1)), last)
    dates = daily.sparkSession.range(1).select(F.explode(F.sequence(opened, F.date_add(last, horizon))).alias("sale_date"))
    totals = dates.join(known.groupBy("sale_date").agg(F.sum("items").alias("items")), "sale_date", "left").select(
        "sale_date", F.weekday("sale_date").alias("weekday"), F.datediff("sale_date", last).alias("day"),
        F.when(F.col("sale_date") <= last, F.coalesce("items", F.lit(0))).alias("items"),
    )
    # At most trend_days + horizon rows, so windows over all of them are small.
    everything, same_day = Window.partitionBy(F.lit(0)), Window.partitionBy("weekday")
    mean, slope = F.avg("items").over(everything), F.regr_slope("items", "day").over(everything)
    middle = F.avg(F.when(F.col("items").isNotNull(), F.col("day"))).over(everything)
    at = lambda day: mean + slope * (day - middle)
    level_day = F.greatest(F.lit(-(level_days - 1) / 2), F.min("day").over(everything) / 2)
    factors = totals.withColumns({
        "share": F.try_divide(F.avg("items").over(same_day), mean),
        "growth": F.try_divide(at(F.col("day")), F.greatest(at(level_day), mean / 4)),
    })
    # A line through few or falling days may leave any sensible range.
    growth = F.least(F.greatest("growth", F.lit(0.5)), F.lit(2.0))
    return factors.where("day > 0").select("sale_date", (F.coalesce("share", F.lit(1.0)) * F.coalesce(growth, F.lit(1.0))).alias("factor"))


def forecast_demand(sales: DataFrame, products: DataFrame, cutoff: dt.date | None = None, horizon: int = HORIZON) -> DataFrame:
    """``product_id, sale_date, forecast, actual_items`` for every product and each of the ``horizon`` dates after ``cutoff``.

    Only sales up to ``cutoff`` count for the forecast; by default it lies so
    that the last ``horizon`` dates can be compared with what happened.
    Products without recent sales are expected to sell none.  Without any
    dated sale and without ``cutoff`` the result is empty.
    """
    daily = daily_counts(sales).persist()
    if cutoff is None:
        latest = daily.agg(F.max("sale_date")).first()[0]
        if latest is None:
            return products.limit(0).select("product_id", F.current_date().alias("sale_date"), F.lit(0.0).alias("forecast"), F.lit(0).cast("long").alias("actual_items"))
        cutoff = latest - dt.timedelta(days=horizon)
    last = F.lit(cutoff)
    recent = daily.where((F.col("sale_date") <= last) & (F.col("sale_date") > F.date_sub(last, LEVEL_DAYS)))
    first = F.greatest(daily.select(F.min("sale_date")).scalar(), F.date_sub(last, LEVEL_DAYS - 1))
    n_days = F.greatest(F.datediff(last, first) + 1, F.lit(1))
    levels = recent.groupBy("product_id").agg(F.sum("items").alias("sold")).select("product_id", (F.col("sold") / n_days).alias("level"))
    factors = seasonal_factors(daily, cutoff, horizon=horizon)
    calendar = factors.agg(F.collect_list(F.struct("sale_date", "factor"))).scalar()
    days = products.select("product_id", F.inline(calendar))
    actual = daily.where(F.col("sale_date") > last)
    return days.join(levels, "product_id", "left").join(actual, ["product_id", "sale_date"], "left").select(
        "product_id", "sale_date", (F.coalesce("level", F.lit(0.0)) * F.col("factor")).alias("forecast"),
        F.coalesce("items", F.lit(0)).cast("long").alias("actual_items"),
    )
