"""Name groups: names equal ignoring case, accents and trailing spaces.

Reports group customer and product names under the ICU collation
``UNICODE_CI_AI_RTRIM``.  Grouping a large table directly by a collated key
makes Spark use sort-based aggregation on every row, so instead the
collation runs once over the *distinct* names (a dimension-sized input)
and produces a plain binary ``group_key`` (the group's smallest spelling
among all known names).  Large tables then aggregate by the exact name
first, join the small map, and re-aggregate by ``group_key`` with hash
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbline.functions.text import fold_name


def name_group_map(names: DataFrame, name_col: str) -> DataFrame:
    """Map each distinct non-null name to its group key.

    Returns ``(name, group_key)`` with one row per distinct exact name.
    """
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    folded = distinct.withColumn("_fold", fold_name("name"))
    keys = folded.groupBy("_fold").agg(F.min(F.col("name")).alias("group_key"))
    return folded.join(keys, "_fold").select("name", "group_key")


def name_matches(name_col: str, value: str) -> F.Column:
    """True when the name equals ``value`` under the report collation."""
    return fold_name(name_col) == fold_name(F.lit(value))
