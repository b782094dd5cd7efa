"""Keep-first de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that comes first in ``order_by`` order.

    NULL keys form one group, as in SQL ``GROUP BY``.  The row is chosen
    with ``min(struct(order..., rest...))`` so the work is an aggregate with
    a map-side partial step: a key holding a large share of all rows is
    reduced on every mapper before the shuffle instead of landing whole in
    one window task.  ``order_by`` must identify rows uniquely for the
    choice to be deterministic.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_first")
    kept = df.groupBy(*keys).agg(packed)
    return kept.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


_PAGE_ROWS = 1 << 32  # more rows than a page holds
_FEW_ROWS = 1 << 20  # more than nearly every page holds


def keep_first_place(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the smallest ``page_id, row_pos``; other columns are left out.

    The two numbers are packed into one, whose minimum fits a hash aggregate;
    the minimum of a struct would sort all rows.  Usual places fit 64 bits, and
    only the others need a decimal, which is far slower.
    """
    pack = lambda page_id, row_pos: page_id.cast("decimal(20,0)") * F.lit(_PAGE_ROWS) + row_pos
    page_id, row_pos = F.col("page_id"), F.col("row_pos")
    usual = page_id.between(0, (1 << 42) - 1) & row_pos.between(0, _FEW_ROWS - 1)
    first = df.groupBy(*keys).agg(
        F.min(F.when(usual, page_id * F.lit(_FEW_ROWS) + row_pos)).alias("_usual"),
        F.min(F.when(~usual, pack(page_id, row_pos))).alias("_other"),
    )
    first = first.withColumns({"page_id": F.shiftright("_usual", 20), "row_pos": F.col("_usual").bitwiseAND(F.lit(_FEW_ROWS - 1)).cast("int")})
    place = F.when(F.col("_other").isNotNull(), F.least("_other", pack(page_id, row_pos)))
    first = first.select(*keys, "page_id", "row_pos", place.alias("_place"))
    other_row = F.pmod("_place", F.lit(_PAGE_ROWS).cast("decimal(20,0)"))
    other_page = F.expr(f"(_place - pmod(_place, CAST({_PAGE_ROWS} AS DECIMAL(20,0)))) div {_PAGE_ROWS}")
    is_other = F.col("_place").isNotNull()
    return first.select(
        F.when(is_other, other_page).otherwise(page_id).cast("long").alias("page_id"),
        F.when(is_other, other_row.cast("int")).otherwise(row_pos).alias("row_pos"), *keys,
    )
