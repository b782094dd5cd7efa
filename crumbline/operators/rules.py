"""Data-quality rules evaluated as columns over the rows a curation examines.

Each curation step yields an *examined* DataFrame: one row per examined
source row, with a boolean column ``_rule_<name>`` per rule.  From it come
the valid rows, the quarantine rows (one per failed rule) and the
violation counts, so the three views can never disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_col(name: str) -> str:
    return f"_rule_{name}"


def with_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Attach one non-null boolean column per rule (True means the row fails)."""
    return df.withColumns({rule_col(n): F.coalesce(c, F.lit(False)) for n, c in rules.items()})


@dataclass(frozen=True)
class Checked:
    """Examined rows of one curated table with their rule flags."""

    table_name: str
    examined: DataFrame
    rules: tuple[str, ...]
    output_columns: tuple[str, ...]
    id_columns: tuple[str, ...]  # identify the source row: src_pos, or page_id and row_pos

    def failing_any(self) -> Column:
        cond = F.lit(False)
        for r in self.rules:
            cond = cond | F.col(rule_col(r))
        return cond

    def valid(self) -> DataFrame:
        return self.examined.where(~self.failing_any()).select(*self.output_columns)

    def quarantine(self) -> DataFrame:
        """One row per (examined row, failed rule) in the shared quarantine layout."""
        failed = F.filter(
            F.array(*[F.when(F.col(rule_col(r)), F.lit(r)) for r in self.rules]),
            lambda x: x.isNotNull(),
        )
        src_pos = F.col("src_pos") if "src_pos" in self.id_columns else F.lit(None).cast("long")
        page_id = F.col("page_id") if "page_id" in self.id_columns else F.lit(None).cast("long")
        row_pos = F.col("row_pos") if "row_pos" in self.id_columns else F.lit(None).cast("int")
        return self.examined.where(self.failing_any()).select(
            F.lit(self.table_name).alias("table_name"),
            src_pos.cast("long").alias("src_pos"),
            page_id.cast("long").alias("page_id"),
            row_pos.cast("int").alias("row_pos"),
            F.explode(failed).alias("rule"),
        )

    def counts(self) -> DataFrame:
        """One row per rule: ``(table_name, rule, violations, passed)``, zeros included."""
        agg = self.examined.agg(*[F.count_if(F.col(rule_col(r))).alias(r) for r in self.rules])
        stacked = agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations")) for r in self.rules])
            ).alias("s")
        )
        return stacked.select(
            F.lit(self.table_name).alias("table_name"),
            F.col("s.rule").alias("rule"),
            F.col("s.violations").alias("violations"),
            (F.col("s.violations") == 0).alias("passed"),
        )


def union_checked(parts: Sequence[Checked], view: str) -> DataFrame:
    """Union the ``counts`` or ``quarantine`` view of several checked tables."""
    frames = [getattr(p, view)() for p in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
