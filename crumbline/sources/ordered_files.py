"""Source positions for rows read from many files: file name order, then order in file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def number_across_files(df: DataFrame, file_col: str, pos_col: str, out_col: str = "src_pos") -> DataFrame:
    """Add a 1-based position over files sorted by name, then by ``pos_col`` inside each file.

    Only the per-file row counts (one row per file) go through a global
    running sum; adaptive execution broadcasts that table back when it is
    small (it is derived from the same rows, so a size check would read
    the files twice).
    """
    counts = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_file = F.row_number().over(Window.partitionBy(file_col).orderBy(pos_col))
    ranked = df.withColumn("_in_file", in_file)
    return ranked.join(offsets, file_col).withColumn(
        out_col, (F.col("_offset") + F.col("_in_file")).cast("long")
    ).drop("_offset", "_in_file")
