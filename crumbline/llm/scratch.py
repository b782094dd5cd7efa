"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crumbline.session import scratch_path


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again: computed once, whatever executors are lost."""
    folder = scratch_path(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
