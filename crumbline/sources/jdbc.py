"""Export curated tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(df: DataFrame) -> DataFrame:
    """Cast collated strings to plain strings; JDBC writers reject collated types."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> DataFrame:
    """Replace each database table with the DataFrame of the same name; return row counts read back.

    Money columns keep ``decimal(10,2)``; text becomes the dialect's plain
    character type.  Each table is written by the executors in parallel
    JDBC batches.
    """
    counts = []
    for name, df in tables.items():
        _plain(df).write.jdbc(url, name, mode="overwrite", properties=properties)
        n = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {name}) counted", properties=properties).first()[0]
        counts.append((name, int(n)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
