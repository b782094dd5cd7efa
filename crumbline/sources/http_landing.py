"""Land documents fetched over HTTP (or file://) from a table of URLs.

Fetching is per-URL I/O, so it runs in ``mapInPandas`` over URLs spread
across tasks; the bodies are written to Parquet once, so later jobs read
them without fetching again.  An error status fails the job.
"""

from __future__ import annotations

import sys
import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def fetch_body(url: str, timeout: float = 60.0) -> tuple[int, str]:
    """GET one URL; urllib raises on an HTTP error status."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None) or 200
        if status >= 400:
            raise RuntimeError(f"{url} answered {status}")
        charset = resp.headers.get_content_charset() or "utf-8"
        return status, resp.read().decode(charset)


def fetch_payloads(urls: DataFrame, url_col: str = "url", keys: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """``keys..., url, status, body`` for every row of ``urls`` (fetched lazily, on the executors)."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = urls.sparkSession
    n = tasks or spark.sparkContext.defaultParallelism
    key_fields = [urls.schema[k] for k in keys]
    out_schema = T.StructType(
        key_fields + [T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())]
    )
    cols = [f.name for f in out_schema.fields]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rec in batch.to_dict("records"):  # one body at a time, since each may be large
                status, body = fetch_body(rec[url_col])
                yield pd.DataFrame([{**{k: rec[k] for k in keys}, "url": rec[url_col], "status": status, "body": body}], columns=cols)

    return urls.select(*keys, url_col).repartition(n, url_col).mapInPandas(fetch, out_schema)


def land_payloads(spark: SparkSession, urls: DataFrame, target: str, url_col: str = "url", keys: Sequence[str] = ()) -> DataFrame:
    """Fetch every URL once, write the bodies to the new folder ``target`` and return the landed table.

    An existing ``target`` is an error: landed payloads are never replaced.
    """
    fetch_payloads(urls, url_col, keys).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
