"""Compare a Spark job with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

RAW_TABLES = ("menu_rows", "customer_records", "membership_records", "identity_overrides", "sale_rows", "sale_pages")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(spark_df, base_dir: str, sql: str) -> tuple[bool, str]:
    """Multiset comparison of rows, columns matched by name."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(base_dir, sql)
    if sorted(dcols) != sorted(cols):
        return False, f"columns differ: spark {cols} vs sql {dcols}"
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in drows]
    g, w = Counter(got), Counter(want)
    if g == w:
        return True, f"{len(got)} rows match"
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return False, f"spark {len(got)} vs sql {len(want)} rows; only in spark {extra}; only in sql {missing}"
