"""Properties: curation ignores input partitioning; the sale-time parser agrees with a direct check."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crumbline.functions.timeparse import day_first_sale_time
from crumbline.plans.curation import curate
from crumbline.tables import RawTables


def _repartitioned(raw: RawTables, n: int) -> RawTables:
    return RawTables(*(getattr(raw, f).repartition(n) for f in RawTables.__dataclass_fields__))


def test_curation_ignores_input_partitioning(spark, data_dir):
    raw = RawTables.load(spark, f"{data_dir}/sf0.001")
    a = curate(_repartitioned(raw, 3))
    b = curate(_repartitioned(raw, 13))
    for name in ("products", "customers", "memberships", "sales_table"):
        x, y = getattr(a, name), getattr(b, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name


def _expected(day: int, month: int, year: int, hour: int, minute: int) -> dt.datetime | None:
    try:
        return dt.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


field = st.integers(min_value=0, max_value=99)
pad = st.booleans()


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(field, field, st.integers(min_value=1000, max_value=9999), field, field, pad), min_size=300, max_size=300))
def test_sale_time_parser_matches_direct_check(spark, cases):
    texts, want = [], []
    for d, m, y, h, mi, padded in cases:
        fmt = "{:02d}" if padded else "{:d}"
        texts.append(f"{fmt.format(d)}/{fmt.format(m)}/{y} as {fmt.format(h)}h{fmt.format(mi)}")
        want.append(_expected(d, m, y, h, mi))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.x for r in df.select("i", day_first_sale_time(F.col("t")).alias("x")).collect()}
    assert [got[i] for i in range(len(texts))] == want
