"""Column expressions: white space, sale times, ISO wall-clock times, money."""

from decimal import Decimal
import datetime as dt

from pyspark.sql import functions as F

from crumbline.functions.money import cents_to_price, price_too_large
from crumbline.functions.text import null_sentinels, strip_space
from crumbline.functions.timeparse import day_first_sale_time, wallclock_timestamp


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first()["x"]


def test_strip_space_removes_unicode_white_space(spark):
    assert _one(spark, strip_space, " \t Ana  Maria \n") == "Ana  Maria"
    assert _one(spark, strip_space, " x　") == "x"
    assert _one(spark, strip_space, None) is None


def test_null_sentinels(spark):
    assert _one(spark, null_sentinels, "") is None
    assert _one(spark, null_sentinels, "None") is None
    assert _one(spark, null_sentinels, "nan") == "nan"


def test_sale_time_padding_and_calendar(spark):
    assert _one(spark, day_first_sale_time, "1/2/2025 as 9h05") == dt.datetime(2025, 2, 1, 9, 5)
    assert _one(spark, day_first_sale_time, "01/01/2025 as 13h00") == dt.datetime(2025, 1, 1, 13, 0)
    for bad in ("31/02/2025 as 09h00", "28/02/2025 as 24h00", "1/1/25 as 13h00", "", " 1/1/2025 as 13h00", "29/02/2023 as 10h00"):
        assert _one(spark, day_first_sale_time, bad) is None, bad
    assert _one(spark, day_first_sale_time, "29/02/2024 as 23h59") == dt.datetime(2024, 2, 29, 23, 59)


def test_sale_time_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        # 4 Nov 2018 00:30 did not exist in Sao Paulo (clocks jumped forward).
        assert _one(spark, day_first_sale_time, "4/11/2018 as 0h30") == dt.datetime(2018, 11, 4, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wallclock_drops_zone_without_conversion(spark):
    assert _one(spark, wallclock_timestamp, "2025-01-01T13:00:00-03:00") == dt.datetime(2025, 1, 1, 13, 0)
    assert _one(spark, wallclock_timestamp, "2024-06-30T18:20:00.000Z") == dt.datetime(2024, 6, 30, 18, 20)
    assert _one(spark, wallclock_timestamp, "2023-09-04 17:22:12") == dt.datetime(2023, 9, 4, 17, 22, 12)
    for bad in ("sem data", "", "31/13/2024", "2025", "2025-03", None):
        assert _one(spark, wallclock_timestamp, bad) is None


def test_cents_to_price_is_exact(spark):
    assert _one(spark, cents_to_price, "1060") == Decimal("10.60")
    assert _one(spark, cents_to_price, "") is None
    assert _one(spark, cents_to_price, "12000000000") is None
    assert _one(spark, price_too_large, "12000000000") is True
    assert _one(spark, price_too_large, "9999999999") is False
