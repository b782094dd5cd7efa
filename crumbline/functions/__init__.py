"""Column expressions: all built-in Spark functions, evaluated JVM-side."""

from crumbline.functions.money import cents_to_price, points_for
from crumbline.functions.text import fold_name, null_sentinels, strip_space
from crumbline.functions.timeparse import day_first_sale_time, micros_ntz, wallclock_timestamp

__all__ = [
    "cents_to_price",
    "day_first_sale_time",
    "fold_name",
    "micros_ntz",
    "null_sentinels",
    "points_for",
    "strip_space",
    "wallclock_timestamp",
]
