"""Text cleaning and name comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation for comparing names the way the reports do: ignoring case,
# accents and trailing spaces (ICU root collation at primary strength).
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"

# Unicode's White_Space characters: spaces, tabs, newlines, no-break spaces
# and the other space separators.
_WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text unchanged.

    Plain ``trim`` only removes ASCII spaces, so tabs, newlines and
    no-break spaces would survive it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(_WHITE_SPACE))


def null_sentinels(col: Column | str, sentinels: tuple[str, ...] = ("", "None")) -> Column:
    """Turn whole-value sentinel strings into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*sentinels), c)


def fold_name(col: Column | str) -> Column:
    """The name under the report collation, for grouping and joining.

    Use it on dimension-sized inputs (distinct names); collated keys make
    aggregates sort-based, so large tables join to a precomputed binary
    group key instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, NAME_COLLATION)


def collapse_space(col: Column | str) -> Column:
    """Strip edge white space and collapse inner white-space runs to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(strip_space(c), r"(?U)\s+", " ")
