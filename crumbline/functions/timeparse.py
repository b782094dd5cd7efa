"""Timestamp parsing into zone-less wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale time after replacing " as " by a space and "h" by a colon:
# day/month/year hour:minute, one- or two-digit day, month, hour, minute.
_SALE_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"

# The usual spelling, all fields padded; year 0000 doesn't exist.
_PADDED_TIME = r"^[0-9]{2}/[0-9]{2}/[1-9][0-9]{3} as [0-9]{2}h[0-9]{2}\z"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _normalise_sale_text(c: Column) -> Column:
    return F.replace(F.replace(c, F.lit(" as "), F.lit(" ")), F.lit("h"), F.lit(":"))


def day_first_sale_time(col: Column | str) -> Column:
    """Parse ``dd/MM/yyyy as HHhmm`` (padding optional) to TIMESTAMP_NTZ.

    The shape is checked with a regular expression; the calendar check
    (no 31 February, hours below 24) comes from a strict pattern parse.
    The text is parsed as a UTC instant and turned back into a wall-clock
    value from its epoch offset, so the result never depends on the
    session time zone or its daylight-saving gaps.  Fully padded text has its
    fields at fixed places and is cast directly, which takes half the time.
    Returns NULL for
    unreadable or impossible text; pair it with
    :func:`sale_time_unreadable` to tell those apart from a missing value.
    """
    c = _col(col)
    text = _normalise_sale_text(c)
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("d/M/yyyy H:m Z"))
    wallclock = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))
    part = lambda start, length: F.substring(c, start, length)
    iso = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), F.lit(" "), part(15, 2), F.lit(":"), part(18, 2))
    return F.when(c.rlike(_PADDED_TIME), iso.try_cast("timestamp_ntz")).when(text.rlike(_SALE_TIME), wallclock)


def sale_time_unreadable(col: Column | str) -> Column:
    """True when the sale time text is present but does not parse."""
    c = _col(col)
    return c.isNotNull() & day_first_sale_time(c).isNull()


def wallclock_timestamp(col: Column | str) -> Column:
    """ISO-8601 text to TIMESTAMP_NTZ keeping the written wall-clock time.

    Accepts ``T`` or a space between date and time, with or without a
    ``Z`` or numeric offset; the zone is dropped without conversion, so
    ``10:00-03:00`` gives ``10:00``.  Unreadable text gives NULL, and so does
    a year or a month alone.
    """
    c = _col(col)
    return F.when(c.rlike(r"^\s*\d{4}-\d{1,2}-\d"), c.try_cast("timestamp_ntz"))


def micros_ntz(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(col))
