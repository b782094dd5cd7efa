"""Money and loyalty-point expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value a decimal(10,2) price can hold.
MAX_PRICE = "99999999.99"

# Loyalty rules: points per currency unit, and the doubled rate earned on
# the bonus product and during a member's welcome week.
BASE_RATE = 10
BONUS_RATE = 20
# The product whose purchases earn the bonus rate, compared under the
# report collation (case, accents and trailing spaces ignored).
BONUS_PRODUCT = "Pão de Queijo un."


def cents_exact(col: Column | str) -> Column:
    """Minor units as text to an exact decimal amount (wide type, no rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.try_cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def cents_to_price(col: Column | str) -> Column:
    """Minor units as text to decimal(10,2); empty or unreadable text gives NULL."""
    return cents_exact(col).try_cast("decimal(10,2)")


def price_too_large(col: Column | str) -> Column:
    """True when the exact amount does not fit decimal(10,2)."""
    return cents_exact(col) > F.lit(MAX_PRICE).cast("decimal(38,2)")


def points_for(price: Column, is_bonus: Column, doubled: Column | None = None) -> Column:
    """Points for one sale: price x 20 when doubled or bonus, else price x 10.

    Rules are first-match and never stack.  A NULL price gives NULL, which
    sums as nothing.
    """
    rate = F.when(is_bonus, F.lit(BONUS_RATE)).otherwise(F.lit(BASE_RATE))
    if doubled is not None:
        rate = F.when(doubled, F.lit(BONUS_RATE)).otherwise(rate)
    return price * rate
