"""Arithmetic on four-decimal prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.schema import PERCENT_TYPE, PRICE_TYPE

TICKS_PER_UNIT = 10_000
_BILLION = 1_000_000_000


def percent_change(open_price: Column, close_price: Column) -> Column:
    """Return the percent change from open to close, or null if the open price is zero.

    The ratio is rounded before subtracting 100, so 200 to 199.99 gives 0.00 and not -0.01.
    """
    return (F.round(F.try_divide(close_price * 100, open_price), 2) - 100).cast(
        PERCENT_TYPE
    )


def to_ticks(price: Column | str) -> Column:
    """Convert a price to integer ticks of 0.0001, which are exact and cheaper than decimals."""
    price = F.col(price) if isinstance(price, str) else price
    return F.rint(price.cast("double") * TICKS_PER_UNIT).cast("bigint")


def from_ticks(ticks: Column) -> Column:
    """Convert integer ticks of 0.0001 back to a decimal price."""
    return (ticks.cast("decimal(9,0)") / TICKS_PER_UNIT).cast(PRICE_TYPE)


def price_ratio(price: Column | str, base: Column | str) -> Column:
    """Return ``price / base`` as the nearest double, so that equal ratios compare equal."""
    return F.try_divide(to_ticks(price), to_ticks(base))


def ratio_sort_key(ticks: Column, base_ticks: Column) -> Column:
    """Return an exact integer sort key for ratios ``0 < ticks / base_ticks <= 1``.

    Two ratios of nine-digit numbers can differ by as little as 1e-18, which is beyond double
    precision. Two steps of long division give those eighteen decimals within 64 bits.
    """
    scaled = ticks * _BILLION
    high_digits = F.call_function("div", scaled, base_ticks)
    low_digits = F.call_function("div", scaled % base_ticks * _BILLION, base_ticks)
    return high_digits * _BILLION + low_digits
