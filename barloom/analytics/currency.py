"""Currency conversion for close prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.prices import TICKS_PER_UNIT, to_ticks
from barloom.operators.joins import join_as_of
from barloom.schema import KEY_COLUMNS
from barloom.workspace import materialize


def convert_currency(
    bars: DataFrame, pair: str, max_age_minutes: int = 60
) -> DataFrame:
    """Multiply other symbols' closes by the as-of close of ``pair``, within ``max_age_minutes``."""
    bars = materialize(bars.select(*KEY_COLUMNS, "close_price"))
    rates = bars.filter(F.col("symbol") == pair).select(
        F.col("bar_time").alias("rate_time"),
        F.col("close_price").alias("exchange_rate"),
    )
    closes = bars.filter(F.col("symbol") != pair)
    joined = join_as_of(
        closes, rates, "bar_time", "rate_time", max_age_minutes, spread_by="symbol"
    )
    converted = to_ticks("close_price") * to_ticks("exchange_rate") / TICKS_PER_UNIT**2
    return joined.select(
        *closes.columns, *rates.columns, converted.alias("converted_close")
    )
