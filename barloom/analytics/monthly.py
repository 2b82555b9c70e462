"""Long-term analytics over monthly bars (one row per symbol and month)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.prices import percent_change
from barloom.operators.joins import HotKeys
from barloom.operators.ordering import with_preceding_total
from barloom.workspace import materialize


def compute_yearly_changes(monthly_bars: DataFrame) -> DataFrame:
    """Compute the year-over-year percent change between positive closes exactly 12 months apart."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prior_year_window = (
        Window.partitionBy("symbol").orderBy(month_index).rangeBetween(-12, -12)
    )
    closes = monthly_bars.filter(F.col("close_price") > 0)
    closes = closes.withColumn("earlier", F.max("close_price").over(prior_year_window))
    change = percent_change(F.col("earlier"), F.col("close_price")).alias(
        "yearly_change"
    )
    return closes.filter(F.col("earlier").isNotNull()).select(
        "symbol", "month_start", change
    )


def rank_by_momentum(monthly_bars: DataFrame) -> DataFrame:
    """Rank all symbols each month by their twelve-month change. Ties share a rank.

    A month contains every symbol, so this avoids sorting it in one partition. Distinct changes are
    counted and ranked in one-percent buckets, and the ranks are then joined back to the rows.
    """
    changes = materialize(compute_yearly_changes(monthly_bars))
    rank_keys = ["month_start", "yearly_change"]
    counts = changes.groupBy(*rank_keys).agg(F.count("*").alias("symbols"))
    ranked = with_preceding_total(
        counts,
        "ahead",
        amount=F.col("symbols"),
        keys=["month_start"],
        block=-F.floor("yearly_change"),
        order=F.desc("yearly_change"),
    )
    # Totals have one row per calendar month, so they are small enough to broadcast.
    totals = F.broadcast(
        counts.groupBy("month_start").agg(F.sum("symbols").alias("total"))
    )
    decile = F.call_function("div", F.col("ahead") * 10, F.col("total")) + 1
    ranks = ranked.join(totals, "month_start").select(
        *rank_keys,
        (F.col("ahead") + 1).alias("market_rank"),
        decile.cast("int").alias("decile"),
    )
    joined = HotKeys.find(changes, rank_keys).join(changes, ranks, spread_by="symbol")
    return joined.select("symbol", *rank_keys, "market_rank", "decile")


def pivot_monthly_changes(monthly_bars: DataFrame) -> DataFrame:
    """Pivot monthly open-to-close changes into ``m01`` to ``m12``, one row per symbol and year."""
    change = percent_change(F.col("open_price"), F.col("close_price"))
    changes = monthly_bars.withColumn("change", change)
    month_columns = [
        F.max(F.when(F.month("month_start") == month, F.col("change"))).alias(
            f"m{month:02d}"
        )
        for month in range(1, 13)
    ]
    return changes.groupBy("symbol", F.year("month_start").alias("calendar_year")).agg(
        F.count("*").cast("int").alias("month_count"), *month_columns
    )
