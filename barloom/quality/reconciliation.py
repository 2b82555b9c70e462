"""Reconciliation checks: raw vs. deduplicated, store vs. store, and monthly vs. intraday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import day_of
from barloom.operators.daily import daily_closes, with_trade_date
from barloom.operators.dedup import bar_key_columns, has_key, newest
from barloom.schema import KEY_COLUMNS, VALUE_COLUMNS


def audit_duplicates(df: DataFrame) -> DataFrame:
    """Return row counts and volume per symbol for raw, distinct and latest-version rows.

    Each level is aggregated from the previous one, so the input is scanned once.
    """
    key_columns = bar_key_columns(df)
    versions = (
        df.filter(has_key())
        .groupBy(*key_columns, *VALUE_COLUMNS)
        .agg(F.count("*").alias("copies"), F.max("arrival_id").alias("arrival_id"))
    )
    bar_totals = versions.groupBy(*key_columns).agg(
        F.sum("copies").alias("raw_rows"),
        F.count("*").alias("distinct_rows"),
        F.lit(1).alias("keyed_rows"),
        F.sum(F.col("copies") * F.col("volume")).alias("raw_volume"),
        F.sum("volume").alias("distinct_volume"),
        *newest(["volume"], prefix="keyed_"),
    )
    metric_columns = [name for name in bar_totals.columns if name not in key_columns]
    return bar_totals.groupBy("symbol").agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )


def find_store_differences(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Return deduplicated bars that differ or are missing from one store, on dates in both."""
    combined = first_df.withColumn("is_first", F.lit(True)).unionByName(
        second_df.withColumn("is_first", F.lit(False))
    )
    combined = with_trade_date(combined.filter(has_key()))
    is_first = F.col("is_first")
    dates = combined.groupBy("trade_date").agg(
        (F.min(is_first) != F.max(is_first)).alias("is_shared")
    )

    columns = (*VALUE_COLUMNS, "arrival_id")
    # Safe to broadcast: there is at most one row per calendar day.
    bars = (
        combined.join(F.broadcast(dates.filter("is_shared")), "trade_date", "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *newest(columns, is_first, "first_"), *newest(columns, ~is_first, "second_")
        )
    )
    mismatches = [
        F.when(~F.col(f"first_{name}").eqNullSafe(F.col(f"second_{name}")), name)
        for name in VALUE_COLUMNS
    ]
    differing_columns = F.concat_ws(",", *mismatches)
    finding = (
        F.when(F.col("second_arrival_id").isNull(), "only_first")
        .when(F.col("first_arrival_id").isNull(), "only_second")
        .when(differing_columns != "", "different")
    )
    findings = bars.withColumn("finding", finding).filter(F.col("finding").isNotNull())
    return findings.select(
        *KEY_COLUMNS,
        "finding",
        F.when(F.col("finding") == "different", differing_columns).alias("differing"),
        "first_arrival_id",
        "second_arrival_id",
    )


def reconcile_monthly_bars(
    monthly_bars: DataFrame, intraday_bars: DataFrame
) -> DataFrame:
    """Compare each monthly bar with the deduplicated intraday bars from month start to its date."""
    daily_metrics = daily_closes(
        intraday_bars, F.count("*").alias("bars"), F.sum("volume").alias("day_volume")
    )
    monthly_metrics = monthly_bars.select(
        "symbol",
        "month_start",
        day_of("bar_time").alias("last_day"),
        F.col("volume").alias("monthly_volume"),
        F.col("close_price").alias("monthly_close"),
    )
    month_to_date = (
        daily_metrics.withColumn("month_start", F.trunc("trade_date", "month"))
        .join(monthly_metrics, ["symbol", "month_start"])
        .filter(F.col("trade_date") <= F.col("last_day"))
        .groupBy("symbol", "month_start", "monthly_volume", "monthly_close")
        .agg(
            F.sum("bars").alias("intraday_bars"),
            F.sum("day_volume").alias("intraday_volume"),
            F.max_by("daily_close", "trade_date").alias("intraday_close"),
        )
    )
    return month_to_date.select(
        "symbol",
        "month_start",
        "intraday_bars",
        "monthly_volume",
        "intraday_volume",
        (F.col("monthly_volume") - F.col("intraday_volume")).alias("volume_gap"),
        "monthly_close",
        "intraday_close",
        (F.col("monthly_close") - F.col("intraday_close")).alias("close_gap"),
    )
