"""Entry points that run each model on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.models import clusters, factor, forecasts, outliers, per_symbol, regimes
from barloom.operators.dedup import (
    get_latest_monthly_bars,
    get_priced_bars,
    get_traded_bars,
)
from barloom.operators.vectors import build_return_vectors
from barloom.sources.tables import read_table
from barloom.workspace import new_scratch_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "time_series")


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = date(2024, 3, 1),
) -> DataFrame:
    """Train and save a next-day volume model, then evaluate it from ``cutoff`` onward."""
    bars = get_traded_bars(_rows(spark, data_dir))
    return forecasts.forecast_volume(
        bars, cutoff, root or new_scratch_path(spark, "volume-model")
    )


def direction_forecast(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = date(2024, 3, 1),
) -> DataFrame:
    """Train and save a price direction classifier, then score the days from ``cutoff`` onward."""
    bars = get_priced_bars(_rows(spark, data_dir))
    return forecasts.forecast_direction(
        bars, cutoff, root or new_scratch_path(spark, "direction-model")
    )


def volume_profile_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group symbols into five clusters by hourly volume profile and save the centroids."""
    profiles = clusters.build_hourly_profiles(get_traded_bars(_rows(spark, data_dir)))
    return clusters.cluster_profiles(
        profiles, root or new_scratch_path(spark, "centres")
    )


def symbol_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth trend to every symbol's monthly closes and project it a month ahead."""
    return per_symbol.fit_growth_trends(
        get_latest_monthly_bars(read_table(spark, data_dir, "monthly_series"))
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next-day volatility."""
    return per_symbol.forecast_volatility(get_priced_bars(_rows(spark, data_dir)))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leading factor from daily returns and compute each symbol's loading."""
    return factor.compute_factor_loadings(
        build_return_vectors(get_priced_bars(_rows(spark, data_dir)))
    )


def unusual_days(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top outlier symbol-days, scored jointly on price change, range and volume."""
    return outliers.unusual_days(get_priced_bars(_rows(spark, data_dir)), count)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every trading day as calm, trending or turbulent."""
    return regimes.label_regimes(get_priced_bars(_rows(spark, data_dir)))
