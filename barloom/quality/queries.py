"""Entry points that run the data quality reports on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.dedup import latest_bars, get_latest_monthly_bars
from barloom.quality import (
    completeness,
    loads,
    reconciliation,
    revisions,
    sketches,
    validation,
)
from barloom.sinks.table import StoredTable
from barloom.sources.tables import read_table
from barloom.workspace import new_scratch_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "time_series")


def bar_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Separate valid from invalid bars and list the rule violations."""
    path = root or new_scratch_path(spark, "validated")
    return validation.get_violations(validation.validate(_rows(spark, data_dir), path))


def watchlist_coverage(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 16)
) -> DataFrame:
    """Report whether each watchlist symbol's bars are fresh, stale or missing."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return completeness.compute_watchlist_coverage(
        _rows(spark, data_dir), watchlists, as_of
    )


def intraday_gaps(
    spark: SparkSession, data_dir: str, width_minutes: int = 15
) -> DataFrame:
    """List the gaps within each symbol's trading day."""
    return completeness.intraday_gaps(_rows(spark, data_dir), width_minutes)


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing trading days to backfill for each symbol."""
    return completeness.missing_day_ranges(_rows(spark, data_dir))


def symbol_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose history is split over several spellings."""
    return completeness.find_symbol_aliases(_rows(spark, data_dir))


def duplicate_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per symbol how duplicates make the volume report differ from the mart."""
    return reconciliation.audit_duplicates(_rows(spark, data_dir))


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the two raw stores on dates present in both."""
    second_df = read_table(spark, data_dir, "time_series_s3")
    return reconciliation.find_store_differences(_rows(spark, data_dir), second_df)


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly snapshot with the intraday bars that it covers."""
    monthly_bars = get_latest_monthly_bars(
        read_table(spark, data_dir, "monthly_series")
    )
    return reconciliation.reconcile_monthly_bars(
        monthly_bars, latest_bars(_rows(spark, data_dir))
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store every version of each revised bar with its validity period."""
    history = revisions.build_revision_history(_rows(spark, data_dir))
    return (
        StoredTable(spark, root or new_scratch_path(spark, "history"))
        .replace(history)
        .read()
    )


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which daily metrics changed after their first publication."""
    return revisions.find_restatements(_rows(spark, data_dir))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and late bar counts and ingestion latency for each nightly load."""
    return loads.compute_load_lateness(_rows(spark, data_dir))


def provider_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily request outcomes and the failures recovered by a retry."""
    return loads.audit_replies(read_table(spark, data_dir, "provider_replies"))


def approx_distinct_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct symbols and bars per day, week and month."""
    table = StoredTable(spark, root or new_scratch_path(spark, "sketches"))
    table.replace(sketches.build_daily_sketches(_rows(spark, data_dir)))
    return sketches.estimate_distinct_counts(table.read())


def approx_heavy_symbols(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the symbols that account for a large share of a nightly load."""
    return sketches.find_heavy_hitters(_rows(spark, data_dir), share)
