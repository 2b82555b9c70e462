"""Ingestion metrics: bar arrival latency and provider request outcomes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import day_of, seconds_between
from barloom.operators.dedup import has_key
from barloom.operators.joins import HotKeys
from barloom.operators.quantiles import compute_daily_quantiles
from barloom.schema import KEY_COLUMNS, REPLY_HEADER
from barloom.workspace import materialize


def compute_load_lateness(df: DataFrame) -> DataFrame:
    """Return arrival, new bar and late bar counts and exact delay quantiles per load date."""
    df = df.filter(has_key())
    load_date = day_of("loaded_at").alias("load_date")
    arrival_counts = df.groupBy(load_date).agg(
        F.count_distinct("arrival_id").alias("arrivals")
    )
    first_arrivals = materialize(
        df.groupBy(*KEY_COLUMNS)
        .agg(F.min_by("loaded_at", "arrival_id").alias("loaded_at"))
        .select(
            load_date,
            seconds_between("bar_time", "loaded_at").alias("delay"),
            (F.datediff(day_of("loaded_at"), day_of("bar_time")) > 1).alias("is_late"),
        )
    )
    bar_counts = first_arrivals.groupBy("load_date").agg(
        F.count("*").alias("new_bars"), F.count_if("is_late").alias("late_bars")
    )
    quantiles = {"median_delay": Fraction(1, 2), "p99_delay": Fraction(99, 100)}
    delays = compute_daily_quantiles(
        first_arrivals, "load_date", "delay", quantiles
    ).select("load_date", *[F.col(name)["lower"].alias(name) for name in quantiles])
    daily_counts = arrival_counts.join(bar_counts, "load_date", "left").fillna(
        0, ["new_bars", "late_bars"]
    )
    return daily_counts.join(delays, "load_date", "left")


def classify_reply(text: Column) -> Column:
    """Classify a reply as ``empty``, ``notice``, ``not_csv``, ``no_bars`` or ``ok``."""
    return (
        F.when(F.coalesce(text, F.lit("")) == "", "empty")
        .when(text.startswith("{"), "notice")
        .when(~text.rlike(rf"\A{REPLY_HEADER}(?:\r?\n|\z)"), "not_csv")
        .when(text.rlike(rf"\A{REPLY_HEADER}(?:\r?\n)*+\z"), "no_bars")
        .otherwise("ok")
    )


def audit_replies(replies: DataFrame) -> DataFrame:
    """Count replies per day and outcome, and the failures recovered by a same-day retry."""
    outcome = classify_reply(F.col("reply_text")).alias("outcome")
    reply_counts = materialize(
        replies.groupBy("symbol", "fetched_at", outcome)
        .agg(F.count_distinct("reply_id").alias("replies"))
        .withColumn("fetch_date", day_of("fetched_at"))
    )
    is_ok = F.col("outcome") == "ok"
    join_keys = ["symbol", "fetch_date"]
    last_successes = (
        reply_counts.filter(is_ok)
        .groupBy(*join_keys)
        .agg(F.max("fetched_at").alias("last_ok"))
    )
    is_recovered = ~is_ok & (F.col("fetched_at") < F.col("last_ok"))
    return (
        HotKeys.find(reply_counts, join_keys)
        .join(reply_counts, last_successes, spread_by="fetched_at", how="left")
        .withColumn("recovered", F.when(is_recovered, F.col("replies")).otherwise(0))
        .groupBy("fetch_date", "outcome")
        .agg(
            F.sum("replies").alias("replies"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("recovered").alias("recovered"),
        )
    )
