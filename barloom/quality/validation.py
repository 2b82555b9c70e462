"""Validation rules for ingested bars."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import EPOCH, time_literal
from barloom.operators.dedup import has_key
from barloom.schema import PRICE_COLUMNS, VALUE_COLUMNS
from barloom.sinks.table import StoredTable

CLEAN = "clean"
QUARANTINE = "quarantine"


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null comparison is not a violation."""
    min_price = F.least(*PRICE_COLUMNS)
    max_price = F.greatest(*PRICE_COLUMNS)
    return {
        "null_key": ~has_key(),
        "epoch_time": F.col("bar_time") == time_literal(EPOCH),
        "future_bar": F.col("bar_time") > F.col("loaded_at"),
        "null_value": reduce(or_, [F.col(name).isNull() for name in VALUE_COLUMNS]),
        "non_positive_price": min_price <= 0,
        "negative_volume": F.col("volume") < 0,
        "bad_range": (F.col("high_price") < max_price)
        | (F.col("low_price") > min_price),
    }


def with_validation_result(df: DataFrame) -> DataFrame:
    """Deduplicate arrivals and add ``broken_rules`` and a ``verdict`` of clean or quarantine."""
    violations = F.concat_ws(
        ",",
        *[
            F.when(condition, name)
            for name, condition in get_validation_rules().items()
        ],
    )
    validated_df = df.distinct().withColumn(
        "broken_rules", F.split(F.nullif(violations, F.lit("")), ",")
    )
    verdict = F.when(F.col("broken_rules").isNull(), CLEAN).otherwise(QUARANTINE)
    return validated_df.withColumn("verdict", verdict)


def validate(df: DataFrame, path: str) -> StoredTable:
    """Store rows partitioned by verdict. A single write puts each row in exactly one partition."""
    return StoredTable(df.sparkSession, path, by_value="verdict").replace(
        with_validation_result(df)
    )


def get_violations(validated_table: StoredTable) -> DataFrame:
    """Return one row per quarantined arrival and violated rule."""
    rule = F.explode("broken_rules").alias("rule_name")
    return validated_table.read([QUARANTINE]).select(
        "arrival_id", rule, "symbol", "bar_time"
    )
