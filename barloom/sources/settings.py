"""Run settings, stored as a key-value change log."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Allowed values of the object_storage setting.
HDFS = "hdfs"
S3 = "s3"
SEARCH = "elastic_search"
STORAGES = (HDFS, S3, SEARCH)

# The two load modes.
INTRADAY = "INTRADAY"
MONTHLY = "MONTHLY"

# The settings that jobs read, with their default values.
DEFAULTS = {
    "interval_minutes": "15",
    "object_storage": HDFS,
    "time_series_interval": INTRADAY,
}


class InvalidSettings(ValueError):
    """Raised when invalid settings prevent a job from starting."""


@dataclass(frozen=True)
class Settings:
    """The current typed settings. ``interval_minutes`` is None if it cannot be parsed."""

    interval_minutes: int | None
    object_storage: str = HDFS
    load_mode: str = INTRADAY

    @property
    def is_valid(self) -> bool:
        """Whether a mart can be built and published with these settings."""
        return (self.interval_minutes or 0) > 0 and self.object_storage in STORAGES

    def validated(self) -> Settings:
        """Return these settings if valid; otherwise raise ``InvalidSettings``."""
        if not self.is_valid:
            raise InvalidSettings(
                "interval_minutes must be a positive integer and object_storage one of "
                f"{', '.join(STORAGES)}; got {self.interval_minutes} and {self.object_storage!r}"
            )
        return self


def _latest_value(key: str) -> Column:
    return F.max_by(
        "setting_value", F.when(F.col("setting_key") == key, F.col("change_id"))
    )


def get_current_values(changes: DataFrame, *keys: str) -> dict[str, str]:
    """Return the latest string value for each key, omitting keys that were never set."""
    latest_df = changes.filter(F.col("setting_key").isin(*keys)).agg(
        *map(_latest_value, keys)
    )
    return {
        key: value for key, value in zip(keys, latest_df.first()) if value is not None
    }


def read_settings(changes: DataFrame) -> Settings:
    """Apply the change log over the defaults. Values are case-insensitive but are not trimmed."""
    raw_values = DEFAULTS | get_current_values(changes, *DEFAULTS)
    interval = raw_values["interval_minutes"]
    return Settings(
        interval_minutes=(
            int(interval) if re.fullmatch("[0-9]{1,9}", interval) else None
        ),
        object_storage=raw_values["object_storage"].lower(),
        load_mode=(
            MONTHLY
            if raw_values["time_series_interval"].upper() == MONTHLY
            else INTRADAY
        ),
    )


def _build_change_columns(change_id: Column, key: str, value: str) -> list[Column]:
    return [
        change_id.cast("bigint").alias("change_id"),
        F.lit(key).alias("setting_key"),
        F.lit(value).alias("setting_value"),
    ]


def seed(spark: SparkSession) -> DataFrame:
    """Build the default settings table for a new installation."""
    rows = [
        F.struct(*_build_change_columns(F.lit(change_id), key, value))
        for change_id, (key, value) in enumerate(DEFAULTS.items(), start=1)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def with_setting(changes: DataFrame, key: str, value: str) -> DataFrame:
    """Append a change that sets ``key`` to ``value``, unless that is already its current value."""
    state_df = changes.agg(
        F.max("change_id").alias("newest"), _latest_value(key).alias("current")
    )
    next_id = F.coalesce("newest", F.lit(0)) + 1
    update_df = state_df.filter(~F.col("current").eqNullSafe(value))
    return changes.unionByName(
        update_df.select(*_build_change_columns(next_id, key, value))
    )
