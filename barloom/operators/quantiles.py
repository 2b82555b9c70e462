"""Exact daily quantiles, for days with too many values to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def _value_at(rank: Column) -> Column:
    contains_rank = (F.col("reached") - F.col("size") < rank) & (
        rank <= F.col("reached")
    )
    value = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        F.raise_error("A quantile fell outside the bracket that its sketch gave.")
    )
    return F.max(F.when(contains_rank, value))


def compute_daily_quantiles(
    rows: DataFrame,
    day_col: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return one row per day with a ``(lower, upper)`` struct for each named quantile q.

    Among the day's n non-null values in ascending order, ``lower`` has rank ceil(q n) and
    ``upper`` has rank floor(q n) + 1. For q = 1/2, their mean is the median.

    The first pass uses approximate percentiles to find tight bounds around each quantile. The
    second builds a histogram with a bin per distinct value inside the bounds and coarse bins
    outside them. ``rows`` should be cheap to read twice.
    """
    rows = rows.select(day_col, F.col(value_col).alias("value")).filter(
        F.col("value").isNotNull()
    )
    margin = 3 / accuracy
    lower_probs = [max(0.0, q - margin) for q in quantiles.values()]
    upper_probs = [min(1.0, q + margin) for q in quantiles.values()]
    sketch = F.percentile_approx("value", lower_probs + upper_probs, accuracy).alias(
        "edges"
    )
    # Safe to broadcast: one small row per calendar day.
    bounds = F.broadcast(rows.groupBy(day_col).agg(sketch))

    edges, count = F.col("edges"), len(quantiles)
    in_bounds = reduce(
        or_, [F.col("value").between(edges[i], edges[count + i]) for i in range(count)]
    )
    bin_index = reduce(
        add, [(F.col("value") > edges[count + i]).cast("int") for i in range(count)]
    )
    histogram = (
        rows.join(bounds, day_col)
        .groupBy(
            day_col,
            bin_index.alias("passed"),
            F.when(in_bounds, F.col("value")).alias("exact"),
        )
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "reached", F.sum("size").over(Window.partitionBy(day_col).orderBy("low"))
        )
        .withColumn("total", F.sum("size").over(Window.partitionBy(day_col)))
    )

    def get_quantile(q: Fraction) -> Column:
        numerator = F.col("total") * q.numerator
        denominator = F.lit(q.denominator)
        lower = F.greatest(
            F.call_function("div", numerator + denominator - 1, denominator), F.lit(1)
        )
        upper = F.least(
            F.call_function("div", numerator, denominator) + 1, F.col("total")
        )
        return F.struct(
            _value_at(lower).alias("lower"), _value_at(upper).alias("upper")
        )

    return histogram.groupBy(day_col).agg(
        *[get_quantile(q).alias(name) for name, q in quantiles.items()]
    )
