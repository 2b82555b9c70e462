"""Test the operators that split large groups, using small thresholds to force splitting."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from barloom.operators.components import connected_components
from barloom.operators.joins import HotKeys
from barloom.operators.ordering import with_preceding_total, with_sort_position
from barloom.operators.pruning import build_day_ranges
from barloom.operators.quantiles import compute_daily_quantiles
from barloom.operators.segments import SegmentPlan
from barloom.workspace import materialize
from tests.support import (
    NO_COALESCE_CONF,
    assert_tables_equal,
    bar,
    create_dataframe,
    session_settings,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.expr(
        "CASE WHEN id < 300 THEN 0 WHEN id < 500 THEN 99 WHEN id < 800 THEN id % 50 END"
    )
    df = spark.range(900).withColumn("key", join_key)
    lookup = spark.range(60).select(
        (F.col("id") % 30).alias("key"), F.col("id").alias("value")
    )
    hot_keys = HotKeys.find(df, ["key"], rows_per_task=40)
    assert (len(hot_keys.hashes), hot_keys.lanes) == (3, 8)
    assert_tables_equal(
        hot_keys.join(df, lookup, "id", how), df.join(lookup, "key", how)
    )


def test_day_ranges_split_at_largest_gaps():
    days = [date(1970, 1, 1), *[date(2024, 1, day) for day in (1, 2, 4, 20)]]
    assert build_day_ranges(days, 3) == [
        (days[0], days[0]),
        (days[1], days[3]),
        (days[4], days[4]),
    ]
    assert build_day_ranges(days, 1) == [(days[0], days[4])]
    assert len(build_day_ranges(days)) == 4 and build_day_ranges([]) == []


def test_sort_positions_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value long")
    with session_settings(spark, NO_COALESCE_CONF):
        numbered = with_sort_position(df, [F.desc("value")])
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted_tuples(numbered, "sort_position", "value") == list(
        enumerate(sorted(values)[::-1], 1)
    )


def test_preceding_totals_accumulate_across_block_groups(spark):
    df = spark.range(200).withColumn("group", F.col("id") % 2)
    block = F.floor(F.col("id") / 7)
    actual = with_preceding_total(
        df, "before", F.col("id"), ["group"], block, F.col("id"), 4
    )
    assert collect_sorted_tuples(actual, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(200)
    ]


def test_quantiles_are_exact_with_low_sketch_accuracy(spark):
    rng = random.Random(2)
    values_by_day = {
        0: [7.0],
        1: [1.0, 2.0],
        2: [0.0] * 400 + [rng.gauss(0, 1) for _ in range(600)],
        3: [rng.expovariate(1) for _ in range(3_001)],
    }
    rows = [
        (day, value)
        for day, values in values_by_day.items()
        for value in [*values, None]
    ]
    quantiles = {
        "median": Fraction(1, 2),
        "near": Fraction(51, 100),
        "tail": Fraction(99, 100),
    }
    df = spark.createDataFrame(rows, "day int, value double")
    actual = compute_daily_quantiles(
        df, "day", "value", quantiles, accuracy=50
    ).collect()
    assert len(actual) == len(values_by_day)
    for row in actual:
        sorted_values = sorted(values_by_day[row.day])
        for name, q in quantiles.items():
            rank = q * len(sorted_values)
            assert tuple(row[name]) == (
                sorted_values[math.ceil(rank) - 1],
                sorted_values[math.floor(rank)],
            )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"c{number:03d}" for number in random.Random(3).sample(range(1_000), 60)]
    spokes = [f"h{number:03d}" for number in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *[("hub", spoke) for spoke in spokes],
        ("я", "é"),
        ("é", "я"),
    ]
    small_partitions_conf = {
        **NO_COALESCE_CONF,
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with session_settings(spark, small_partitions_conf):
        edges_df = materialize(
            spark.createDataFrame(edges, "a string, b string").repartition(8)
        )
        actual = collect_sorted_tuples(connected_components(edges_df, "a", "b"))
    components = (chain, ["hub", *spokes], ["é", "я"])
    assert actual == sorted(
        (node, min(component)) for component in components for node in component
    )


@pytest.mark.parametrize("listed", [10, 0], ids=["listed", "too many to list"])
def test_segments_are_bounded_and_include_lookback_rows(spark, listed):
    rows = [
        bar("LONG", f"2024-01-{1 + n // 3:02d} 10:0{n % 3}", volume=n)
        for n in range(10)
    ]
    bars = create_dataframe(spark, [*rows, bar("SHORT", "2024-01-01", volume=0)])
    segmented = SegmentPlan.plan(bars, size=4, max_listed=listed).cut(bars, lead_in=2)
    segment_rows = [("LONG", n // 4, n, False) for n in range(10)]
    lookback_rows = [("LONG", n // 4 + 1, n, True) for n in (2, 3, 6, 7)]
    expected = sorted([*segment_rows, *lookback_rows, ("SHORT", 0, 0, False)])
    assert (
        collect_sorted_tuples(segmented, "symbol", "segment", "volume", "is_lead_in")
        == expected
    )
