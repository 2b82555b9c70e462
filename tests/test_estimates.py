"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barloom.analytics.sql import INTRADAY_RATIOS
from barloom.functions.series import to_lists
from barloom.operators import neighbours
from barloom.operators.joins import HotKeys
from barloom.operators.sql import HAS_KEY, latest_bars_sql
from barloom.quality.sketches import find_heavy_hitters
from barloom.workspace import materialize
from tests.support import (
    JOBS,
    exact_return_vectors,
    rows_moved,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(actual, exact_values, probabilities, slack):
    groups = dict(zip(*exact_values.to_pydict().values()))
    assert [row[:2] for row in actual] == sorted(
        (key, len(group)) for key, group in groups.items()
    )
    for key, count, *estimates in actual:
        values = np.array(groups[key])
        assert estimates == sorted(estimates)
        for q, estimate in zip(probabilities, estimates):
            assert estimate in groups[key]
            assert (values < estimate).sum() <= (q + slack) * count
            assert (values <= estimate).sum() >= (q - slack) * count


def test_volume_quantiles(spark, data_dir):
    query = f"SELECT symbol, list(volume) FROM {latest_bars_sql()} WHERE volume IS NOT NULL GROUP BY 1"
    actual = collect_sorted_tuples(JOBS["approx_volume_quantiles"](spark, data_dir))
    assert_quantiles(actual, run_sql(query, data_dir), (0.5, 0.9, 0.99), slack=0.005)


def test_return_tails(spark, data_dir):
    query = f"SELECT trade_date, list(ratio - 1) FROM ({INTRADAY_RATIOS}) GROUP BY 1"
    actual = collect_sorted_tuples(JOBS["approx_return_tails"](spark, data_dir))
    assert_quantiles(
        actual, run_sql(query, data_dir), (0.01, 0.05, 0.95, 0.99), slack=0.002
    )


def test_distinct_counts(spark, data_dir):
    query = f"""
        SELECT grain, date_trunc(grain, bar_time)::DATE AS period_start, count(*) AS raw_rows,
            count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, bar_time)) AS bars
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM time_series)
        WHERE {HAS_KEY} GROUP BY ALL ORDER BY ALL"""
    assert collect_sorted_tuples(JOBS["approx_distinct_bars"](spark, data_dir)) == [
        (*row[:3], *[pytest.approx(count, rel=0.05, abs=2) for count in row[3:]])
        for row in zip(*run_sql(query, data_dir).to_pydict().values())
    ]


def test_heavy_hitters(spark, data_dir):
    query = """
        SELECT loaded_at::DATE AS day, symbol, count(*) AS own,
            (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS total
        FROM time_series WHERE symbol IS NOT NULL GROUP BY day, symbol"""
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(JOBS["approx_heavy_symbols"](spark, data_dir))
    }
    for day, symbol, count, total in zip(
        *run_sql(query, data_dir).to_pydict().values()
    ):
        if (day, symbol) in actual:
            assert count >= 0.005 * total
            assert actual.pop((day, symbol)) == (
                total,
                pytest.approx(count, abs=0.005 * total),
            )
        else:
            assert count < 0.01 * total
    assert not actual


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    symbol = (
        F.when(bucket < 10, "HEAVY")
        .when(bucket < 14, "LIGHT")
        .otherwise(F.col("id").cast("string"))
    )
    loaded_at = F.lit("2024-01-01").cast("timestamp_ntz")
    df = spark.range(200_000).withColumns({"symbol": symbol, "loaded_at": loaded_at})
    actual = collect_sorted_tuples(find_heavy_hitters(df), "symbol", "row_estimate")
    assert actual == [("HEAVY", pytest.approx(2_000, abs=1_000))]


def assert_neighbour_recall(actual, symbols, vectors):
    symbol_index = {symbol: index for index, symbol in enumerate(symbols)}
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -np.inf)
    fifth_best = np.sort(cosines, axis=1)[:, -5]
    assert [row[:2] for row in actual] == [
        (s, n) for s in sorted(symbols) for n in range(1, 6)
    ]
    assert len({(symbol, neighbour) for symbol, _, neighbour, _ in actual}) == len(
        actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = 0
    for symbol, _, neighbour, similarity in actual:
        assert (
            abs(similarity - cosines[symbol_index[symbol], symbol_index[neighbour]])
            < 1e-9
        )
        hits += similarity >= fifth_best[symbol_index[symbol]] - 1e-9
    assert hits >= 0.9 * len(actual)


def test_similar_symbols(spark, mixed):
    vectors = exact_return_vectors(mixed)
    actual = collect_sorted_tuples(JOBS["similar_symbols"](spark, mixed))
    assert_neighbour_recall(actual, list(vectors.index), vectors.to_numpy())


def run_nearest_neighbours(spark, vectors, **options):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    symbols = [f"S{index:05d}" for index in range(len(vectors))]
    df = spark.createDataFrame(
        pa.table({"symbol": symbols, "vector": to_lists(vectors)})
    )
    return (
        collect_sorted_tuples(
            neighbours.find_nearest_neighbours(materialize(df), **options)
        ),
        symbols,
        vectors,
    )


def test_neighbour_recall_on_random_vectors_with_one_third_duplicates(spark):
    vectors = np.random.default_rng(6).normal(size=(1_800, 30))
    vectors[::3] = vectors[0]
    assert_neighbour_recall(*run_nearest_neighbours(spark, vectors))


def test_comparisons_per_symbol_stay_bounded_as_symbol_count_grows_tenfold(
    spark, monkeypatch
):
    comparisons_per_symbol = Counter()
    original_offers = neighbours._offers

    def count_comparisons(pools, degree):
        sizes = [size for _, size in pools.groupBy("pool").count().collect()]
        assert max(sizes) <= 2 * degree + 2
        comparisons_per_symbol[count] += (
            sum(size * (size - 1) for size in sizes) / count
        )
        return original_offers(pools, degree)

    monkeypatch.setattr(neighbours, "_offers", count_comparisons)
    rng = np.random.default_rng(7)
    for count in (500, 5_000):
        sectors = rng.normal(size=(12, 60))[rng.integers(12, size=count)]
        assert_neighbour_recall(
            *run_nearest_neighbours(spark, sectors + rng.normal(0, 1.5, (count, 60)))
        )
    assert comparisons_per_symbol[5_000] < 1.6 * comparisons_per_symbol[500]


def test_shuffle_bytes_stay_bounded_for_high_dimensional_vectors(spark):
    vectors = np.random.default_rng(10).normal(size=(300, 1_000))
    with rows_moved(spark) as metrics:
        assert_neighbour_recall(*run_nearest_neighbours(spark, vectors))
    assert (
        sum(stage.shuffleWriteBytes() for stage in metrics.stages) < 45 * vectors.nbytes
    )


def test_large_initial_pools_need_only_one_refinement_pass_of_each_type(
    spark, monkeypatch
):
    pass_degrees = []
    original_neighbour_pools = neighbours._neighbour_pools

    def record_pass(vectors, graph, degree):
        pass_degrees.append(degree)
        return original_neighbour_pools(vectors, graph, degree)

    monkeypatch.setattr(neighbours, "_neighbour_pools", record_pass)
    monkeypatch.setattr(neighbours, "SYMBOLS_PER_MEMBER", 12)
    vectors = np.random.default_rng(11).normal(size=(1_800, 30))
    vectors[::6] = vectors[0]
    assert_neighbour_recall(*run_nearest_neighbours(spark, vectors))
    assert pass_degrees == [20, 20]


def test_near_duplicates_are_ranked_by_exact_cosine_similarity(spark):
    rng = np.random.default_rng(12)
    noise_scales = np.repeat([1e-2, 1e-3, 1e-4, 1e-5], 100)[:, None]
    centres = np.repeat(rng.normal(size=(4, 30)), 100, axis=0)
    assert_neighbour_recall(
        *run_nearest_neighbours(
            spark, centres + noise_scales * rng.normal(size=(400, 30))
        )
    )


def test_graph_degree_is_increased_when_too_low_for_target_recall(spark):
    vectors = np.random.default_rng(8).normal(size=(1_500, 30))
    assert_neighbour_recall(*run_nearest_neighbours(spark, vectors, degree=5))


@pytest.mark.parametrize("rows_per_task", [10, 1_000], ids=["in lanes", "in one task"])
def test_reverse_neighbours_of_hub_share_pool_with_its_neighbours(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(
        HotKeys, "find", partial(HotKeys.find, rows_per_task=rows_per_task)
    )
    sources = [f"F{index}" for index in range(45)]
    edges = [
        ("HUB", "A", 0.9, 1),
        ("HUB", "B", 0.8, 2),
        *[(src, "HUB", 0.5, 1) for src in sources],
    ]
    graph = spark.createDataFrame(edges, ["symbol", "neighbour", "similarity", "place"])
    rows = [(symbol, [1.0]) for symbol in ("HUB", "A", "B", *sources)]
    vectors = spark.createDataFrame(rows, ["symbol", "vector"])
    members = neighbours._neighbour_pools(vectors, graph, degree=2)
    pools = [
        set(row[1])
        for row in members.groupBy("pool").agg(F.collect_list("symbol")).collect()
    ]
    assert max(map(len, pools)) <= 4
    assert set().union(*(pool for pool in pools if pool >= {"A", "B"})) == {
        "A",
        "B",
        *sources,
    }


@pytest.mark.parametrize("count", [0, 1, 3, 300])
def test_sampled_cutoffs_match_brute_force_search(spark, monkeypatch, count):
    monkeypatch.setattr(neighbours, "_VECTORS_AT_ONCE", 16)
    vectors = np.random.default_rng(9).normal(size=(count, 8))
    symbols = pa.array(map(str, range(count)), pa.string())
    df = spark.createDataFrame(
        pa.table({"symbol": symbols, "vector": to_lists(vectors)})
    )
    actual = collect_sorted_tuples(
        neighbours._compute_exact_cutoffs(
            materialize(df.repartition(3)), 5, trial_symbols=40
        )
    )
    assert len(actual) == (min(count, 40) if count > 1 else 0)
    for symbol, cutoff in actual:
        similarities = np.delete(vectors @ vectors[int(symbol)], int(symbol))
        assert cutoff == pytest.approx(np.sort(similarities)[-5:][0])


@pytest.mark.parametrize("count", [1, 2, 4])
def test_small_input_returns_all_other_symbols_as_neighbours(spark, count):
    actual, symbols, _ = run_nearest_neighbours(spark, np.eye(count))
    assert [row[::2] for row in actual] == [
        (a, b) for a in symbols for b in symbols if a != b
    ]
