"""Test the models against NumPy reference implementations, holdout data and synthetic patterns."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.analytics import splits
from barloom.models import clusters, factor, forecasts, outliers, regimes
from barloom.operators.dedup import latest_bars, get_priced_bars, get_traded_bars
from barloom.operators.sql import DAILY_RETURNS, TRADED_BARS
from barloom.operators.vectors import build_return_vectors
from barloom.sinks.table import StoredTable
from barloom.sources.tables import read_table
from tests.support import (
    JOBS,
    assert_tables_equal,
    bar,
    exact_return_vectors,
    create_dataframe,
    run_sql,
    collect_sorted_tuples,
)

CUTOFF = date(2024, 3, 1)
START = datetime(2024, 1, 1, 10)


def load_daily_returns(data_dir):
    return run_sql(
        f"FROM {DAILY_RETURNS} ORDER BY symbol, trade_date", data_dir
    ).to_pandas()


def test_factor_loadings_match_numpy_svd(spark, mixed):
    reference_vectors = exact_return_vectors(mixed)
    loadings = reference_vectors @ np.linalg.svd(reference_vectors).Vh[0]
    vectors = build_return_vectors(
        get_priced_bars(read_table(spark, mixed, "time_series"))
    )
    actual = dict(
        collect_sorted_tuples(
            factor.compute_factor_loadings(vectors), "symbol", "loading"
        )
    )
    assert actual == pytest.approx(dict(loadings * np.sign(loadings.sum())), abs=1e-8)


def test_volume_forecast_outperforms_naive_baseline(spark, sample, tmp_path):
    forecast = JOBS["volume_forecast"](spark, sample, str(tmp_path))
    expected_sql = f"""
        SELECT symbol, trade_date, ln(sum(volume)) AS actual, lag(actual) OVER days AS naive
        FROM {TRADED_BARS} GROUP BY symbol, trade_date
        WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
        QUALIFY row_number() OVER days > 5 AND trade_date >= '{CUTOFF}'"""
    assert_tables_equal(forecast.drop("predicted"), run_sql(expected_sql, sample))

    actual, *predictions = np.array(
        collect_sorted_tuples(forecast, "actual", "predicted", "naive")
    ).T
    model_rmse, naive_rmse = (
        np.sqrt(np.mean((predicted - actual) ** 2)) for predicted in predictions
    )
    assert len(actual) >= 500 and model_rmse <= 0.95 * naive_rmse
    (saved_metrics,) = collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/errors").read()
    )
    assert saved_metrics == pytest.approx((len(actual), model_rmse, naive_rmse))
    assert (tmp_path / "models" / "000001" / "metadata").is_dir()


def test_volume_features_do_not_leak_current_or_future_data(spark, awkward):
    bars = get_traded_bars(read_table(spark, awkward, "time_series"))
    is_holdout = F.col("bar_time").cast("date") >= CUTOFF
    modified_bars = bars.withColumn(
        "volume", F.when(is_holdout, 1).otherwise(F.col("volume"))
    )
    before, after = (
        collect_sorted_tuples(
            forecasts.build_volume_examples(df)
            .where(f"trade_date = '{CUTOFF}'")
            .drop("actual")
        )
        for df in (bars, modified_bars)
    )
    assert before and before == after


def test_volume_forecast_is_finite_without_training_data(spark, tmp_path):
    bars = create_dataframe(
        spark, [bar("A", START + timedelta(days=n)) for n in range(7)]
    )
    forecast = forecasts.forecast_volume(bars, START.date(), str(tmp_path))
    assert (
        collect_sorted_tuples(forecast, "predicted")
        == [(pytest.approx(np.log(100)),)] * 2
    )


def test_direction_forecast_matches_newtons_method(spark, mixed, tmp_path):
    returns = load_daily_returns(mixed)
    for lag in (1, 2):
        returns[lag] = (returns.groupby("symbol")["change"].shift(lag) * 100).clip(
            -10, 10
        )
    returns = returns.dropna().assign(intercept=1.0)
    features = returns[[1, 2, "intercept"]].to_numpy()
    labels = (returns["change"] > 0).to_numpy()
    is_train = (returns["trade_date"] < CUTOFF).to_numpy()
    x = features[is_train]
    penalty = np.diag([0.01, 0.01, 0.0])
    weights = np.zeros(3)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probs - labels[is_train]) / len(x) + penalty @ weights
        weights -= np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x / len(x) + penalty, gradient
        )

    returns = returns.assign(
        went_up=labels, chance=1 / (1 + np.exp(-features @ weights))
    )[~is_train]
    assert collect_sorted_tuples(
        JOBS["direction_forecast"](spark, mixed, str(tmp_path))
    ) == [
        (row.symbol, row.trade_date, row.went_up, pytest.approx(row.chance, abs=1e-7))
        for row in returns.itertuples()
    ]
    assert (tmp_path / "models" / "000001" / "metadata").is_dir()


@pytest.mark.parametrize("name", ["volume_forecast", "direction_forecast"])
def test_retraining_preserves_previous_model_version(spark, awkward, tmp_path, name):
    first, second = (JOBS[name](spark, awkward, str(tmp_path)) for _ in range(2))
    assert first.count() == second.count() > 0
    assert sorted(path.name for path in (tmp_path / "models").iterdir()) == [
        "000001",
        "000002",
    ]


def test_direction_forecast_requires_both_classes(spark, tmp_path):
    rising_bars = create_dataframe(
        spark, [bar("A", START + timedelta(days=n), 10 + n) for n in range(70)]
    )
    assert forecasts.forecast_direction(rising_bars, CUTOFF, str(tmp_path)).count() == 0


def run_variance_model(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    loss = 0.0
    for daily_return in returns:
        loss += np.log(variance) + daily_return**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return loss, np.sqrt(variance)


def test_volatility_forecast_matches_grid_search(spark, mixed):
    returns_by_symbol = {
        symbol: returns.to_numpy()
        for symbol, returns in load_daily_returns(mixed).groupby("symbol")["change"]
        if len(returns) >= 40 and returns.any()
    }
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    actual = collect_sorted_tuples(JOBS["volatility_forecast"](spark, mixed))
    assert [row[:2] for row in actual] == [
        (symbol, len(returns)) for symbol, returns in returns_by_symbol.items()
    ]
    for symbol, _, alpha, beta, volatility in actual:
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.95
        best_loss = run_variance_model(returns_by_symbol[symbol], *grid)[0].min()
        result = run_variance_model(returns_by_symbol[symbol], alpha, beta)
        assert result == pytest.approx((best_loss, volatility))


def test_clusters_converge_and_are_numbered_by_min_symbol(spark, mixed, tmp_path):
    bars = run_sql(
        f"SELECT *, hour(bar_time) AS hour FROM {TRADED_BARS}", mixed
    ).to_pandas()
    counts = bars.groupby("symbol").size().loc[lambda count: count >= 50]
    volumes = bars.pivot_table("volume", "symbol", "hour", "sum", fill_value=0).loc[
        counts.index
    ]
    profiles = volumes.div(volumes.sum(axis=1), axis=0).reindex(
        columns=range(24), fill_value=0
    )

    actual = collect_sorted_tuples(
        JOBS["volume_profile_clusters"](spark, mixed, str(tmp_path))
    )
    assert [row[:2] for row in actual] == list(counts.items())
    cluster_ids = np.array([row[2] for row in actual])
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4, 5]
    centroids = profiles.groupby(cluster_ids).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert [row[3] for row in actual] == pytest.approx(min_distances, abs=1e-9)
    saved_centroids = collect_sorted_tuples(
        StoredTable(spark, str(tmp_path)).read(), "cluster_no", "centre"
    )
    assert np.array([centroid for _, centroid in saved_centroids]) == pytest.approx(
        centroids
    )


@pytest.mark.parametrize(("kinds", "expected"), [(3, 3), (6, 5)])
def test_cluster_count_with_mostly_duplicate_profiles(spark, tmp_path, kinds, expected):
    hours = [0] * 200 + list(range(kinds))
    rows = [bar(f"S{n:03d}", START.replace(hour=hour)) for n, hour in enumerate(hours)]
    bars = create_dataframe(spark, rows)
    actual = clusters.cluster_profiles(
        clusters.build_hourly_profiles(bars, min_bars=1), str(tmp_path)
    )
    assert len(set(collect_sorted_tuples(actual, "cluster_no"))) == expected


def test_no_outliers_when_features_are_collinear(spark):
    rows = [
        bar(
            "A",
            START + timedelta(days=day, hours=hour),
            10 + hour * day,
            volume=1 + day % 4,
        )
        for day in range(10)
        for hour in (0, 1)
    ]
    assert outliers.unusual_days(create_dataframe(spark, rows)).count() == 0


def test_recovers_synthetic_regimes(spark):
    rng = random.Random(7)
    regime_params = {
        "calm": (0, 0.005, 100),
        "trending": (0.008, 0.005, 130),
        "turbulent": (0, 0.04, 300),
    }
    expected = [
        name for name in ("calm", "trending", "turbulent", "calm") for _ in range(25)
    ]
    rows = [
        bar("S0", "1970-01-01", 0, 0),
        bar(None, START),
        bar("LONELY", "2023-06-01", 5, None),
    ]
    for symbol in range(20):
        price = 100.0
        for day, name in enumerate(expected):
            drift, volatility, base_volume = regime_params[name]
            price *= 1 + rng.gauss(drift, volatility)
            volume = base_volume + rng.randint(0, 30)
            rows.append(bar(f"S{symbol}", START + timedelta(day), price, volume))
    labelled = regimes.label_regimes(get_priced_bars(create_dataframe(spark, rows)))
    actual = collect_sorted_tuples(labelled.where("converged"), "trade_date", "regime")
    assert len(actual) == len(expected)
    assert sum(regime == name for (_, regime), name in zip(actual, expected)) >= 92


@pytest.mark.parametrize("days", [1, 2, 30])
def test_state_probabilities_sum_to_one_for_constant_features(days):
    probs, _ = regimes.fit_state_probabilities(np.ones((days, 3)))
    assert probs.sum(axis=1) == pytest.approx(np.ones(days))


def test_adjusts_for_splits_and_ignores_other_price_jumps(spark):
    def make_history(symbol, scale_fn):
        return [
            bar(
                symbol,
                START + timedelta(day, hours=hour),
                (600 + day) / scale,
                round(60 * scale),
            )
            for day in range(20)
            for hour in range(3)
            for scale in [scale_fn(day, hour)]
        ]

    rows = [
        *make_history(
            "TWICE", lambda day, _: (2 if day >= 5 else 1) * (3 if day >= 12 else 1)
        ),
        *make_history("REVERSE", lambda day, _: 0.1 if day >= 19 else 1),
        *make_history(
            "BAD_TICK", lambda day, hour: 10 if (day, hour) in ((4, 2), (9, 0)) else 1
        ),
        *make_history("BAD_DAY", lambda day, _: 2 if day == 8 else 1),
        *make_history("ODD_FALL", lambda day, _: 1.74 if day >= 8 else 1),
        *make_history(
            "MIDDAY_FALL", lambda day, hour: 2 if (day, hour) >= (8, 1) else 1
        ),
        bar("ONCE", START, 5, None, open=None, high=0, low=-1),
    ]
    bars = get_priced_bars(create_dataframe(spark, rows))
    assert collect_sorted_tuples(
        splits.detect_splits(bars), "symbol", "trade_date", "split_ratio"
    ) == [
        ("REVERSE", date(2024, 1, 20), 0.1),
        ("TWICE", date(2024, 1, 6), 2.0),
        ("TWICE", date(2024, 1, 13), 3.0),
    ]
    adjusted = splits.adjust_for_splits(bars).collect()
    assert len(adjusted) == len(rows)
    for row in adjusted:
        if split_factor := {"TWICE": 6, "REVERSE": 0.1}.get(row.symbol):
            expected = ((599 + row.bar_time.day) / split_factor, 60 * split_factor)
            assert (row.adjusted_close, row.adjusted_volume) == pytest.approx(
                expected, abs=1e-4
            )
        else:
            assert (row.adjusted_close, row.adjusted_volume) == (
                float(row.close_price),
                row.volume,
            )

    changes = splits.compute_total_changes(splits.adjust_for_splits(bars))
    ((_, *totals),) = collect_sorted_tuples(changes.where("symbol = 'TWICE'"))
    assert totals == pytest.approx(
        (6, 619 / 36 - 100, 619 / 6 - 100, 60 * 360), abs=1e-3
    )


def test_split_adjustment_includes_bars_with_invalid_close(spark):
    rows = [
        bar("A", START + timedelta(day), 50 if day >= 6 else 100)
        for day in range(1, 12)
    ]
    rows += [bar("A", START, None, 7), bar("A", START + timedelta(12), 0, 9)]
    rows += [bar("B", START, -1, 3)]
    adjusted = splits.adjust_for_splits(create_dataframe(spark, rows))
    assert collect_sorted_tuples(adjusted.where("volume < 100"), "adjusted_volume") == [
        (3,),
        (9,),
        (14,),
    ]
    assert collect_sorted_tuples(splits.compute_total_changes(adjusted)) == [
        ("A", 2, -50, 0, 14 + 5 * 200 + 6 * 100 + 9),
        ("B", 1, None, None, 3),
    ]


def test_adjusted_history_contains_all_deduplicated_bars(spark, sample):
    deduplicated = latest_bars(read_table(spark, sample, "time_series"))
    columns = ("symbol", "bar_time", "volume")
    adjusted = JOBS["split_adjusted_history"](spark, sample)
    assert_tables_equal(adjusted.select(*columns), deduplicated.select(*columns))
