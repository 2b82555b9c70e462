"""Market regime detection: calm, trending or turbulent.

Spark aggregates all symbols into four features per trading day. A Gaussian hidden Markov model is
then fitted to that small daily series (Baum-Welch; Rabiner, 1989). Unlike clustering individual
days, an HMM models state persistence, so a single outlier does not end a regime.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.prices import price_ratio
from barloom.operators.daily import daily_closes, symbol_day_window, filter_trading_days

REGIMES = ("calm", "trending", "turbulent")
FEATURES = ("market_return", "volatility", "relative_volume", "trend")

# Log changes beyond these limits are assumed to be bad ticks or splits and are clipped.
MAX_MOVE = 0.15
MAX_VOLUME_SURPRISE = 3.0
TREND_DAYS = 5

# Prior pseudo-counts, in days, that prevent rapid switching and state collapse on short histories.
_STAY_PRIOR = 8.0
_SWITCH_PRIOR = 0.5
_VARIANCE_PRIOR = 2.0
_MAX_ITERATIONS = 200


def build_market_features(bars: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` for each trading day by averaging across symbols."""
    daily = daily_closes(
        bars,
        F.min_by("close_price", "bar_time").alias("first_close"),
        F.log(F.sum(F.greatest("volume", F.lit(0))) + 1).alias("log_volume"),
    )
    base = F.coalesce(F.lag("daily_close").over(symbol_day_window()), "first_close")
    surprise = F.col("log_volume") - F.avg("log_volume").over(
        Window.partitionBy("symbol")
    )
    limits = {"move": MAX_MOVE, "surprise": MAX_VOLUME_SURPRISE}
    daily = daily.withColumns(
        {"move": F.log(price_ratio("daily_close", base)), "surprise": surprise}
    )
    daily = daily.withColumns(
        {
            name: F.least(F.greatest(name, F.lit(-cap)), F.lit(cap))
            for name, cap in limits.items()
        }
    )
    market = daily.groupBy("trade_date").agg(
        F.count("*").alias("symbol_count"),
        F.avg("move").alias("market_return"),
        F.avg(F.abs("move")).alias("volatility"),
        F.exp(F.avg("surprise")).alias("relative_volume"),
    )
    trend_window = Window.orderBy("trade_date").rowsBetween(1 - TREND_DAYS, 0)
    trend = F.sum("market_return").over(trend_window)
    return filter_trading_days(market).withColumn("trend", trend).drop("day_no")


def _forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each day's posterior state probabilities and the expected transition counts."""
    forward = likelihood.copy()
    backward = np.ones_like(likelihood)
    for day in range(1, len(forward)):
        forward[day] *= forward[day - 1] @ transitions / forward[day - 1].sum()
    for day in range(len(forward) - 2, -1, -1):
        backward[day] = transitions @ (likelihood[day + 1] * backward[day + 1])
        backward[day] /= backward[day].sum()
    joint_probs = (
        forward[:-1, :, None] * transitions * (likelihood * backward)[1:, None, :]
    )
    posteriors = forward * backward
    return (
        posteriors / posteriors.sum(axis=1, keepdims=True),
        (joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)).sum(axis=0),
    )


def fit_state_probabilities(features: np.ndarray) -> tuple[np.ndarray, bool]:
    """Fit the HMM to daily observations of volatility, trend strength and volume.

    Returns each day's posterior probabilities in ``REGIMES`` order, and whether the fit converged.
    """
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-9
    )
    is_volatile = features[:, 0] > np.quantile(features[:, 0], 0.75)
    initial_states = np.where(
        is_volatile, 2, features[:, 1] > np.quantile(features[:, 1], 0.6)
    )
    posteriors = np.eye(3)[initial_states]
    transition_counts = np.zeros((3, 3))
    for _ in range(_MAX_ITERATIONS):
        state_counts = posteriors.sum(axis=0)[:, None]
        means = posteriors.T @ features / (state_counts + 1e-9)
        squared_deviations = (features[:, None, :] - means) ** 2
        scatter = (posteriors[:, :, None] * squared_deviations).sum(axis=0)
        variances = (scatter + _VARIANCE_PRIOR) / (state_counts + _VARIANCE_PRIOR)
        log_lik = -0.5 * (squared_deviations / variances + np.log(variances)).sum(
            axis=2
        )
        smoothed = transition_counts + _SWITCH_PRIOR + _STAY_PRIOR * np.eye(3)
        previous_posteriors = posteriors
        posteriors, transition_counts = _forward_backward(
            np.exp(log_lik - log_lik.max(axis=1, keepdims=True)),
            smoothed / smoothed.sum(axis=1, keepdims=True),
        )
        if converged := bool(np.abs(posteriors - previous_posteriors).max() < 1e-9):
            break
    *others, turbulent = np.argsort(means[:, 0], kind="stable")
    return (
        posteriors[:, [*sorted(others, key=lambda state: means[state, 1]), turbulent]],
        converged,
    )


def _label_days(days: pa.Table) -> pa.Table:
    days = days.sort_by("trade_date")
    volatility, trend, volume = (
        days[name].to_numpy().round(12)
        for name in ("volatility", "trend", "relative_volume")
    )
    features = np.column_stack(
        [np.log(volatility + 1e-6), np.abs(trend), np.log(volume)]
    )
    posteriors, converged = fit_state_probabilities(features)
    labelled = days.append_column(
        "regime", pa.array(REGIMES).take(posteriors.argmax(axis=1))
    )
    labelled = labelled.append_column("confidence", pa.array(posteriors.max(axis=1)))
    return labelled.append_column("converged", pa.repeat(converged, days.num_rows))


def label_regimes(bars: DataFrame) -> DataFrame:
    """Return each trading day's features, most likely ``regime`` and its posterior probability."""
    features = build_market_features(bars)
    schema = (
        features.schema.toNullable().add("regime", "string").add("confidence", "double")
    )
    labelled = features.groupBy().applyInArrow(
        _label_days, schema.add("converged", "boolean")
    )
    regime_columns = ("regime", "confidence", "converged")
    return labelled.select("trade_date", *regime_columns, "symbol_count", *FEATURES)
