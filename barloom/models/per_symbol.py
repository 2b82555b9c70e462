"""Per-symbol trend and volatility models, fitted to monthly or daily series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.series import build_symbol_table
from barloom.operators.daily import daily_returns

MAX_PERSISTENCE = 0.95
GRID_STEPS_PER_UNIT = 20


def fit_growth_trends(monthly_bars: DataFrame, min_months: int = 12) -> DataFrame:
    """Regress log close on month for each symbol and forecast one month ahead."""
    points = monthly_bars.filter(F.col("close_price") > 0).select(
        "symbol",
        (F.year("month_start") * 12 + F.month("month_start")).alias("month_no"),
        F.log("close_price").alias("level"),
    )
    slope = F.regr_slope("level", "month_no")
    next_log_close = F.avg("level") + slope * (
        F.max("month_no") + 1 - F.avg("month_no")
    )
    trends = points.groupBy("symbol").agg(
        F.count("*").cast("int").alias("month_count"),
        F.exp(slope).alias("monthly_growth"),
        F.exp(next_log_close).alias("next_close"),
        F.when(F.min("level") < F.max("level"), F.regr_r2("level", "month_no")).alias(
            "r_squared"
        ),
    )
    return trends.filter(F.col("month_count") >= min_months)


def _garch_parameter_grid() -> tuple[np.ndarray, np.ndarray]:
    steps = round(MAX_PERSISTENCE * GRID_STEPS_PER_UNIT)
    pairs = [(i, j) for i in range(steps + 1) for j in range(steps + 1 - i)]
    alpha, beta = np.array(pairs).T / GRID_STEPS_PER_UNIT
    # Floating-point rounding can push alpha + beta just above MAX_PERSISTENCE at the boundary.
    return alpha, beta - np.maximum(alpha + beta - MAX_PERSISTENCE, 0.0)


def forecast_volatility(bars: DataFrame, min_days: int = 40) -> DataFrame:
    """Forecast each symbol's next-day volatility using GARCH(1,1) with variance targeting.

    ``alpha`` weights the previous squared return and ``beta`` the previous variance. A vectorized
    grid search selects the maximum-likelihood pair for each symbol.
    """
    alpha, beta = _garch_parameter_grid()

    def fit_garch(group: pa.Table) -> pa.Table:
        squared_returns = (
            group.sort_by("trade_date")["daily_return"].to_numpy()[:, None] ** 2
        )
        variance = np.full(
            (len(squared_returns) + 1, len(alpha)), squared_returns.mean()
        )
        arch_terms = (
            1 - alpha - beta
        ) * squared_returns.mean() + alpha * squared_returns
        for day, arch_term in enumerate(arch_terms):
            variance[day + 1] = arch_term + beta * variance[day]
        best_idx = (
            (np.log(variance[:-1]) + squared_returns / variance[:-1])
            .sum(axis=0)
            .argmin()
        )
        return build_symbol_table(
            group,
            day_count=[len(squared_returns)],
            alpha=[alpha[best_idx]],
            beta=[beta[best_idx]],
            next_volatility=[np.sqrt(variance[-1, best_idx])],
        )

    symbol_window = Window.partitionBy("symbol")
    has_nonzero_return = F.bool_or(F.col("daily_return") != 0).over(symbol_window)
    is_eligible = has_nonzero_return & (F.count("*").over(symbol_window) >= min_days)
    returns = daily_returns(bars).withColumn("fits", is_eligible)
    schema = "symbol string, day_count long, alpha double, beta double, next_volatility double"
    return returns.filter("fits").groupBy("symbol").applyInArrow(fit_garch, schema)
