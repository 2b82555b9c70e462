"""Query entry points that run the market analytics on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analytics import (
    backtest,
    clipping,
    currency,
    drawdown,
    indicators,
    intraday,
    market,
    monthly,
    resampling,
    splits,
    swings,
    volume,
    watchlists,
)
from barloom.operators.daily import daily_changes
from barloom.operators.dedup import (
    latest_bars,
    get_latest_monthly_bars,
    get_priced_bars,
    get_traded_bars,
    deduplicate_bars,
)
from barloom.operators.neighbours import find_nearest_neighbours
from barloom.operators.segments import SegmentPlan
from barloom.operators.vectors import build_return_vectors
from barloom.schema import KEY_COLUMNS
from barloom.sinks.table import StoredTable
from barloom.sources.tables import read_table
from barloom.workspace import materialize, new_scratch_path


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "time_series")


def _load_priced_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_priced_bars(_rows(spark, data_dir))


def _load_bar_blocks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SegmentPlan]:
    """Load priced bars and their segment plan for queries that run within a day's partition."""
    raw_bars = _rows(spark, data_dir)
    segments = SegmentPlan.plan(raw_bars)
    return get_priced_bars(segments.gather(raw_bars)), segments


def _load_close_histories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SegmentPlan]:
    """Load closes for full-history queries, materialized because they are read several times."""
    closes = materialize(
        _load_priced_bars(spark, data_dir).select(*KEY_COLUMNS, "close_price")
    )
    return closes, SegmentPlan.plan(closes)


def resample_bars(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resample to 30-minute, hourly and daily bars and write them partitioned by width."""
    table = StoredTable(
        spark, root or new_scratch_path(spark, "resampled"), by_value="width_minutes"
    )
    return table.replace(resampling.resample_landed(_rows(spark, data_dir))).read()


def gap_filled_bars(
    spark: SparkSession, data_dir: str, width_minutes: int = 15
) -> DataFrame:
    """Resample each symbol's day to regular intervals, forward-filling the close across gaps."""
    return resampling.fill_gaps(_load_priced_bars(spark, data_dir), width_minutes)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily close-to-close returns and their overnight component."""
    return daily_changes(_load_priced_bars(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's cumulative volume and running volume-weighted average close."""
    return intraday.running_vwap(*_load_bar_blocks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intraday realized volatility per symbol and day."""
    return intraday.realized_volatility(*_load_bar_blocks(spark, data_dir))


def trailing_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour high, low and volume at each bar."""
    raw_bars = _rows(spark, data_dir)
    return intraday.trailing_day_range(
        get_priced_bars(raw_bars), SegmentPlan.plan(raw_bars)
    )


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily tail quantiles of bar-to-bar returns across the market."""
    return intraday.return_tails(*_load_bar_blocks(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a symbol's 5-day moving average crosses its 20-day moving average."""
    return indicators.find_crossovers(_load_priced_bars(spark, data_dir))


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands at two standard deviations."""
    return indicators.compute_price_bands(*_load_close_histories(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages and a trend signal for each symbol."""
    return indicators.exponential_averages(*_load_close_histories(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI, 0-100) per symbol and day."""
    return indicators.relative_strength(_load_priced_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's maximum drawdown and its recovery time."""
    return drawdown.max_drawdown(*_load_bar_blocks(spark, data_dir))


def swing_points(spark: SparkSession, data_dir: str, percent: int = 3) -> DataFrame:
    """Find each symbol's swing highs and lows that were confirmed by a reversal."""
    return swings.swing_points(*_load_close_histories(spark, data_dir), percent)


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's bar-to-bar volatility, sigma-clipped to exclude bad ticks and jumps."""
    return clipping.clipped_volatility(*_load_close_histories(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a symbol traded over three times its baseline volume."""
    return volume.detect_volume_spikes(get_traded_bars(_rows(spark, data_dir)))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution over 15-minute intervals of the day."""
    return volume.compute_intraday_profile(get_traded_bars(_rows(spark, data_dir)))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bar volume quantiles for each symbol."""
    return volume.compute_volume_quantiles(latest_bars(_rows(spark, data_dir)))


def top_movers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """List each day's top gainers, top losers and most active symbols."""
    return market.rank_top_movers(deduplicate_bars(_rows(spark, data_dir)), top_n)


def peak_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of daily peaks by weekday and hour."""
    return market.count_peak_times(deduplicate_bars(_rows(spark, data_dir)))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth, the median return and an index compounded from it."""
    return market.market_index(_load_priced_bars(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the market."""
    return market.market_beta(_load_priced_bars(spark, data_dir))


def converted_rates(
    spark: SparkSession, data_dir: str, pair: str = "QUVLOM"
) -> DataFrame:
    """Convert each close to another currency using the exchange rate as of its bar time."""
    return currency.convert_currency(_load_priced_bars(spark, data_dir), pair)


def watchlist_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each watchlist by day: volume, advancers, decliners and the best performer."""
    watchlists_df = read_table(spark, data_dir, "watchlists")
    return watchlists.summarize_watchlist_days(
        deduplicate_bars(_rows(spark, data_dir)), watchlists_df
    )


def strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 5,
    trade_cost: float = 0.001,
) -> DataFrame:
    """Backtest a trend-following strategy on each watchlist against a buy-and-hold benchmark."""
    watchlists_df = read_table(spark, data_dir, "watchlists")
    return backtest.backtest_watchlists(
        _load_priced_bars(spark, data_dir), watchlists_df, lookback_days, trade_cost
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of symbols that share a watchlist."""
    watchlists_df = read_table(spark, data_dir, "watchlists")
    return watchlists.compute_correlations(
        _load_priced_bars(spark, data_dir), watchlists_df
    )


def co_movement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist symbols into connected components of correlated pairs."""
    watchlists_df = read_table(spark, data_dir, "watchlists")
    return watchlists.co_movement_groups(
        _load_priced_bars(spark, data_dir), watchlists_df
    )


def similar_symbols(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each symbol's nearest neighbours across the market by daily return similarity."""
    bars, _ = _load_bar_blocks(spark, data_dir)
    return find_nearest_neighbours(build_return_vectors(bars), count)


def monthly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols each month by their twelve-month change."""
    return monthly.rank_by_momentum(
        get_latest_monthly_bars(read_table(spark, data_dir, "monthly_series"))
    )


def monthly_change_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each symbol's monthly changes into one row per year."""
    return monthly.pivot_monthly_changes(
        get_latest_monthly_bars(read_table(spark, data_dir, "monthly_series"))
    )


def detected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the splits and redenominations detected in the bars, for review before adjustment."""
    return splits.detect_splits(_load_priced_bars(spark, data_dir))


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust every bar's prices and volume for all detected splits."""
    return splits.adjust_for_splits(materialize(latest_bars(_rows(spark, data_dir))))


def split_adjusted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's unadjusted and split-adjusted change over its full history."""
    return splits.compute_total_changes(split_adjusted_history(spark, data_dir))
