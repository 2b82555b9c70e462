"""What each exact analysis must return, as DuckDB SQL. The tests compare the two."""

from barloom.operators import sql as base
from barloom.operators.sql import (
    DAILY_CLOSES,
    WATCHLIST_MEMBERS,
    MONTHLY_BARS,
    PRICED_BARS,
    TRADED_BARS,
    latest_bars_sql,
    percent_change_sql,
    summaries_sql,
    unique_bars_sql,
)

_DAILY_SUMMARIES = summaries_sql(unique_bars_sql(), "symbol, trade_date")
_NUMBERED_BARS = f"""(
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_time) AS n FROM {PRICED_BARS})"""

RESAMPLE_BARS = f"""
    SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), bar_time) AS bucket_start,
        first(open_price ORDER BY bar_time) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, last(close_price ORDER BY bar_time) AS close_price,
        sum(volume)::BIGINT AS volume, count(*) AS bar_count
    FROM (SELECT *, unnest([30, 60, 1440]) AS width_minutes FROM {latest_bars_sql()})
    GROUP BY ALL"""

GAP_FILLED_BARS = f"""
    WITH bars AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, bar_time) AS slot FROM {PRICED_BARS}),
    grid AS (
        SELECT symbol, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot
        FROM bars GROUP BY symbol, trade_date),
    traded AS (
        SELECT symbol, slot, coalesce(sum(volume), 0)::BIGINT AS units FROM bars GROUP BY ALL)
    SELECT grid.symbol, grid.slot AS slot_start, close_price, coalesce(units, 0) AS volume,
        units IS NULL AS is_filled
    FROM grid LEFT JOIN traded USING (symbol, slot)
    ASOF JOIN bars
        ON grid.symbol = bars.symbol AND grid.slot + INTERVAL 15 MINUTE > bars.bar_time"""

DAILY_RETURNS = f"""
    SELECT symbol, trade_date, daily_close, lag(trade_date) OVER days AS previous_date,
        daily_close::DOUBLE / lag(daily_close) OVER days - 1 AS daily_return,
        if(daily_open > 0, daily_open::DOUBLE / lag(daily_close) OVER days - 1, NULL)
            AS overnight_gap
    FROM (
        SELECT symbol, trade_date, first(open_price ORDER BY bar_time) AS daily_open,
            last(close_price ORDER BY bar_time) AS daily_close
        FROM {PRICED_BARS} GROUP BY ALL)
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)"""

RUNNING_VWAP = f"""
    SELECT symbol, bar_time, (sum(weight) OVER so_far)::BIGINT AS running_volume,
        sum(close_price::DOUBLE * weight) OVER so_far / nullif(running_volume, 0) AS vwap
    FROM (SELECT *, if(volume > 0, volume, 0) AS weight FROM {PRICED_BARS})
    WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY bar_time)"""

INTRADAY_RATIOS = f"""
    SELECT symbol, trade_date,
        ticks / lag(ticks) OVER (PARTITION BY symbol, trade_date ORDER BY bar_time) AS ratio
    FROM {PRICED_BARS} QUALIFY ratio IS NOT NULL"""

REALIZED_VOLATILITY = f"""
    SELECT symbol, trade_date, count(*) AS move_count, sqrt(sum(ln(ratio) ^ 2)) AS volatility,
        max(abs(ln(ratio))) AS largest_move
    FROM ({INTRADAY_RATIOS}) GROUP BY ALL"""

TRAILING_DAY_RANGE = f"""
    SELECT symbol, bar_time, count(*) OVER span AS bar_count,
        max(close_price) OVER span AS high_close, min(close_price) OVER span AS low_close,
        (sum(coalesce(volume, 0)) OVER span)::BIGINT AS span_volume
    FROM {PRICED_BARS}
    WINDOW span AS (PARTITION BY symbol ORDER BY epoch_us(bar_time) RANGE 86399999999 PRECEDING)"""

MOVING_AVERAGE_CROSSOVERS = f"""
    SELECT symbol, trade_date, if(4 * fast > slow, 'up', 'down') AS direction,
        fast / 5e4 AS fast_mean, slow / 2e5 AS slow_mean
    FROM (
        SELECT symbol, trade_date, sum(ticks) OVER (days ROWS 4 PRECEDING) AS fast,
            sum(ticks) OVER (days ROWS 19 PRECEDING) AS slow
        FROM {DAILY_CLOSES}
        WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
        QUALIFY row_number() OVER days >= 20)
    QUALIFY (4 * fast > slow)
        <> lag(4 * fast > slow) OVER (PARTITION BY symbol ORDER BY trade_date)"""

ROLLING_PRICE_BANDS = f"""
    SELECT symbol, bar_time, close_price, avg(ticks) OVER recent / 1e4 AS middle_band,
        middle_band + stddev_pop(ticks) OVER recent / 5e3 AS upper_band,
        middle_band - stddev_pop(ticks) OVER recent / 5e3 AS lower_band
    FROM {_NUMBERED_BARS}
    WINDOW recent AS (PARTITION BY symbol ORDER BY bar_time ROWS 19 PRECEDING)
    QUALIFY n >= 20"""

EXPONENTIAL_AVERAGES = f"""
    WITH RECURSIVE bars AS MATERIALIZED {_NUMBERED_BARS},
    walk AS (
        SELECT symbol, bar_time, n, ticks / 1e4 AS fast, ticks / 1e4 AS slow, 1::DOUBLE AS signal
        FROM bars WHERE n = 1
        UNION ALL
        SELECT b.symbol, b.bar_time, b.n,
            w.fast + (ticks / 1e4 - w.fast) * 2 / 13 AS next_fast,
            w.slow + (ticks / 1e4 - w.slow) * 2 / 27 AS next_slow,
            w.signal + (next_fast / next_slow - w.signal) * 2 / 10
        FROM walk AS w JOIN bars AS b ON b.symbol = w.symbol AND b.n = w.n + 1)
    SELECT symbol, bar_time, fast AS fast_average, slow AS slow_average, signal AS trend_signal
    FROM walk"""

RELATIVE_STRENGTH = f"""
    WITH RECURSIVE changes AS MATERIALIZED (
        SELECT symbol, trade_date, row_number() OVER days - 1 AS n,
            greatest(ticks - lag(ticks) OVER days, 0) / 1e4 AS gain,
            greatest(lag(ticks) OVER days - ticks, 0) / 1e4 AS loss
        FROM {DAILY_CLOSES} WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)),
    walk AS (
        SELECT symbol, max(trade_date) AS trade_date, max(n) AS n,
            avg(gain) AS average_gain, avg(loss) AS average_loss
        FROM changes WHERE n BETWEEN 1 AND 14 GROUP BY symbol HAVING count(*) = 14
        UNION ALL
        SELECT c.symbol, c.trade_date, c.n,
            (13 * average_gain + gain) / 14, (13 * average_loss + loss) / 14
        FROM walk AS w JOIN changes AS c ON c.symbol = w.symbol AND c.n = w.n + 1)
    SELECT * EXCLUDE (n), 100 * average_gain / nullif(average_gain + average_loss, 0) AS strength
    FROM walk"""

MAX_DRAWDOWN = f"""
    WITH bars AS (
        SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY bar_time) AS peak
        FROM {PRICED_BARS}),
    troughs AS (
        SELECT * FROM bars WHERE close_price < peak
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY
            (ticks::HUGEINT << 90) // (peak * 10000)::HUGEINT, bar_time) = 1)
    SELECT symbol, coalesce(1 - t.close_price::DOUBLE / t.peak, 0) AS drawdown,
        (SELECT min(b.bar_time) FROM bars AS b
         WHERE b.symbol = t.symbol AND b.close_price = t.peak) AS peak_time,
        t.peak AS peak_close, t.bar_time AS trough_time, t.close_price AS trough_close,
        (SELECT min(b.bar_time) FROM bars AS b
         WHERE b.symbol = t.symbol AND b.bar_time > t.bar_time AND b.close_price >= t.peak)
            AS recovery_time
    FROM (SELECT DISTINCT symbol FROM bars) LEFT JOIN troughs AS t USING (symbol)"""

SWING_POINTS = f"""
    WITH RECURSIVE bars AS MATERIALIZED {_NUMBERED_BARS},
    walk AS (
        SELECT symbol, n, true AS seeks_peak, n AS candidate, ticks AS level,
            NULL::BIGINT AS confirms
        FROM bars WHERE n = 1
        UNION ALL
        SELECT symbol, n, seeks_peak <> reverses,
            if(reverses OR extends, n, candidate), if(reverses OR extends, ticks, level),
            if(reverses, candidate, NULL)
        FROM (
            SELECT b.symbol, b.n, ticks, seeks_peak, candidate, level,
                if(seeks_peak, ticks > level, ticks < level) AS extends,
                if(seeks_peak, 100 * ticks <= 97 * level, 100 * ticks >= 103 * level) AS reverses
            FROM walk AS w JOIN bars AS b ON b.symbol = w.symbol AND b.n = w.n + 1))
    SELECT w.symbol, point.bar_time, point.close_price,
        if(seeks_peak, 'trough', 'peak') AS swing_kind, proof.bar_time AS confirmed_at
    FROM walk AS w
    JOIN bars AS point ON point.symbol = w.symbol AND point.n = w.confirms
    JOIN bars AS proof ON proof.symbol = w.symbol AND proof.n = w.n"""

VOLUME_SPIKES = f"""
    SELECT symbol, trade_date, day_volume, median(day_volume) OVER earlier AS usual_volume,
        day_volume / usual_volume AS spike_ratio
    FROM (
        SELECT symbol, trade_date, sum(volume)::BIGINT AS day_volume
        FROM {TRADED_BARS} GROUP BY ALL)
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 20 AND day_volume > 3 * usual_volume"""

INTRADAY_VOLUME_PROFILE = f"""
    SELECT *, slot_volume / sum(slot_volume) OVER (PARTITION BY symbol) AS volume_share,
        sum(slot_volume) OVER (PARTITION BY symbol ORDER BY slot_time)
            / sum(slot_volume) OVER (PARTITION BY symbol) AS cumulative_share
    FROM (
        SELECT symbol, strftime(time_bucket(INTERVAL 15 MINUTE, bar_time), '%H:%M') AS slot_time,
            sum(volume)::BIGINT AS slot_volume, count(DISTINCT trade_date) AS active_days
        FROM {TRADED_BARS} GROUP BY ALL)"""

TOP_MOVERS = f"""
    WITH days AS {_DAILY_SUMMARIES}
    SELECT trade_date, board,
        (row_number() OVER (PARTITION BY trade_date, board ORDER BY score DESC, symbol))::INTEGER
            AS place,
        symbol, percent_diff, total_volume
    FROM (
        SELECT *, 'gainers' AS board, percent_diff::DECIMAL(30, 2) AS score FROM days
        UNION ALL SELECT *, 'losers', -percent_diff FROM days
        UNION ALL SELECT *, 'active', total_volume FROM days)
    WHERE score > 0 QUALIFY place <= 10"""

PEAK_TIME_DISTRIBUTION = f"""
    SELECT *, peak_count / sum(peak_count) OVER (PARTITION BY peak_kind, weekday_no) AS peak_share
    FROM (
        SELECT peak_kind, isodow(moment)::INTEGER AS weekday_no,
            hour(moment)::INTEGER AS clock_hour,
            count(*) AS peak_count
        FROM (
            SELECT unnest(['max_volume', 'max_close', 'min_close']) AS peak_kind,
                unnest([max_volume_time, max_close_time, min_close_time]) AS moment
            FROM {_DAILY_SUMMARIES})
        WHERE moment IS NOT NULL GROUP BY ALL)"""

_MARKET_DAYS = f"""(
    SELECT trade_date, count(*) FILTER (change > 0) AS risers,
        count(*) FILTER (change < 0) AS fallers, count(*) FILTER (change = 0) AS unchanged,
        median(change) AS market_return
    FROM {base.DAILY_RETURNS} GROUP BY trade_date HAVING count(*) >= 3)"""

MARKET_INDEX = f"""
    SELECT *, 100 * product(1 + market_return) OVER (ORDER BY trade_date) AS index_level
    FROM {_MARKET_DAYS}"""

MARKET_BETA = f"""
    SELECT symbol, count(*) AS day_count,
        if(count(DISTINCT market_return) > 1, regr_slope(change, market_return), NULL) AS beta,
        if(beta IS NOT NULL AND count(DISTINCT change) > 1, corr(change, market_return), NULL)
            AS correlation
    FROM {base.DAILY_RETURNS} JOIN {_MARKET_DAYS} USING (trade_date)
    GROUP BY symbol HAVING count(*) >= 20"""

CONVERTED_RATES = f"""
    WITH bars AS {PRICED_BARS}
    SELECT symbol, bar_time, close_price, if(is_fresh, quoted_at, NULL) AS rate_time,
        if(is_fresh, quote, NULL) AS exchange_rate,
        close_price::DOUBLE * exchange_rate AS converted_close
    FROM (
        SELECT *, quoted_at >= bar_time - INTERVAL 60 MINUTE AS is_fresh
        FROM (FROM bars WHERE symbol <> 'QUVLOM') ASOF LEFT JOIN (
            SELECT bar_time AS quoted_at, close_price AS quote FROM bars WHERE symbol = 'QUVLOM')
        ON bar_time >= quoted_at)"""

WATCHLIST_DAILY_SUMMARY = f"""
    SELECT list_id, trade_date, count(*) AS traded_symbols,
        sum(total_volume)::BIGINT AS total_volume,
        count(*) FILTER (percent_diff > 0) AS risers, count(*) FILTER (percent_diff < 0) AS fallers,
        first(symbol ORDER BY percent_diff DESC, symbol) FILTER (percent_diff IS NOT NULL)
            AS best_symbol
    FROM {WATCHLIST_MEMBERS} JOIN {_DAILY_SUMMARIES} USING (symbol) GROUP BY list_id, trade_date"""

WATCHLIST_CORRELATIONS = f"""
    WITH members AS {WATCHLIST_MEMBERS}, changes AS {base.DAILY_RETURNS}
    SELECT symbol_a, symbol_b, count(*) AS common_days,
        if(count(DISTINCT x.change) > 1 AND count(DISTINCT y.change) > 1,
            corr(x.change, y.change), NULL) AS correlation
    FROM (
        SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
        FROM members AS a JOIN members AS b ON a.list_id = b.list_id AND a.symbol < b.symbol)
    JOIN changes AS x ON x.symbol = symbol_a
    JOIN changes AS y ON y.symbol = symbol_b AND y.trade_date = x.trade_date
    GROUP BY symbol_a, symbol_b HAVING count(*) >= 20"""

CO_MOVEMENT_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
        FROM ({WATCHLIST_CORRELATIONS}) WHERE correlation >= 0.6),
    reach AS (
        SELECT symbol, other FROM links
        UNION
        SELECT reach.symbol, links.other FROM reach JOIN links ON links.symbol = reach.other)
    SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
    FROM reach GROUP BY symbol"""

MONTHLY_MOMENTUM = f"""
    WITH bars AS (FROM {MONTHLY_BARS} WHERE close_price > 0)
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY yearly_change DESC) AS market_rank,
        (1 + 10 * (market_rank - 1) // count(*) OVER (PARTITION BY month_start))::INTEGER AS decile
    FROM (
        SELECT b.symbol, b.month_start,
            {percent_change_sql("a.close_price", "b.close_price")} AS yearly_change
        FROM bars AS a JOIN bars AS b
            ON a.symbol = b.symbol AND a.month_start + INTERVAL 12 MONTH = b.month_start)"""

_MONTH_CELLS = ", ".join(
    f"max(change) FILTER (month(month_start) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

MONTHLY_CHANGE_GRID = f"""
    SELECT symbol, year(month_start)::INTEGER AS calendar_year, count(*)::INTEGER AS month_count,
        {_MONTH_CELLS}
    FROM (SELECT *, {percent_change_sql("open_price", "close_price")} AS change FROM {MONTHLY_BARS})
    GROUP BY symbol, calendar_year"""

STRATEGY_BACKTEST = f"""
    WITH signals AS (
        SELECT *, coalesce(ticks > lag(ticks, 5) OVER days, false) AS is_up,
            ticks / lag(ticks) OVER days AS ratio, ticks / first(ticks) OVER days AS held
        FROM {DAILY_CLOSES} WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)),
    positions AS (
        SELECT *, lag(is_up, 1, false) OVER days AS is_in, lag(is_up, 2, false) OVER days AS was_in
        FROM signals WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)),
    accounts AS MATERIALIZED (
        SELECT *, product(if(was_in, ratio, 1) * if(is_in = was_in, 1, 0.999))
            OVER (PARTITION BY symbol ORDER BY trade_date) AS worth
        FROM positions),
    members AS (FROM {WATCHLIST_MEMBERS} SEMI JOIN accounts USING (symbol)),
    list_days AS (SELECT DISTINCT list_id, trade_date FROM members JOIN accounts USING (symbol))
    SELECT list_id, grid.trade_date, avg(coalesce(worth, 1)) AS strategy_value,
        avg(coalesce(held, 1)) AS hold_value, count(*) FILTER (is_in) AS invested_symbols
    FROM (FROM list_days JOIN members USING (list_id)) AS grid
    ASOF LEFT JOIN accounts
        ON grid.symbol = accounts.symbol AND grid.trade_date >= accounts.trade_date
    GROUP BY ALL"""
