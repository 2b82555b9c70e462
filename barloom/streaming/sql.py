"""DuckDB reference queries that the tests compare with each streaming job's final output."""

from barloom.operators.sql import (
    BAR_COLUMNS,
    HAS_KEY,
    latest_bars_sql,
    mart,
    same_values,
    unique_bars_sql,
)
from barloom.plans.sql import VALIDATED_LINES, REPLY_LINES, ROUTED_REPLIES

STREAM_DAILY_MART = mart(unique_bars_sql(), "symbol, trade_date")

STREAM_DISTINCT_BARS = (
    f"FROM {unique_bars_sql()} UNION FROM {unique_bars_sql('time_series_s3')}"
)

STREAM_SLIDING_ACTIVITY = f"""
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, bar_time) - to_minutes(back) AS window_start,
        count(*) AS bar_count, sum(volume)::BIGINT AS total_volume,
        max(close_price) AS high_close, min(close_price) AS low_close
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {unique_bars_sql()}) GROUP BY ALL"""

STREAM_TRADING_SESSIONS = f"""
    SELECT symbol, min(bar_time) AS session_start, max(bar_time) AS session_end,
        count(*) AS bar_count, sum(volume)::BIGINT AS total_volume
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY bar_time) AS session_no
        FROM (
            SELECT *, bar_time > lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time)
                + INTERVAL 60 MINUTE AS opens
            FROM {unique_bars_sql()}))
    GROUP BY symbol, session_no"""

STREAM_KEYED_UPSERT = f"""
    SELECT {BAR_COLUMNS}, arrival_id, first_loaded_at FROM {latest_bars_sql()}
    JOIN (SELECT symbol, bar_time, min(loaded_at) AS first_loaded_at FROM time_series GROUP BY ALL)
    USING (symbol, bar_time)"""

STREAM_LATEST_QUOTE = f"""
    SELECT symbol, bar_time, close_price, volume, lead(bar_time) OVER older AS previous_time,
        lead(close_price) OVER older AS previous_close,
        (close_price - previous_close)::DECIMAL(10, 4) AS price_change
    FROM {latest_bars_sql()}
    WINDOW older AS (PARTITION BY symbol ORDER BY bar_time DESC)
    QUALIFY row_number() OVER older = 1"""

STREAM_PRICE_ALERTS = f"""
    WITH quotes AS (
        SELECT * FROM (SELECT DISTINCT * FROM time_series WHERE {HAS_KEY} AND close_price > 0)
        QUALIFY coalesce(bar_time > max(bar_time) OVER (PARTITION BY symbol ORDER BY arrival_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
    SELECT arrival_id, symbol, bar_time, close_price, lag(bar_time) OVER seen AS previous_time,
        lag(close_price) OVER seen AS previous_close,
        if(close_price > previous_close, 'up', 'down') AS direction
    FROM quotes
    WINDOW seen AS (PARTITION BY symbol ORDER BY arrival_id)
    QUALIFY 20 * abs(close_price - previous_close) >= previous_close"""

STREAM_STORE_MATCH = f"""
    SELECT b.arrival_id AS second_arrival_id, a.arrival_id AS first_arrival_id,
        b.symbol, b.bar_time,
        if(a.arrival_id IS NULL, NULL, {same_values("a", "b")}) AS same_values
    FROM (SELECT DISTINCT * FROM time_series_s3 WHERE {HAS_KEY}) AS b
    LEFT JOIN (SELECT DISTINCT * FROM time_series) AS a
        ON a.symbol = b.symbol AND a.bar_time = b.bar_time
        AND abs(epoch_us(a.loaded_at) - epoch_us(b.loaded_at)) <= 3600000000"""

STREAM_REPLY_INGEST = f"""
    SELECT reply_id, r.symbol, r.route,
        count(bar_time) FILTER (is_due) AS landed_lines,
        count(bar_time) FILTER (NOT is_due) AS other_day_lines,
        count(line) - count(bar_time) AS bad_lines
    FROM {ROUTED_REPLIES} AS r LEFT JOIN {REPLY_LINES} USING (reply_id)
    GROUP BY reply_id, r.symbol, r.route"""

STREAM_BRONZE_LOAD = f"""
    SELECT file_name, count(byte_offset) - count(reason) AS accepted_lines,
        count(reason) AS rejected_lines,
        coalesce(sum(volume) FILTER (reason IS NULL), 0)::BIGINT AS accepted_volume
    FROM (SELECT DISTINCT file_name FROM bronze_lines) LEFT JOIN {VALIDATED_LINES} USING (file_name)
    GROUP BY file_name"""
