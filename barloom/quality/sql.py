"""DuckDB reference queries that the tests use to verify the exact data quality reports."""

from barloom.operators.sql import (
    HAS_KEY,
    WATCHLIST_MEMBERS,
    MONTHLY_BARS,
    VALUE_COLUMNS,
    latest_bars_sql,
    same_values,
    unique_bars_sql,
)

_ARRIVALS = f"(SELECT DISTINCT * FROM time_series WHERE {HAS_KEY})"
_ON_TIME_ARRIVALS = "(FROM time_series WHERE loaded_at::DATE <= bar_time::DATE + 1)"

BAR_VALIDATION = """
    SELECT * FROM (
        SELECT arrival_id, unnest([
            if(symbol IS NULL OR bar_time IS NULL, 'null_key', NULL),
            if(bar_time = '1970-01-01', 'epoch_time', NULL),
            if(bar_time > loaded_at, 'future_bar', NULL),
            if(open_price IS NULL OR high_price IS NULL OR low_price IS NULL
                OR close_price IS NULL OR volume IS NULL, 'null_value', NULL),
            if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0,
                'non_positive_price', NULL),
            if(volume < 0, 'negative_volume', NULL),
            if(high_price < open_price OR high_price < low_price OR high_price < close_price
                OR low_price > open_price OR low_price > close_price, 'bad_range', NULL)
        ]) AS rule_name, symbol, bar_time
        FROM (SELECT DISTINCT * FROM time_series))
    WHERE rule_name IS NOT NULL"""

WATCHLIST_COVERAGE = f"""
    SELECT symbol, list_count, count(DISTINCT bar_time) AS bar_count,
        max(bar_time) AS last_bar_time,
        CASE WHEN bar_count = 0 THEN 'missing'
            WHEN last_bar_time >= '2024-03-15' THEN 'fresh' ELSE 'stale' END AS status
    FROM (SELECT symbol, count(*) AS list_count FROM {WATCHLIST_MEMBERS} GROUP BY symbol)
    LEFT JOIN time_series USING (symbol)
    GROUP BY symbol, list_count"""

INTRADAY_GAPS = f"""
    SELECT symbol, gap_start, gap_end,
        (ceil(epoch(gap_end - gap_start) / 900) - 1)::INTEGER AS missing_bars
    FROM (
        SELECT symbol, bar_time AS gap_end,
            lag(bar_time) OVER (PARTITION BY symbol, bar_time::DATE ORDER BY bar_time) AS gap_start
        FROM {latest_bars_sql()})
    WHERE gap_end > gap_start + INTERVAL 15 MINUTE"""

MISSING_DAY_RANGES = f"""
    WITH present AS (
        SELECT DISTINCT symbol, bar_time::DATE AS day FROM time_series WHERE {HAS_KEY}),
    calendar AS (
        SELECT day, row_number() OVER (ORDER BY day) AS day_no
        FROM (SELECT day FROM present GROUP BY day QUALIFY 2 * count(*) >= max(count(*)) OVER ())),
    lives AS (
        SELECT symbol, min(day) AS born, max(day) AS gone
        FROM present JOIN calendar USING (day) GROUP BY symbol),
    missed AS (
        SELECT symbol, day, day_no - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run
        FROM (SELECT * FROM lives JOIN calendar ON day BETWEEN born AND gone)
        ANTI JOIN present USING (symbol, day))
    SELECT symbol, min(day) AS first_missing, max(day) AS last_missing,
        count(*)::INTEGER AS missing_days
    FROM missed GROUP BY symbol, run"""

SYMBOL_ALIASES = """
    SELECT symbol, folded,
        first_value(symbol) OVER (PARTITION BY folded ORDER BY bar_count DESC, symbol)
            AS main_symbol,
        bar_count
    FROM (
        SELECT symbol, upper(trim(symbol, ' ' || chr(9) || chr(160))) AS folded,
            count(DISTINCT bar_time) AS bar_count
        FROM time_series WHERE symbol IS NOT NULL GROUP BY symbol)
    QUALIFY count(*) OVER (PARTITION BY folded) > 1"""


def _totals_sql(source: str, prefix: str) -> str:
    return f"""(SELECT symbol, count(*) AS {prefix}_rows, sum(volume)::BIGINT AS {prefix}_volume
        FROM {source} WHERE {HAS_KEY} GROUP BY symbol)"""


DUPLICATE_VOLUME_AUDIT = f"""
    SELECT symbol, raw_rows, distinct_rows, keyed_rows, raw_volume, distinct_volume, keyed_volume
    FROM {_totals_sql("time_series", "raw")}
    JOIN {_totals_sql(unique_bars_sql(), "distinct")} USING (symbol)
    JOIN {_totals_sql(latest_bars_sql(), "keyed")} USING (symbol)"""

_UNEQUAL_COLUMNS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in VALUE_COLUMNS.split(", ")
)

STORE_RECONCILIATION = f"""
    WITH a AS {latest_bars_sql()}, b AS {latest_bars_sql("time_series_s3")}
    SELECT symbol, bar_time,
        CASE WHEN b.arrival_id IS NULL THEN 'only_first'
            WHEN a.arrival_id IS NULL THEN 'only_second' ELSE 'different' END AS finding,
        if(finding = 'different', concat_ws(',', {_UNEQUAL_COLUMNS}), NULL) AS differing,
        a.arrival_id AS first_arrival_id, b.arrival_id AS second_arrival_id
    FROM a FULL JOIN b USING (symbol, bar_time)
    WHERE (finding <> 'different' OR NOT {same_values("a", "b")})
        AND bar_time::DATE IN (
            SELECT bar_time::DATE FROM a INTERSECT SELECT bar_time::DATE FROM b)"""

MONTHLY_RECONCILIATION = f"""
    SELECT m.symbol, month_start, count(*) AS intraday_bars,
        m.volume AS monthly_volume, sum(i.volume)::BIGINT AS intraday_volume,
        monthly_volume - intraday_volume AS volume_gap,
        m.close_price AS monthly_close, last(i.close_price ORDER BY i.bar_time) AS intraday_close,
        (monthly_close - intraday_close)::DECIMAL(10, 4) AS close_gap
    FROM {MONTHLY_BARS} AS m JOIN {latest_bars_sql()} AS i
        ON m.symbol = i.symbol AND i.bar_time::DATE BETWEEN month_start AND m.bar_time::DATE
    GROUP BY m.symbol, month_start, m.volume, m.close_price"""

BAR_REVISION_HISTORY = f"""
    WITH marked AS (
        SELECT *, row({VALUE_COLUMNS})::VARCHAR IS DISTINCT FROM lag(row({VALUE_COLUMNS})::VARCHAR)
            OVER (PARTITION BY symbol, bar_time ORDER BY arrival_id) AS opens
        FROM {_ARRIVALS}),
    numbered AS (
        SELECT *, (count(*) FILTER (opens)
            OVER (PARTITION BY symbol, bar_time ORDER BY arrival_id))::INTEGER AS version_no
        FROM marked),
    versions AS (
        SELECT symbol, bar_time, version_no, {VALUE_COLUMNS},
            arg_min(loaded_at, arrival_id) AS valid_from, count(*) AS deliveries
        FROM numbered GROUP BY ALL)
    SELECT * EXCLUDE (deliveries),
        lead(valid_from) OVER (PARTITION BY symbol, bar_time ORDER BY version_no) AS valid_to,
        deliveries
    FROM versions QUALIFY count(*) OVER (PARTITION BY symbol, bar_time) > 1"""


def _daily_metrics_sql(source: str, prefix: str) -> str:
    return f"""(
        SELECT symbol, bar_time::DATE AS trade_date, count(*) AS {prefix}_count,
            sum(volume)::BIGINT AS {prefix}_volume,
            last(close_price ORDER BY bar_time) AS {prefix}_close
        FROM {latest_bars_sql(source)} GROUP BY ALL)"""


MART_RESTATEMENTS = f"""
    SELECT symbol, trade_date,
        coalesce(first_count, 0) AS first_bars, current_count AS current_bars,
        first_volume, current_volume, first_close, current_close
    FROM {_daily_metrics_sql("time_series", "current")}
    LEFT JOIN {_daily_metrics_sql(_ON_TIME_ARRIVALS, "first")}
    USING (symbol, trade_date)
    WHERE first_bars <> current_bars OR first_volume IS DISTINCT FROM current_volume
        OR first_close IS DISTINCT FROM current_close"""

LOAD_LATENESS = f"""
    SELECT load_date, arrivals, new_bars, late_bars,
        delays[(new_bars + 1) // 2] AS median_delay,
        delays[(99 * new_bars + 99) // 100] AS p99_delay
    FROM (
        SELECT loaded_at::DATE AS load_date, count(*) AS arrivals,
            count(*) FILTER (is_new) AS new_bars,
            count(*) FILTER (is_new AND bar_time::DATE < loaded_at::DATE - 1) AS late_bars,
            list(delay ORDER BY delay) FILTER (is_new) AS delays
        FROM (
            SELECT *, arrival_id = min(arrival_id) OVER (PARTITION BY symbol, bar_time) AS is_new,
                floor((epoch_us(loaded_at) - epoch_us(bar_time)) / 1e6)::BIGINT AS delay
            FROM {_ARRIVALS})
        GROUP BY load_date)"""

PROVIDER_REPLY_AUDIT = r"""
    WITH replies AS (
        SELECT DISTINCT reply_id, symbol, fetched_at, fetched_at::DATE AS fetch_date, CASE
            WHEN coalesce(reply_text, '') = '' THEN 'empty'
            WHEN reply_text[1] = '{' THEN 'notice'
            WHEN lines[1] <> 'timestamp,open,high,low,close,volume' THEN 'not_csv'
            WHEN len([line FOR line IN lines IF line <> '']) = 1 THEN 'no_bars'
            ELSE 'ok' END AS outcome
        FROM (SELECT *, regexp_split_to_array(reply_text, '\r?\n') AS lines FROM provider_replies))
    SELECT fetch_date, outcome, count(*) AS replies, count(DISTINCT symbol) AS symbol_count,
        count(*) FILTER (outcome <> 'ok' AND EXISTS (
            FROM replies AS later
            WHERE later.outcome = 'ok' AND later.symbol = r.symbol
                AND later.fetch_date = r.fetch_date AND later.fetched_at > r.fetched_at
        )) AS recovered
    FROM replies AS r GROUP BY fetch_date, outcome"""
