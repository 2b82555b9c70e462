"""DuckDB reference queries that the tests use to verify each batch job's output."""

from barloom.operators.sql import (
    BAR_COLUMNS,
    HAS_KEY,
    WATCHLIST_MEMBERS,
    VALUE_COLUMNS,
    latest_bars_sql,
    mart,
    same_values,
    summaries_sql,
    unique_bars_sql,
)

_HEADER = "'timestamp,open,high,low,close,volume,symbol'"
_IS_HEADER = f"byte_offset = 0 AND line_text IN ({_HEADER}, chr(65279) || {_HEADER})"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FIELD_PATTERN = '"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|'

_HAS_VALID_PRICES = " AND ".join(
    f"regexp_full_match(f[{field_index}], '(-?[0-9]{{1,5}}([.][0-9]{{1,4}})?)?')"
    for field_index in range(2, 6)
)
_HAS_VALID_VOLUME = "regexp_full_match(f[6], '(-?[0-9]{1,18})?')"
_TYPED_VALUES = """
    try_cast(f[2] AS DECIMAL(9, 4)) AS open_price, try_cast(f[3] AS DECIMAL(9, 4)) AS high_price,
    try_cast(f[4] AS DECIMAL(9, 4)) AS low_price, try_cast(f[5] AS DECIMAL(9, 4)) AS close_price,
    try_cast(f[6] AS BIGINT) AS volume"""


def _setting_sql(key: str, default: str) -> str:
    return f"""coalesce((SELECT arg_max(setting_value, change_id)
        FROM app_settings WHERE setting_key = '{key}'), '{default}')"""


_INTERVAL_MINUTES = f"{_setting_sql('interval_minutes', '15')}::INTEGER"

ROUTED_REPLIES = f"""(
    SELECT DISTINCT *, CASE
        WHEN symbol NOT IN (SELECT symbol FROM {WATCHLIST_MEMBERS}) THEN 'skipped'
        WHEN upper(load_mode) = 'MONTHLY' THEN 'monthly' ELSE 'intraday' END AS route
    FROM provider_replies)"""

REPLY_LINES = f"""(
    SELECT *, route = 'monthly' OR bar_time::DATE + 1 = fetched_at::DATE AS is_due FROM (
        SELECT * EXCLUDE (reply_text), string_split(line, ',') AS f,
            CASE WHEN len(f) = 6 AND regexp_full_match(
                f[1], if(route = 'monthly', '{_DATE_PATTERN}', '{_DATE_PATTERN} {_TIME_PATTERN}'))
            THEN try_cast(f[1] AS TIMESTAMP) END AS bar_time
        FROM (
            SELECT * EXCLUDE (lines), unnest(lines) AS line,
                generate_subscripts(lines, 1)::INTEGER AS line_no
            FROM (SELECT *, regexp_split_to_array(reply_text, '\\r?\\n') AS lines
                  FROM {ROUTED_REPLIES} WHERE route <> 'skipped'))
        WHERE line_no > 1 AND line <> ''))"""

_ALL_REPLY_BARS = f"""(
    SELECT route, symbol, bar_time, {_TYPED_VALUES}, reply_id, fetched_at, line_no, is_due
    FROM {REPLY_LINES} WHERE bar_time IS NOT NULL AND {_HAS_VALID_PRICES} AND {_HAS_VALID_VOLUME})"""

_REPLY_BARS = f"(FROM {_ALL_REPLY_BARS} WHERE route = 'intraday')"

_RECORDS = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"(.*)', 1), '""', '"')
                || regexp_extract(field, '^"((?:[^"]|"")*)"(.*)', 2)
            ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD_PATTERN})', 1)] END AS f
    FROM bronze_lines WHERE byte_offset <> 0)"""

VALIDATED_LINES = f"""(
    SELECT file_name, byte_offset, line_text, f[7] AS symbol, {_TYPED_VALUES},
        length(f[1]) = 10 AS is_monthly,
        CASE
            WHEN regexp_full_match(f[1], '{_DATE_PATTERN}( {_TIME_PATTERN})?') THEN try_cast(f[1] AS TIMESTAMP)
            WHEN regexp_full_match(f[1], '{_DATE_PATTERN}T{_TIME_PATTERN}[.][0-9]{{3}}[+-][01][0-9]:[0-5][0-9]')
            THEN try_cast(f[1][:23] AS TIMESTAMP) + INTERVAL 3 HOUR
                - to_minutes(if(f[1][24] = '-', -1, 1) * (f[1][25:26]::INT * 60 + f[1][28:29]::INT))
        END AS bar_time,
        CASE
            WHEN regexp_full_match(line_text, ' *') THEN 'blank'
            WHEN len(f) IS DISTINCT FROM 7 THEN 'field_count'
            WHEN bar_time IS NULL THEN 'bad_time'
            WHEN NOT ({_HAS_VALID_PRICES}) THEN 'bad_price'
            WHEN NOT {_HAS_VALID_VOLUME} THEN 'bad_volume'
            WHEN f[7] = '' THEN 'no_symbol'
        END AS reason
    FROM {_RECORDS})"""


def _landed_lines_sql(route: str) -> str:
    return f"""
        SELECT reply_id, line_no, floor(epoch(fetched_at))::BIGINT AS load_id, symbol, bar_time,
            line || ',' || symbol AS landed_line
        FROM {REPLY_LINES} WHERE route = '{route}' AND bar_time IS NOT NULL AND is_due"""


INGEST_INCREMENTAL = _landed_lines_sql("intraday")

INGEST_INITIAL = _landed_lines_sql("monthly")

INGEST_BACKFILL = f"""
    SELECT {BAR_COLUMNS}, reply_id FROM {_REPLY_BARS} ANTI JOIN time_series USING (symbol, bar_time)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, reply_id DESC, line_no DESC) = 1"""

SYMBOL_MART = mart(unique_bars_sql(), "symbol", _INTERVAL_MINUTES)

SYMBOL_MART_PUBLISH = SYMBOL_MART

DAILY_MART = mart(unique_bars_sql(), "symbol, trade_date", _INTERVAL_MINUTES)

DAILY_MART_PUBLISH = DAILY_MART

NIGHTLY_RUN = f"""
    WITH old AS {unique_bars_sql()},
    fresh AS (SELECT {BAR_COLUMNS} FROM {_REPLY_BARS} WHERE is_due EXCEPT FROM old)
    SELECT symbol, (SELECT count(*) FROM fresh WHERE fresh.symbol = marts.symbol) AS new_bars,
        total_volume, opening_rate, closing_rate, date
    FROM ({mart("(FROM old UNION ALL FROM fresh)", "symbol")}) AS marts"""

RAW_LAYER_REPLAY = f"""
    SELECT route = 'monthly' AS is_monthly, {BAR_COLUMNS}, reply_id, fetched_at AS loaded_at,
        count(*) OVER bar AS deliveries
    FROM {_ALL_REPLY_BARS} WHERE is_due WINDOW bar AS (PARTITION BY route, symbol, bar_time)
    QUALIFY row_number() OVER (bar ORDER BY fetched_at DESC, reply_id DESC, line_no DESC) = 1"""

STORE_CUTOVER_RUN = f"""
    SELECT object_storage, symbol, count(*) FILTER (is_new) AS new_bars,
        sum(volume)::BIGINT AS total_volume, strftime(max(bar_time), '%Y-%m-%d') AS date
    FROM (
        SELECT object_storage, {BAR_COLUMNS}, bool_and(is_landed) AS is_new FROM (
            SELECT 'hdfs' AS object_storage, {BAR_COLUMNS}, false AS is_landed FROM time_series
            UNION ALL SELECT 's3', {BAR_COLUMNS}, false FROM time_series_s3
            UNION ALL SELECT if(fetched_at < '2024-03-17', 'hdfs', 's3'), {BAR_COLUMNS}, true
                FROM {_REPLY_BARS} WHERE is_due)
        WHERE {HAS_KEY} GROUP BY ALL)
    GROUP BY ALL"""

RAW_VOLUME_REPORT = f"""
    SELECT if(volume IS NULL, 'unknown', f[7]) AS symbol,
        coalesce(sum(volume), 0)::BIGINT AS total_volume,
        row_number() OVER (ORDER BY symbol) AS sort_position
    FROM (
        SELECT f, CASE WHEN len(f) = 7 AND f[7] <> '' AND regexp_full_match(f[6], '[+-]?[0-9]+')
            THEN try_cast(f[6] AS BIGINT) END AS volume
        FROM {_RECORDS})
    GROUP BY symbol"""

WAREHOUSE_INIT = f"""
    SELECT DISTINCT nullif(symbol, '') AS symbol, bar_time, {VALUE_COLUMNS} FROM time_series"""

KEYED_TABLE_BUILD = f"SELECT {BAR_COLUMNS}, arrival_id FROM {latest_bars_sql()}"

KEYED_TABLE_UPSERT = f"""
    WITH old AS {latest_bars_sql()}, fresh AS {latest_bars_sql("time_series_s3")},
    outcomes AS (
        SELECT symbol, bar_time, CASE
            WHEN fresh.arrival_id IS NULL THEN 'untouched'
            WHEN old.arrival_id IS NULL THEN 'inserted'
            WHEN fresh.loaded_at < old.loaded_at THEN 'stale'
            WHEN {same_values("old", "fresh")} THEN 'unchanged' ELSE 'updated' END AS outcome
        FROM old FULL JOIN fresh USING (symbol, bar_time))
    SELECT {BAR_COLUMNS}, loaded_at, outcome FROM outcomes JOIN old USING (symbol, bar_time)
    WHERE outcome IN ('untouched', 'stale')
    UNION ALL
    SELECT {BAR_COLUMNS}, loaded_at, outcome FROM outcomes JOIN fresh USING (symbol, bar_time)
    WHERE outcome NOT IN ('untouched', 'stale')"""

STORAGE_SWITCH = f"""
    SELECT symbol,
        count(*) FILTER (store = 1) AS bars_before,
        count(*) FILTER (store = 2) AS bars_after,
        (sum(volume) FILTER (store = 1))::BIGINT AS volume_before,
        (sum(volume) FILTER (store = 2))::BIGINT AS volume_after,
        's3' AS object_storage
    FROM (SELECT {BAR_COLUMNS}, 1 AS store FROM time_series UNION SELECT {BAR_COLUMNS}, 2 FROM time_series_s3)
    WHERE symbol IS NOT NULL GROUP BY symbol"""

_BEFORE_MARCH = "(FROM time_series WHERE loaded_at < '2024-03-01')"

SEARCH_INDEX_EXPORT = f"""
    SELECT symbol || '|' || date AS doc_id, * REPLACE (
        opening_rate::DOUBLE AS opening_rate,
        closing_rate::DOUBLE AS closing_rate,
        percent_diff::DOUBLE AS percent_diff)
    FROM ({mart(unique_bars_sql(_BEFORE_MARCH), "symbol", leading="1 AS run_no,")}
        UNION ALL {mart(unique_bars_sql(), "symbol", leading="2 AS run_no,")})
    QUALIFY run_no = max(run_no) OVER (PARTITION BY doc_id)"""

PREVIOUS_DAY_MART = mart(
    unique_bars_sql(
        "(FROM time_series WHERE bar_time BETWEEN '2024-03-14' AND '2024-03-15')"
    ),
    "symbol",
)

WATCHED_BARS = (
    f"FROM {unique_bars_sql()} WHERE symbol IN (SELECT symbol FROM {WATCHLIST_MEMBERS})"
)

RECENT_DAYS_VIEW = f"""
    SELECT *, row_number() OVER (ORDER BY date DESC, total_volume DESC NULLS LAST, symbol)
        AS sort_position
    FROM ({mart(unique_bars_sql(), "symbol, trade_date")})
    WHERE date BETWEEN '2024-03-11' AND '2024-03-15'"""

MART_ROWS_PER_DATE = f"""
    SELECT strftime(bar_time, '%Y-%m-%d') AS date, count(DISTINCT symbol) AS mart_rows
    FROM time_series WHERE {HAS_KEY} GROUP BY ALL"""

_BARS_BY_PERIOD = f"""(
    SELECT *, date_trunc(grain, bar_time)::DATE AS period_start
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM {unique_bars_sql()}))"""

PERIOD_MART = f"""
    SELECT * EXCLUDE (date)
    FROM ({mart(_BARS_BY_PERIOD, "grain, period_start, symbol", leading="grain, period_start,")})"""

BAR_EXTREMES = f"""
    SELECT {BAR_COLUMNS}, first_time, last_time, opening_rate, closing_rate,
        max_volume, max_volume_time, max_close, max_close_time, min_close, min_close_time
    FROM {unique_bars_sql()} JOIN {summaries_sql(unique_bars_sql(), "symbol")} USING (symbol)"""

DAILY_MART_REFRESH = f"""
    SELECT * FROM ({mart(latest_bars_sql(), "symbol, trade_date")}) JOIN (
        SELECT symbol, strftime(bar_time, '%Y-%m-%d') AS date,
            min(loaded_at) >= '2024-03-09' AS is_new
        FROM time_series GROUP BY symbol, date HAVING max(loaded_at) >= '2024-03-09')
    USING (symbol, date)"""

STORE_CONSOLIDATION = f"""
    SELECT bar_time::DATE AS trade_date,
        sum(in_first)::BIGINT AS first_store_rows,
        sum(in_second)::BIGINT AS second_store_rows,
        count(*) AS archived_bars,
        count(DISTINCT symbol) AS symbol_count,
        sum(volume)::BIGINT AS total_volume
    FROM (
        SELECT {BAR_COLUMNS}, count(*) FILTER (store = 1) AS in_first,
            count(*) FILTER (store = 2) AS in_second
        FROM (SELECT *, 1 AS store FROM time_series UNION ALL SELECT *, 2 FROM time_series_s3)
        WHERE {HAS_KEY} GROUP BY ALL)
    GROUP BY ALL"""

BRONZE_TYPED_SCAN = f"""
    SELECT file_name, byte_offset, {BAR_COLUMNS}, is_monthly FROM {VALIDATED_LINES} WHERE reason IS NULL"""

BRONZE_REJECTS = f"""
    SELECT file_name, byte_offset, line_text, reason
    FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"""

BRONZE_UNTYPED_SCAN = f"""
    SELECT file_name, byte_offset, nullif(f[1], '') AS time_text, nullif(f[2], '') AS open_text,
        nullif(f[3], '') AS high_text, nullif(f[4], '') AS low_text,
        nullif(f[5], '') AS close_text, nullif(f[6], '') AS volume_text,
        nullif(f[7], '') AS symbol_text, len(f) = 7 AS is_complete
    FROM {_RECORDS}
    WHERE f IS NOT NULL AND NOT regexp_full_match(line_text, ' *')
        AND file_name IN (SELECT file_name FROM bronze_lines WHERE {_IS_HEADER})"""

BRONZE_FILE_MANIFEST = f"""
    SELECT file_name,
        nullif(regexp_extract(file_name, '^[0-9]{{1,10}}_(.+)[.]csv$', 1), '') AS symbol,
        CASE WHEN symbol IS NOT NULL
            THEN make_timestamp(split_part(file_name, '_', 1)::BIGINT * 1000000) END AS load_time,
        strftime(load_time, '%Y_%m_%d__%H_%M_%S') AS run_stamp,
        data_lines, has_header,
        CASE WHEN data_lines > 0
            THEN nullif(min(file_name) OVER (PARTITION BY content), file_name) END AS copy_of
    FROM (
        SELECT file_name, list(line_text ORDER BY byte_offset) AS content,
            count(*) FILTER (byte_offset <> 0) AS data_lines, bool_or({_IS_HEADER}) AS has_header
        FROM bronze_lines GROUP BY file_name)"""

BRONZE_ARRIVALS = f"""
    SELECT row_number() OVER (ORDER BY coalesce(load_time, bar_time), file_name, byte_offset)
        AS arrival_id, {BAR_COLUMNS}, coalesce(load_time, bar_time) AS loaded_at, is_monthly
    FROM ({BRONZE_TYPED_SCAN})
    JOIN (SELECT file_name, load_time FROM ({BRONZE_FILE_MANIFEST})) USING (file_name)"""

DATABASE_EXTRACT = f"SELECT *, bar_time::DATE AS range_date FROM {unique_bars_sql()}"

SETTINGS_RESOLVED = f"""
    SELECT if(regexp_full_match(width, '[0-9]{{1,9}}'), width::INTEGER, NULL) AS interval_minutes,
        lower(store) AS object_storage,
        if(upper(mode) = 'MONTHLY', 'MONTHLY', 'INTRADAY') AS load_mode,
        (SELECT count(DISTINCT symbol) FROM {WATCHLIST_MEMBERS}) AS watched_symbols,
        coalesce(interval_minutes > 0, false)
            AND object_storage IN ('hdfs', 's3', 'elastic_search') AS is_valid
    FROM (SELECT {_setting_sql("interval_minutes", "15")} AS width,
        {_setting_sql("object_storage", "hdfs")} AS store,
        {_setting_sql("time_series_interval", "")} AS mode)"""
