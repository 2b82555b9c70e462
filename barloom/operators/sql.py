"""Building blocks of the DuckDB statements against which the queries are tested.

They state each result in the plainest way, with whole-group windows and joins, over views named
like the input tables. Nothing in the library runs them.
"""

VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume"
BAR_COLUMNS = f"symbol, bar_time, {VALUE_COLUMNS}"
HAS_KEY = "symbol IS NOT NULL AND bar_time IS NOT NULL"


def unique_bars_sql(rows: str = "time_series") -> str:
    """The distinct bars of some rows."""
    return f"(SELECT DISTINCT {BAR_COLUMNS} FROM {rows} WHERE {HAS_KEY})"


def latest_bars_sql(rows: str = "time_series") -> str:
    """The last arrival of every bar."""
    return f"""(
        SELECT * FROM {rows} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY arrival_id DESC) = 1)"""


def percent_change_sql(opening: str, closing: str) -> str:
    """The rounded percentage in integer arithmetic, since DuckDB divides decimals as doubles."""
    top, bottom = (f"abs({price} * 10000)::HUGEINT" for price in (closing, opening))
    hundredths = f"(20000 * {top} + {bottom}) // nullif(2 * {bottom}, 0)"
    return f"""((sign({closing}) * sign({opening}) * ({hundredths}) - 10000)::DECIMAL(20, 0)
        * 0.01)::DECIMAL(17, 2)"""


def same_values(left: str, right: str) -> str:
    """Whether two rows agree in prices and volume, nulls being equal."""
    names = VALUE_COLUMNS.split(", ")
    return (
        "("
        + " AND ".join(f"{left}.{n} IS NOT DISTINCT FROM {right}.{n}" for n in names)
        + ")"
    )


def summaries_sql(bars: str, keys: str) -> str:
    """The mart's figures per group; ``keys`` may name ``trade_date``."""
    return f"""(
        SELECT *, {percent_change_sql("opening_rate", "closing_rate")} AS percent_diff FROM (
            SELECT {keys},
                sum(volume)::BIGINT AS total_volume,
                first(open_price ORDER BY bar_time, open_price NULLS LAST) AS opening_rate,
                first(close_price ORDER BY bar_time DESC, close_price DESC NULLS LAST)
                    AS closing_rate,
                min(bar_time) AS first_time,
                max(bar_time) AS last_time,
                max(volume) AS max_volume,
                max(close_price) AS max_close,
                min(close_price) AS min_close,
                first(bar_time ORDER BY volume DESC, bar_time)
                    FILTER (volume IS NOT NULL) AS max_volume_time,
                first(bar_time ORDER BY close_price DESC, bar_time)
                    FILTER (close_price IS NOT NULL) AS max_close_time,
                first(bar_time ORDER BY close_price, bar_time)
                    FILTER (close_price IS NOT NULL) AS min_close_time
            FROM (SELECT *, bar_time::DATE AS trade_date FROM {bars})
            GROUP BY {keys}))"""


def mart(bars: str, keys: str, width: str = "15", leading: str = "") -> str:
    """The nine mart columns per group, after any ``leading`` ones."""
    labels = ", ".join(
        f"""strftime({peak}_time - to_minutes({width}), '%Y-%m-%d %H:%M:%S') || ' - '
            || strftime({peak}_time + to_minutes({width}), '%H:%M:%S') AS {peak}_time_interval"""
        for peak in ("max_volume", "max_close", "min_close")
    )
    return f"""
        SELECT {leading} symbol, total_volume, opening_rate, closing_rate, percent_diff,
            strftime(last_time, '%Y-%m-%d') AS date, {labels}
        FROM {summaries_sql(bars, keys)}"""


PRICED_BARS = f"""(
    SELECT *, bar_time::DATE AS trade_date, (close_price * 10000)::BIGINT AS ticks
    FROM {latest_bars_sql()} WHERE close_price > 0)"""

TRADED_BARS = f"(SELECT *, bar_time::DATE AS trade_date FROM {latest_bars_sql()} WHERE volume > 0)"

MONTHLY_BARS = f"""(
    SELECT *, date_trunc('month', bar_time)::DATE AS month_start
    FROM monthly_series WHERE {HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, month_start ORDER BY bar_time DESC, arrival_id DESC) = 1)"""

DAILY_CLOSES = f"""(
    SELECT symbol, trade_date, last(ticks ORDER BY bar_time) AS ticks
    FROM {PRICED_BARS} GROUP BY ALL)"""

DAILY_RETURNS = f"""(
    SELECT symbol, trade_date,
        ticks / lag(ticks) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS change
    FROM {DAILY_CLOSES} QUALIFY change IS NOT NULL)"""

WATCHLIST_MEMBERS = """(
    SELECT DISTINCT * FROM (SELECT list_id, unnest(string_split(symbols, ',')) AS symbol
    FROM watchlists) WHERE symbol <> '')"""
