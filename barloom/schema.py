"""Column names and table schemas. Types are always declared, never inferred from data."""

PRICE_TYPE = "decimal(9,4)"
PERCENT_TYPE = "decimal(17,2)"

KEY_COLUMNS = ("symbol", "bar_time")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*KEY_COLUMNS, *VALUE_COLUMNS)

# A bar's trade_date is always the calendar date of its bar_time.
SYMBOL_DAY_KEY = ("symbol", "trade_date")

BAR_TYPES = {
    "symbol": "string",
    "bar_time": "timestamp_ntz",
    **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
    "volume": "bigint",
}

# Maps raw CSV columns, in file order, to bar columns.
CSV_COLUMNS = {
    "timestamp": "bar_time",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "symbol": "symbol",
}
CSV_HEADER = ",".join(CSV_COLUMNS)
CSV_SCHEMA = ", ".join(
    f"`{field}` {BAR_TYPES[name]}" for field, name in CSV_COLUMNS.items()
)

# CSV dialect for raw files written by this package. Any text round-trips, including line breaks.
# Never used to read externally produced files.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Provider replies contain every raw column except the symbol, which comes from the request.
REPLY_HEADER = "timestamp,open,high,low,close,volume"

ARRIVAL_SCHEMA = (
    "arrival_id bigint, bar_time timestamp_ntz, "
    + "".join(f"{price} {PRICE_TYPE}, " for price in PRICE_COLUMNS)
    + "volume bigint, symbol string, loaded_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "time_series": ARRIVAL_SCHEMA,
    "time_series_s3": ARRIVAL_SCHEMA,
    "monthly_series": ARRIVAL_SCHEMA,
    "bronze_lines": "file_name string, byte_offset bigint, line_text string",
    "provider_replies": (
        "reply_id bigint, symbol string, load_mode string, "
        "fetched_at timestamp_ntz, reply_text string"
    ),
    "watchlists": "list_id bigint, symbols string",
    "app_settings": "change_id bigint, setting_key string, setting_value string",
}
