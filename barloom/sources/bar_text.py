"""Shared parsing and validation rules for bars given as CSV lines or seven string fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.csv_text import (
    PRICE_PATTERN,
    VOLUME_PATTERN,
    Steps,
    apply_steps,
    pushdown_barrier,
    empty_or_matches,
    is_blank,
    parse_bar_time,
    split_record,
)
from barloom.schema import BAR_TYPES, CSV_COLUMNS, PRICE_COLUMNS, VALUE_COLUMNS

# Values of the ``kind`` column.
INTRADAY = "intraday"
MONTHLY = "monthly"
QUARANTINE = "quarantine"

# Line-level and field-level reject rules, in order of precedence. Numeric fields may be empty.
# These rules do not check whether the values are plausible.
_LINE_REJECT_RULES = {
    "blank": is_blank("line_text"),
    "field_count": f"NOT array_size(fields) <=> {len(CSV_COLUMNS)}",
}
_FIELD_REJECT_RULES = {
    "bad_time": "parsed_time IS NULL",
    "bad_price": " OR ".join(
        f"NOT {empty_or_matches(name, PRICE_PATTERN)}" for name in PRICE_COLUMNS
    ),
    "bad_volume": f"NOT {empty_or_matches('volume', VOLUME_PATTERN)}",
    "no_symbol": "coalesce(symbol, '') = ''",
}

_TYPED_BAR = {
    "symbol": "symbol",
    "bar_time": "parsed_time",
    **{name: f"try_cast({name} AS {BAR_TYPES[name]})" for name in VALUE_COLUMNS},
}


def _build_validation_steps(reject_rules: dict[str, str]) -> Steps:
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in reject_rules.items()
    )
    return [
        ["*", f"{parse_bar_time('bar_time')} AS parsed_time"],
        ["*", pushdown_barrier("reason", f"CASE {cases} END")],
    ]


def _build_result_columns(passthrough_cols: Sequence[str], line_expr: str) -> list[str]:
    kind_expr = (
        f"if(length(bar_time) = length('yyyy-MM-dd'), '{MONTHLY}', '{INTRADAY}')"
    )
    return [
        *passthrough_cols,
        *[
            f"if(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in _TYPED_BAR.items()
        ],
        f"if(reason IS NULL, NULL, {line_expr}) AS line_text",
        "reason",
        f"if(reason IS NULL, {kind_expr}, '{QUARANTINE}') AS kind",
    ]


def build_line_parsing_steps(passthrough_cols: Sequence[str]) -> Steps:
    """Build steps that parse ``line_text`` into a ``kind`` and a typed bar or reject ``reason``."""
    return [
        ["*", pushdown_barrier("fields", split_record("line_text"))],
        [
            "*",
            *[
                f"get(fields, {i}) AS {name}"
                for i, name in enumerate(CSV_COLUMNS.values())
            ],
        ],
        *_build_validation_steps(_LINE_REJECT_RULES | _FIELD_REJECT_RULES),
        _build_result_columns(passthrough_cols, "line_text"),
    ]


def validate_fields(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Validate seven string bar columns, with the same output as ``build_line_parsing_steps``."""
    line_expr = f"array_join(array({', '.join(CSV_COLUMNS.values())}), ',', '')"
    return apply_steps(
        df,
        [
            *_build_validation_steps(_FIELD_REJECT_RULES),
            _build_result_columns(passthrough_cols, line_expr),
        ],
    )


def get_valid_bars(validated_df: DataFrame) -> DataFrame:
    """Return the bars that passed validation, without the validation columns."""
    return validated_df.filter(F.col("reason").isNull()).drop(
        "line_text", "reason", "kind"
    )
