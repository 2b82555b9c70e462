"""Tests for passing text to Python workers in size-limited batches."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm.texts import (
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    map_text,
    batch_by_size,
    iter_word_chunks,
)
from tests.support import session_settings


@given(st.text("ab \n\t\x0bé", max_size=40), st.integers(1, 9))
def test_chunks_preserve_word_boundaries(text, limit):
    chunks = iter_word_chunks(text.encode(), limit)
    assert [word for chunk in chunks for word in chunk] == text.encode().split()


def test_batches_are_flushed_when_size_limit_is_reached():
    batches = batch_by_size(["ab", "c", "defg", "", "h"], limit=3)
    assert list(batches) == [["ab", "c"], ["defg"], ["", "h"]]


def test_map_text_converts_null_and_invalid_text_to_valid_utf8(spark):
    # The second value is deliberately invalid UTF-8.
    text_cols = [F.lit(None).cast("string"), F.lit(b"a\xff").cast("string")]
    decoded_df = spark.range(1).select(
        *[map_text(bytes.decode, text_col, "string") for text_col in text_cols]
    )
    assert tuple(decoded_df.first()) == ("", "a\N{REPLACEMENT CHARACTER}")


def test_configured_batch_size_is_not_overridden(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "9m"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "9m"
