"""Tests for line deduplication."""

from barloom.llm import queries, sql
from barloom.llm.lines import drop_common_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    rows_equal,
    with_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def test_report_matches_reference_sql(spark, sample):
    expected = run_sql(sql.COMMON_LINE_REPORT, sample)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_tables_equal(queries.common_line_report(spark, sample), expected)


def test_removes_line_from_all_documents_at_frequency_threshold(spark):
    rows = [
        (1, "Menu\nfirst\n\nÉ\ntwice\ntwice\nMENU"),
        (2, " \tmenu\r\n\né\ntwice"),
        (2, " \tmenu\r\n\né\ntwice"),
        (3, "menu\x0b"),
        (4, "\né\nmenu bar\nmenu\u00a0"),
    ]
    cleaned_df = drop_common_lines(documents(spark, rows), min_documents=3)
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (1, "first\n\nÉ\ntwice\ntwice", 7, 2),
        (2, "\né\ntwice", 4, 1),
        (2, "\né\ntwice", 4, 1),
        (3, "", 1, 1),
        (4, rows[4][1], 4, 0),
    ]


def test_removes_line_skewed_within_and_across_documents(spark):
    rows = [(0, "x\n" * 100_000 + "own"), *[(n, f"x\n{n}") for n in range(1, 60_000)]]
    cleaned_df = drop_common_lines(documents(spark, rows))
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (0, "own"),
        *[(n, str(n)) for n, _ in rows[1:]],
    ]
    assert "_lane" in get_physical_plan(cleaned_df)


def test_preserves_edge_case_rows(spark):
    cleaned_df = drop_common_lines(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [
        (*row, (row[1] or "").count("\n") + 1, 0) for row in make_edge_case_rows()
    ]
    assert rows_equal(
        collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_lines", "n_dropped"),
        expected,
    )
    assert_conflicting_columns_preserved(cleaned_df)
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_output_column_replaces_input_column_with_same_name(spark):
    docs = documents(spark, [(1, "a\nb", "stale")]).withColumnRenamed("lang", "N_Lines")
    assert collect_sorted_tuples(drop_common_lines(docs)) == [(1, "a\nb", 2, 0)]
