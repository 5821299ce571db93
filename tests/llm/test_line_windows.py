"""Tests for line-window deduplication."""

from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpus import assert_no_python_udfs_or_cross_joins, make_docs_df
from wattbook.llm.line_windows import remove_repeated_lines
from wattbook.llm.queries import deduplicated_lines
from wattbook.llm.queries_sql import TEXTS_WITHOUT_REPEATED_WINDOWS


def make_lines(letters):
    return "\n".join(letters).replace("_", "")


def test_matches_reference_sql(spark, corpus_dir):
    result = deduplicated_lines(spark, corpus_dir)
    assert_no_python_udfs_or_cross_joins(result)
    assert_same_table(result, run_sql(corpus_dir, TEXTS_WITHOUT_REPEATED_WINDOWS))


def test_removes_later_duplicate_windows_and_merges_spans(spark):
    cases = [
        (1, "abcde", "abcde", []),
        (2, "xabcdyab", "xyab", [(1, 5)]),
        (3, "abccdez", "z", [(0, 6)]),
        (4, "_a_bc_qbcd", "__q", [(1, 5), (7, 10)]),
        (5, "mnomnomno", "mno", [(3, 9)]),
        (6, "abcde", "", [(0, 5)]),
        (7, "a___b", "a___b", []),
    ]
    docs = make_docs_df(
        spark, [(doc_id, make_lines(text)) for doc_id, text, _, _ in reversed(cases)]
    )
    result = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(row.text, row.removed_spans) for row in result] == [
        (make_lines(remaining), spans) for _, _, remaining, spans in cases
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (None, make_lines("abc")),
        (1, make_lines("abcd")),
        (1, make_lines("abcd")),
        (1, make_lines("wxyz")),
    ]
    colliding_cols = ["document", "Runs", "spans", "a.b", "removed_spans"]
    docs = make_docs_df(spark, rows).withColumns(
        dict.fromkeys(colliding_cols, lit("mine"))
    )
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("text", "document", "Runs"),
        [
            (make_lines(remaining), "mine", "mine")
            for remaining in ("abc", "d", "d", "wxyz")
        ],
    )


def test_handles_text_with_many_lines_and_spans(spark):
    text = "\n".join(f"a\nb\nc\n{index}" for index in range(25_000))
    (row,) = remove_repeated_lines(make_docs_df(spark, [(1, text)])).collect()
    assert row.text.split("\n") == ["a", "b", "c", *map(str, range(25_000))]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_docs_df(spark, [])).isEmpty()
