"""Deduplicate sequences of lines across a corpus, using only built-in expressions.

Every sliding window of lines is hashed. A window's first occurrence, by ``doc_id`` and then
position, is kept, and lines covered by later occurrences are removed. Only hashes and positions are
aggregated, so even a passage shared by a third of the corpus produces a single row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattbook.llm.expressions import indices, let, split_into_lines, unique_column_name
from wattbook.operators.partitioning import prepare_skewed_join

_WHITE_SPACE = " \t\x0b\x0c\r"


def _document_key() -> Column:
    """Return a key that sorts by id and distinguishes different texts with equal or null ids."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return a 128-bit hash (as two halves) and a line span for each window of non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(_WHITE_SPACE))
        return when(
            content != "",
            struct(xxhash64(content).alias("hash"), line_number.alias("at")),
        )

    def build_windows(lines: Column) -> Column:
        return transform(
            indices(size(lines) - window_size + 1),
            lambda i: struct(
                lines[i]["hash"].alias("head"),
                xxhash64(F.slice(lines, i + 1, window_size)["hash"]).alias("body"),
                lines[i]["at"].alias("start"),
                (lines[i + window_size - 1]["at"] + 1).alias("stop"),
            ),
        )

    return let(
        array_compact(transform(split_into_lines(text), hash_line)), build_windows
    )


def _find_repeated_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the sorted ``spans`` of previously seen windows for each ``document`` that has any."""
    windows = docs.select(
        _document_key().alias("document"),
        inline(_hash_line_windows(col("text"), window_size)),
    )
    position = struct("document", "start")
    first_occurrences = (
        windows.groupBy("head", "body")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return (
        windows.join(prepare_skewed_join(first_occurrences), ["head", "body"])
        .filter(position != col("first"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("spans"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted and share one window size."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier["stop"] < later["start"], lit(True))

    start_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    end_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return zip_with(
        start_spans,
        end_spans,
        lambda a, b: struct(a["start"].alias("start"), b["stop"].alias("stop")),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], size(lines))
    retained_slices = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(retained_slices), "\n")


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from each ``text`` any window of ``window_size`` lines seen earlier in the corpus.

    Adds ``removed_spans``, the zero-based ranges of removed lines from ``start`` to ``stop``
    (exclusive). Lines are trimmed before comparison. Blank lines do not count towards a window and
    are removed only if they fall inside a removed one. A text that is null, empty or shorter than a
    window is unchanged, and one with all lines removed becomes empty. Runtime is linear in text length.

    No rows are dropped. Rows with the same id and text count as one document and get the same
    result; null ids sort first. An existing ``removed_spans`` column is overwritten; other columns
    are preserved.
    """
    if window_size < 1:
        raise ValueError("a window has at least one line")
    document_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "runs")
    duplicate_spans = _find_repeated_spans(docs, window_size).select(
        col("document").alias(document_col), _merge_spans(col("spans")).alias(spans_col)
    )
    deduplicated_text = let(
        split_into_lines(col("text")),
        lambda lines: _remove_spans(lines, col(spans_col)),
    )
    return (
        docs.join(duplicate_spans, _document_key() == col(document_col), "left")
        .withColumns(
            {
                "text": when(col(spans_col).isNull(), col("text")).otherwise(
                    deduplicated_text
                ),
                "removed_spans": coalesce(spans_col, array()),
            }
        )
        .drop(document_col, spans_col)
    )
