"""Tests for quality filtering by histogram distance. Low-quality texts here are synthetic."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    TextGenerator,
    assert_no_python_udfs_or_cross_joins,
    make_docs_df,
    words,
)
from wattbook.llm.divergence import (
    count_char_classes,
    find_common_words,
    fit_profiles,
    jensen_shannon_distance,
    flag_divergence,
    with_histograms,
    count_common_words,
)
from wattbook.llm.queries import divergence_quality
from wattbook.scratch import materialize


@pytest.fixture(scope="module")
def verdicts(spark, corpus_dir):
    result = divergence_quality(spark, corpus_dir)
    assert_no_python_udfs_or_cross_joins(result)
    return result.collect()


@pytest.fixture(scope="module")
def judge(spark):
    """Return a function that flags documents diverging from a synthetic language's profile."""
    generator = TextGenerator(1)
    rows = [(doc_id, generator.text(300)) for doc_id in range(20)] + [
        (20, "### " * 500)
    ]
    common_words = find_common_words(make_docs_df(spark, rows))
    profiles = fit_profiles(with_histograms(make_docs_df(spark, rows), common_words))
    for df in (common_words, profiles):
        assert_no_python_udfs_or_cross_joins(df)
    profiles = materialize(profiles)
    return lambda docs: flag_divergence(with_histograms(docs, common_words), profiles)


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def test_counts_match_brute_force(verdicts, documents):
    expected = [(row.doc_id, *counts(row.text)) for row in documents]
    assert_same_rows([row[:7] for row in verdicts], expected)
    assert not any(
        row.kept is None or (row.kept and row.base_failed) for row in verdicts
    )


def test_keeps_clean_and_drops_low_quality_documents(verdicts, is_clean):
    clean_kept = [
        row.kept for row in verdicts if is_clean.get(row.doc_id) and not row.base_failed
    ]
    low_quality_kept = [
        row.kept for row in verdicts if is_clean.get(row.doc_id) is False
    ]
    assert sum(clean_kept) >= 0.99 * len(clean_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)


def test_computes_histograms_and_jensen_shannon_distance(spark):
    result = spark.range(1).select(
        count_char_classes(lit("Ab é風 12,\n#€")),
        count_common_words(lit("a b. a bc A"), lit(["a", "(", "b."]), lit(5)),
        *(
            jensen_shannon_distance(lit(left), lit(right))
            for left, right in [
                ([1, 3], [2, 6]),
                ([1, 0], [0, 5]),
                ([1, 0], [1, 1]),
                ([0], [1]),
            ]
        ),
    )
    partial_overlap_distance = math.sqrt(
        math.log2(4 / 3) / 2 + (math.log2(2 / 3) + 1) / 4
    )
    assert_same_rows(
        result,
        [
            (
                [2, 3, 1, 2, 1, 1, 1, 1],
                [2, 0, 1, 2],
                0.0,
                1.0,
                partial_overlap_distance,
                None,
            )
        ],
    )


def test_each_histogram_flags_divergent_text_unless_too_short(spark, judge):
    clean_text = TextGenerator(1).text(400)
    texts = [
        clean_text,
        clean_text.upper(),
        TextGenerator(2).text(400),
        "### ### ###",
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        (6, clean_text.upper(), "unseen"),
        (None, clean_text, None),
    ]
    results_by_id = {
        row.doc_id: row for row in judge(make_docs_df(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.diverges} == {1, 2}
    assert (
        results_by_id[1].class_distance > 0.8 and results_by_id[2].class_distance < 0.1
    )
    for unscored_id in (3, 4, 5, 6, None):
        assert results_by_id[unscored_id][-3:] == (None, None, False)


def test_handles_duplicate_rows_and_column_collisions(spark, judge):
    colliding_cols = ["profile", "Language", "class_shares", "a.b", "diverges"]
    docs = make_docs_df(spark, [(1, "short")] * 2).withColumns(
        dict.fromkeys(colliding_cols, lit("mine"))
    )
    result = judge(docs)
    assert [row[5:10] for row in collect_rows(result)] == [(*["mine"] * 4, False)] * 2


def test_handles_empty_input(spark):
    histograms_df = with_histograms(
        make_docs_df(spark, []), find_common_words(make_docs_df(spark, []))
    )
    assert flag_divergence(histograms_df, fit_profiles(histograms_df)).isEmpty()
