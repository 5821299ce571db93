"""Tests for language identification on held-out documents and synthetic languages."""

import zlib

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import TextGenerator, make_docs_df
from wattbook.llm.language_id import FilterSettings, fit_filters
from wattbook.llm.queries import predicted_languages


def test_predicts_language_of_held_out_documents(spark, corpus_dir, documents):
    predictions = {
        row.doc_id: row for row in predicted_languages(spark, corpus_dir).collect()
    }
    assert len(predictions) == len(documents)
    known_languages = {row.lang for row in documents} - {None}
    is_correct = []
    for row in documents:
        _, held_out, lang, score = predictions[row.doc_id]
        assert held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert lang in (
            known_languages if any(map(str.isalpha, row.text or "")) else {"und"}
        )
        assert 0 <= score <= 1
        if held_out and row.lang:
            is_correct.append(lang == row.lang)
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_supports_more_than_eight_languages(spark):
    generators = {f"l{seed}": TextGenerator(seed) for seed in range(11)}
    train_df, held_out_df = (
        make_docs_df(
            spark,
            [
                (0, generator.text(word_count), lang)
                for lang, generator in generators.items()
            ],
        )
        for word_count in (2_000, 60)
    )
    predicted_df = (
        fit_filters(train_df).predict(held_out_df).select("lang", "lang_pred")
    )
    assert_same_rows(predicted_df, [(lang, lang) for lang in generators])
    with pytest.raises(ValueError, match="more than 10 languages"):
        fit_filters(train_df, FilterSettings(max_languages=10))


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    high_resource = TextGenerator(1)
    low_resource = TextGenerator(2, "αβγδεζηθικλμνξοπρτυφχψω")
    unseen = TextGenerator(3, "абвгдежзиклмно")
    train_df = make_docs_df(
        spark,
        [(1, high_resource.text(20_000), "rich"), (2, low_resource.text(150), "poor")],
    )
    filters = fit_filters(train_df, FilterSettings(slots=1 << 14))
    assert filters.false_positive_rates()[1] > 0.8
    docs = make_docs_df(spark, [(1, low_resource.text(8_000)), (2, unseen.text(8_000))])
    known, unknown = filters.predict(docs).orderBy("doc_id").collect()
    assert known.lang_pred == "poor" and 0.3 < known.score < 0.8
    assert unknown.score < 0.3


def test_prediction_does_not_truncate_long_text(spark):
    generator_a = TextGenerator(1)
    generator_b = TextGenerator(2)
    filters = fit_filters(
        make_docs_df(
            spark,
            [(1, generator_a.text(9_000), "a"), (2, generator_b.text(9_000), "b")],
        )
    )
    docs = make_docs_df(
        spark, [(1, generator_a.text(60_000) + generator_b.text(120_000))]
    )
    assert filters.predict(docs).first().lang_pred == "b"


def test_handles_ties_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (None, "same words", "b"),
        (None, "same words", "a"),
        (3, "zzz", None),
        (4, None, "c"),
    ]
    colliding_cols = ["prediction", "a.b", "score"]
    docs = make_docs_df(spark, rows).withColumns(
        dict.fromkeys(colliding_cols, lit("mine"))
    )
    assert_same_rows(
        fit_filters(docs).predict(docs).select("prediction", "lang_pred", "score"),
        [
            ("mine", "a", 1.0),
            ("mine", "a", 1.0),
            ("mine", "a", 0.0),
            ("mine", "und", 0.0),
        ],
    )


def test_handles_empty_input(spark):
    filters = fit_filters(make_docs_df(spark, []))
    assert filters.predict(make_docs_df(spark, [])).isEmpty()
    assert collect_rows(filters.predict(make_docs_df(spark, [(1, "text")])))[0][
        -2:
    ] == ("und", 0.0)


def test_no_spurious_ngrams_at_chunk_boundaries(spark):
    # The synthetic texts repeat one word, so all of their n-grams also occur in the training text.
    filters = fit_filters(make_docs_df(spark, [(0, "abcdef " * 3)]))
    texts = ["abcdef " * 200_000, "abcdef" + " 1" * 600_000 + " abcdef"]
    scores = (
        filters.predict(make_docs_df(spark, enumerate(texts))).select("score").collect()
    )
    assert [row.score for row in scores] == [1.0, 1.0]
