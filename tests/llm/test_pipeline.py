"""Test each stage of the corpus pipeline."""

import pytest
from pyspark.sql.functions import lit, nullif

import corpus_pipeline
from tests.llm.corpus import brute_force_components, make_docs_df, words
from wattbook.llm.queries import read_table
from wattbook.scratch import materialize

CONFLICTING_COLUMNS = [
    "rest",
    "score",
    "lang_pred",
    "removed_spans",
    "kept",
    "domain",
    "epoch",
    "a.b",
]


@pytest.fixture(scope="module")
def after(spark, corpus_dir):
    """Return each stage's rows by ID, for a corpus with conflicting columns and a duplicate row."""
    docs_df = read_table(spark, corpus_dir, "documents")
    docs_df = docs_df.union(docs_df.filter("doc_id = 0")).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    docs_df = docs_df.withColumn("doc_id", nullif("doc_id", lit(500)))
    input_dtypes, results = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        results[stage_name] = {row.doc_id: row for row in docs_df.collect()}
    assert docs_df.count() == len(results[stage_name])
    return results


def test_language_id_keeps_clean_documents_and_drops_those_without_a_language(
    after, documents, is_clean
):
    output_rows = after["language_id"]
    assert {
        doc_id for doc_id, clean in is_clean.items() if clean
    } - output_rows.keys() <= {500}
    assert all(
        row.lang and any(map(str.isalpha, row.text)) for row in output_rows.values()
    )
    assert documents[-1].doc_id not in output_rows and None in output_rows


def test_line_dedup_shortens_texts_and_drops_only_duplicates(after):
    input_rows = after["language_id"]
    output_rows = after["line_dedup"]
    assert any(
        row.text != input_rows[doc_id].text for doc_id, row in output_rows.items()
    )
    assert all(
        row.n_chars == len(row.text) and words(row.text) for row in output_rows.values()
    )
    input_lines, output_lines = (
        {line.strip() for row in rows.values() for line in row.text.split("\n")}
        for rows in (input_rows, output_rows)
    )
    assert len(output_rows) < len(input_rows) and input_lines - output_lines <= {""}


def test_near_dedup_keeps_one_document_per_group(after):
    texts = {
        doc_id: row.text
        for doc_id, row in after["line_dedup"].items()
        if doc_id is not None
    }
    component_ids = set(brute_force_components(texts, 80).values())
    assert (
        len(component_ids) < len(texts)
        and after["near_dedup"].keys() - {None} == component_ids
    )


def test_mixing_samples_target_fraction_of_words(after):
    input_word_count, sampled_word_count = (
        sum(len(words(row.text)) for row in after[stage_name].values())
        for stage_name in ("near_dedup", "mixing")
    )
    assert 0.8 * input_word_count <= sampled_word_count < 0.9 * input_word_count


def test_byte_bpe_encodes_all_sampled_documents_and_preserves_columns(after):
    assert after["byte_bpe"].keys() == after["mixing"].keys()
    for row in after["byte_bpe"].values():
        assert row.round_trip and row.n_tokens == len(row.token_ids) > 0
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_handles_empty_corpus(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
