"""Queries that apply each operator to a full corpus table. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wattbook.llm import recipe
from wattbook.llm.divergence import (
    find_common_words,
    fit_profiles,
    flag_divergence,
    with_histograms,
)
from wattbook.llm.expressions import array_sum
from wattbook.llm.language_id import fit_filters
from wattbook.llm.line_windows import remove_repeated_lines
from wattbook.llm.mixing import Mixture, sample_mixture
from wattbook.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from wattbook.llm.neighbours import OneBitIndex, SearchSettings
from wattbook.llm.suffix_tree import SuffixTreeModel
from wattbook.llm.text_statistics import text_statistics
from wattbook.llm.token_store import TokenStore
from wattbook.scratch import materialize, create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. The split depends only on its id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distances and quality flags.

    A document fails the base filter if it has fewer than ten words or over 20% repeated words.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    n_words = col("n_words")
    base_failed = (n_words < 10) | (100 * col("n_repeat_words") > 20 * n_words)
    docs_with_stats = docs.select("*", inline(array(text_statistics(col("text")))))
    features = materialize(
        with_histograms(docs_with_stats, find_common_words(docs), n_words).drop("text")
    )
    return flag_divergence(features, fit_profiles(features)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~col("diverges")).alias("kept"),
        "class_distance",
        "word_distance",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag at a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilaritySettings(0.85)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line windows that appeared earlier in the corpus."""
    span_lengths = transform("removed_spans", lambda span: span["stop"] - span["start"])
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        size("removed_spans").cast("long").alias("n_removed_spans"),
        array_sum(span_lengths).alias("n_removed_lines"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mix at the target weights, matching the corpus word count in up to two epochs."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("domain", recipe.source_domain(col("source")))
    sampled_docs = sample_mixture(
        docs, Mixture(recipe.MIX_WEIGHTS, share=1.0, max_epochs=2)
    )
    return sampled_docs.select(
        "doc_id", "domain", "lang", "source", "epoch", "epoch_rank", "text"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = SuffixTreeModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark))
    store.write(read_table(spark, data_dir, "documents"), recipe.load_word_bpe())
    return store.read().select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    filters = fit_filters(docs.filter(~held_out))
    return filters.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return OneBitIndex.build(vectors).search(queries, SearchSettings(k=20))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    token_ids = col("token_ids")
    return (
        recipe.load_multilingual_bpe()
        .round_trip(docs)
        .select(
            "doc_id",
            size(token_ids).cast("long").alias("n_tokens"),
            sha2(concat_ws(",", token_ids.cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )
