"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, regardless of their names. Every stage processes texts
of any length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from wattbook.llm import recipe
from wattbook.llm.expressions import WORD_PATTERN, sanitized_text
from wattbook.llm.language_id import UNDETERMINED, fit_filters
from wattbook.llm.line_windows import remove_repeated_lines
from wattbook.llm.mixing import Mixture, sample_mixture
from wattbook.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from wattbook.llm.queries import read_table
from wattbook.scratch import materialize

MIN_LANGUAGE_SCORE = 0.3
# Limit to one epoch so that sampling does not reintroduce duplicates after deduplication.
MIXTURE = Mixture(recipe.MIX_WEIGHTS, share=0.8, max_epochs=1)


def _pack_passthrough_columns(docs: DataFrame, *working_cols: str) -> DataFrame:
    """Select ``working_cols`` and nest all others in a ``rest`` struct to avoid name collisions."""
    return docs.select(
        *working_cols, struct("*").dropFields(*working_cols).alias("rest")
    )


def _unpack_passthrough_columns(
    packed_df: DataFrame, docs: DataFrame, *working_cols: str
) -> DataFrame:
    """Reverse `_pack_passthrough_columns` and drop any columns added by an operator."""
    return packed_df.select(*working_cols, "rest.*").to(docs.schema.toNullable())


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus languages and set ``lang`` to the prediction.

    The filters are fitted on all labelled rows. Texts that are null, contain no letters or match no
    language are dropped. Unlabelled rows get a label. Duplicate rows are kept or dropped together.
    """
    predicted_df = fit_filters(docs).predict(
        _pack_passthrough_columns(docs, "text", "lang")
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    identified_df = predicted_df.filter(is_identified).withColumn(
        "lang", col("lang_pred")
    )
    return _unpack_passthrough_columns(identified_df, docs, "text", "lang")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars`` and drop texts left with no words.

    Unchanged documents are kept, even if null or empty. Duplicate rows get the same result.
    """
    working_cols = ("doc_id", "text", "n_chars")
    deduplicated_df = (
        remove_repeated_lines(_pack_passthrough_columns(docs, *working_cols))
        .filter((size("removed_spans") == 0) | col("text").rlike(WORD_PATTERN))
        .withColumn("n_chars", length("text"))
    )
    return _unpack_passthrough_columns(deduplicated_df, docs, *working_cols)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of any duplicate rows.

    Texts with no words and rows with a null id are not clustered and are kept.
    """
    return drop_near_duplicates(
        docs, SimilaritySettings(threshold=0.8, shingle_words=5)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words, matching the target weights as closely as the sources allow.

    A null language or source forms its own group. Texts with no words are never sampled, and
    duplicate rows are sampled together.
    """
    packed_df = _pack_passthrough_columns(docs, "doc_id", "text").select(
        "*", "rest.lang", "rest.source"
    )
    sampled_df = sample_mixture(
        packed_df.withColumn("domain", recipe.source_domain(col("source"))), MIXTURE
    )
    return _unpack_passthrough_columns(sampled_df, docs, "doc_id", "text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text).

    All rows are kept and null text is treated as empty. Columns with these names are overwritten.
    """
    encoded_df = recipe.load_multilingual_bpe().round_trip(
        _pack_passthrough_columns(docs, "text")
    )
    new_cols = {
        "token_ids": col("token_ids"),
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": col("decoded") == sanitized_text().cast("binary"),
    }
    passthrough_names = (name for name in docs.columns if name.lower() not in new_cols)
    passthrough_cols = (
        col("text") if name == "text" else col("rest")[name].alias(name)
        for name in passthrough_names
    )
    return encoded_df.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
