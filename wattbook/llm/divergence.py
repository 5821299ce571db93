"""Distribution-based quality filtering: compare a document's histograms with its language profile.

Prose in a given language has stable proportions of uppercase letters, digits, punctuation and
common words. All-caps text, markup, tables and keyword lists do not. The character class and word
histograms are compared with the profile by Jensen-Shannon distance, using only built-in expressions.

Texts are scanned twice, by `find_common_words` and `with_histograms`. Fitting and flagging need
only the histograms, so profiles can be fitted on a separate, trusted corpus with the same common words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    desc,
    explode,
    format_string,
    length,
    lit,
    log2,
    median,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wattbook.llm.expressions import (
    array_sum,
    let,
    unique_column_name,
    split_into_words,
)
from wattbook.llm.tables import prepare_lookup_table

# The first two classes, which cover most of a text: spaces, and lowercase or caseless letters.
_PLAIN_LETTERS_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_PLAIN_LATIN_PATTERN = f"[ {''.join(filter(str.islower, map(chr, range(256))))}]+"
# The next classes: uppercase, digits, line breaks and tabs, periods and commas, other punctuation.
_MARKED_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"\x09-\x0D",
    ".,。、，",
    r"\p{P}&&[^.,。、，]",
)
_N_CLASSES = len(_MARKED_CHAR_CLASSES) + 3


@dataclass(frozen=True)
class DivergenceLimits:
    """Thresholds for the distance between a histogram and its language profile.

    The character check requires at least ``min_chars`` characters and the word check at least
    ``min_words`` words. To allow for sampling noise in short texts, the squared threshold is
    raised by ``chance_factor`` times the divergence expected by chance for a text of that length.
    """

    max_class_distance: float = 0.16
    max_word_distance: float = 0.32
    min_chars: int = 100
    min_words: int = 40
    chance_factor: float = 2.0


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(counts, lambda values: concat(values, array(total - array_sum(values))))


def count_char_classes(text: Column) -> Column:
    """Count the characters in each class. The last class covers symbols and everything else."""

    def build_histogram(marked_chars: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        marked_counts = (
            regexp_count(marked_chars, lit(f"[{char_class}]"))
            for char_class in _MARKED_CHAR_CLASSES
        )
        return concat(
            _append_remainder(array(n_spaces), length(text) - length(marked_chars)),
            _append_remainder(array(*marked_counts), length(marked_chars)),
        )

    # Strip the explicit character set first: it is a table lookup, and leaves few characters
    # for the slower Unicode property classes.
    return let(
        regexp_replace(
            regexp_replace(text, _PLAIN_LATIN_PATTERN, ""), _PLAIN_LETTERS_PATTERN, ""
        ),
        build_histogram,
    )


def count_common_words(text: Column, common_words: Column, n_words: Column) -> Column:
    """Count each word in ``common_words``. The last element counts all other words."""

    def count_per_word(matches: Column) -> Column:
        return transform(
            common_words, lambda word: size(matches) - size(array_remove(matches, word))
        )

    escaped = regexp_replace(array_join(common_words, " "), r"\p{Punct}", r"\\$0")
    pattern = format_string(r"\s(%s)(?!\S)", replace(escaped, lit(" "), lit("|")))
    matches = regexp_extract_all(concat(lit(" "), text), pattern, 1)
    return _append_remainder(let(matches, count_per_word), n_words)


def _normalize_counts(counts: Column) -> Column:
    return let(
        array_sum(counts, "double"),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two histograms, from 0 to 1, or null if either is empty."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p / 2 * log2(2 * p / (p + q)))

    terms = zip_with(
        _normalize_counts(left),
        _normalize_counts(right),
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return sqrt(F.abs(array_sum(terms, "double")))


def find_common_words(docs: DataFrame, n_common: int = 20) -> DataFrame:
    """Return the ``n_common`` most frequent ``words`` for each non-null ``lang``."""
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    return (
        docs.filter(col("lang").isNotNull())
        .select("lang", explode(split_into_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .filter(col("rank") <= n_common)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("words"))
    )


def _join_by_language(
    df: DataFrame, languages: DataFrame, struct_col: str
) -> DataFrame:
    """Left join ``languages`` on ``lang`` (null-safe), adding the matched row as ``struct_col``."""
    lookup = prepare_lookup_table(languages.select(struct("*").alias(struct_col)))
    return df.join(lookup, col("lang").eqNullSafe(col(struct_col)["lang"]), "left")


def with_histograms(
    docs: DataFrame, common_words: DataFrame, n_words: Column | None = None
) -> DataFrame:
    """Add or replace ``class_counts`` and ``word_counts``, computed over the full ``text``.

    Both are null for a null text, and ``word_counts`` is also null if the ``lang`` is missing from
    ``common_words``. Pass ``n_words`` to reuse a precomputed word count.
    """
    language_col = unique_column_name(docs, "language")
    text = col("text")
    n_words = size(split_into_words(text)) if n_words is None else n_words
    histograms = {
        "class_counts": count_char_classes(text),
        "word_counts": count_common_words(text, col(language_col)["words"], n_words),
    }
    nullable_histograms = {
        column: when(text.isNotNull(), counts) for column, counts in histograms.items()
    }
    return (
        _join_by_language(docs, common_words, language_col)
        .withColumns(nullable_histograms)
        .drop(language_col)
    )


def fit_profiles(histograms: DataFrame, min_chars: int = 100) -> DataFrame:
    """Fit a profile per ``lang`` from `with_histograms` rows of at least ``min_chars`` characters.

    ``class_shares`` are medians over documents, so they are robust to a minority of outliers, and
    ``word_counts`` are totals. Documents with a null language share one profile with no word counts.
    """
    histograms = histograms.filter(array_sum(col("class_counts")) >= min_chars)
    # Rounding caps each median's aggregation state at 1,001 counters, regardless of corpus size.
    medians = (median(F.round(col("shares")[i], 3)) for i in range(_N_CLASSES))
    class_profiles = (
        histograms.select(
            "lang", _normalize_counts(col("class_counts")).alias("shares")
        )
        .groupBy("lang")
        .agg(array(*medians).alias("class_shares"))
    )
    word_profiles = (
        histograms.select("lang", posexplode("word_counts").alias("word", "count"))
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("word", "count")))["count"].alias(
                "word_counts"
            )
        )
    )
    return class_profiles.join(word_profiles, "lang", "left")


def _check_histogram(
    counts: Column,
    profile: Column,
    max_distance: float,
    min_size: int,
    chance_factor: float,
) -> Column:
    """Return a struct of ``distance`` (null below ``min_size`` samples) and a ``too_far`` flag."""

    def compare_to_profile(histogram: Column) -> Column:
        sample_size = array_sum(histogram)
        distance = when(
            sample_size >= min_size, jensen_shannon_distance(histogram, profile)
        )
        expected_divergence = try_divide(
            size(histogram) - 1, sample_size * 8 * math.log(2)
        )
        exceeds_threshold = distance > sqrt(
            max_distance**2 + chance_factor * expected_divergence
        )
        return struct(
            distance.alias("distance"),
            exceeds_threshold.eqNullSafe(True).alias("too_far"),
        )

    return let(counts, compare_to_profile)


def flag_divergence(
    histograms: DataFrame,
    profiles: DataFrame,
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Add ``class_distance``, ``word_distance`` and ``diverges`` to `with_histograms` output.

    A distance is null, and does not flag the row, if the text is null, empty or too short, or if
    its language has no matching profile. Rows are scored independently on their full text, so
    duplicates get identical results and empty input gives empty output. Existing columns with
    these three names are overwritten; all others are preserved.
    """
    profile_col = unique_column_name(histograms, "profile")
    class_check = _check_histogram(
        col("class_counts"),
        col(profile_col)["class_shares"],
        limits.max_class_distance,
        limits.min_chars,
        limits.chance_factor,
    )
    word_check = _check_histogram(
        col("word_counts"),
        col(profile_col)["word_counts"],
        limits.max_word_distance,
        limits.min_words,
        limits.chance_factor,
    )
    output_columns = {
        "class_distance": class_check["distance"],
        "word_distance": word_check["distance"],
        "diverges": class_check["too_far"] | word_check["too_far"],
    }
    return (
        _join_by_language(histograms, profiles, profile_col)
        .withColumns(output_columns)
        .drop(profile_col)
    )
