"""Per-text word, symbol and repetition counts, computed with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wattbook.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    split_into_lines,
    split_into_words,
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _duplicate_positions(hashes: Column) -> Column:
    """Return the positions of hashes that occur more than once, in ascending order.

    Each position is packed into the low bits of its hash, so a plain numeric sort makes equal
    hashes adjacent. This is several times faster than sorting structs.
    """

    def find_positions(mask: Column) -> Column:
        def hashes_match(left: Column, right: Column) -> Column:
            full_hashes = [
                hashes[item.bitwiseAND(mask).cast("int")] for item in (left, right)
            ]
            return (left.bitwiseOR(mask) == right.bitwiseOR(mask)) & (
                full_hashes[0] == full_hashes[1]
            )

        def keep_duplicates(sorted_items: Column) -> Column:
            return F.filter(
                sorted_items,
                lambda item, i: hashes_match(item, get(sorted_items, i - 1))
                | hashes_match(item, get(sorted_items, i + 1)),
            )

        packed_items = transform(
            hashes, lambda value, i: value.bitwiseOR(mask) - mask + i
        )
        duplicates = let(sort_array(packed_items), keep_duplicates)
        return sort_array(transform(duplicates, lambda item: item.bitwiseAND(mask)))

    return let(F.pow(2, ceil(log2(size(hashes) + 1))).cast("long") - 1, find_positions)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""
    return array_sum(
        transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS)),
        )
    )


def _window_hashes(words: Column) -> Column:
    """Hash each five-word sliding window from the hashes of its first, third and fourth bigrams."""

    def combine_bigram_hashes(bigrams: Column) -> Column:
        first_bigrams = F.slice(
            bigrams, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0))
        )
        return transform(
            first_bigrams,
            lambda bigram, i: xxhash64(bigram, bigrams[i + 2], bigrams[i + 3]),
        )

    next_words = F.slice(words, 2, size(words))
    return let(
        zip_with(words, next_words, lambda left, right: xxhash64(left, right)),
        combine_bigram_hashes,
    )


def _count_repeated_words(words: Column) -> Column:
    return let(
        _window_hashes(words),
        lambda hashes: when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(_duplicate_positions(hashes), _count_covered_words)
        ),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts, all 0 for null or empty text. O(n log n) in text length.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points
    - ``n_symbols``: characters typical of markup and decoration
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words in repeated five-word windows, including the first occurrence
    """
    text = coalesce(text, lit(""))
    lines_with_words = F.filter(
        split_into_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(lines_with_words, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_into_words(text), compute_counts)
