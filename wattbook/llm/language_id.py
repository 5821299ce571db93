"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of
the languages that contain it. A text is assigned the language that matches the most n-grams, after
correcting each count for the false positive rate of that language's filter.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
)

from wattbook.llm.batches import (
    map_slices,
    sizes_to_offsets,
    splitmix64_mix,
    iter_slices,
)
from wattbook.llm.expressions import unique_column_name, sanitized_text
from wattbook.scratch import materialize

UNDETERMINED = "und"
_SLICE_BYTES = 1 << 18
_CHUNK_CHARS = 1 << 19
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class FilterSettings:
    """Settings for building the Bloom filters.

    ``orders`` lists the n-gram lengths. An n-gram is added to a language's filter if its relative
    frequency is at least ``min_share``. This excludes noise from mislabelled texts and caps a
    filter at ``1 / min_share`` entries for any corpus. The filters use ``slots`` bytes per eight
    languages. Fitting more than ``max_languages`` labels raises an error.
    """

    orders: tuple[int, ...] = (3, 5)
    min_share: float = 5e-6
    slots: int = 1 << 20
    probes: int = 3
    max_languages: int = 256


def _iter_letter_chunks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of code points, along with the index of each code point's text.

    Texts are lowercased and padded with spaces, and non-letters are replaced by spaces.
    """
    padded = [f" {text.lower()} " for text in texts]
    joined = "".join(padded)
    offsets = sizes_to_offsets([len(text) for text in padded])
    for start in range(0, len(joined), _CHUNK_CHARS):
        chunk = joined[start : start + _CHUNK_CHARS]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        char_map = np.full(code_points.max() + 1, _SPACE, np.uint64)
        for code_point in np.flatnonzero(np.bincount(code_points)):
            if unicodedata.category(chr(code_point))[0] in "LM":
                char_map[code_point] = code_point
        lengths = np.diff(offsets.clip(start, start + len(chunk)))
        yield char_map[code_points], np.repeat(np.arange(len(texts)), lengths)


def _iter_ngram_hashes(
    texts: list[str], orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-gram hashes and their text indices, in chunks of bounded size.

    Consecutive spaces are collapsed. Each chunk is prefixed with the tail of the previous one, so
    the n-grams do not depend on chunk boundaries.
    """
    tail = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for chunk in _iter_letter_chunks(texts):
        code_points, text_ids = map(np.concatenate, zip(tail, chunk))
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
        keep_mask[0] = True
        code_points = code_points[keep_mask]
        text_ids = text_ids[keep_mask]
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for order in range(1, min(max(orders), len(code_points)) + 1):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[order - 1 :]
            if order in orders:
                emit_mask = text_ids[order - 1 :] == text_ids[: len(hashes)]
                emit_mask[: max(0, len(tail[0]) - order + 1)] = False
                yield splitmix64_mix(hashes[emit_mask]), text_ids[order - 1 :][
                    emit_mask
                ]
        tail = code_points[-max(orders) :], text_ids[-max(orders) :]


def _iter_probe_slots(
    hashes: np.ndarray, settings: FilterSettings
) -> Iterator[np.ndarray]:
    """Yield the slot indices for each probe, by double hashing with the two halves of each hash."""
    base = hashes.astype(np.uint32)
    stride = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    return (
        (base + probe * stride) % settings.slots for probe in range(settings.probes)
    )


def _count_ngrams(texts: DataFrame, settings: FilterSettings) -> DataFrame:
    """Return the ``count`` of each n-gram hash (``gram``) per ``lang``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunk_counts = [
                    pa.table(
                        np.unique(hashes.view(np.int64), return_counts=True),
                        ["gram", "n"],
                    )
                    for row_slice in iter_slices(lang_texts, _SLICE_BYTES)
                    for hashes, _ in _iter_ngram_hashes(
                        lang_texts[row_slice].to_pylist(), settings.orders
                    )
                ]
                if chunk_counts:
                    totals = pa.concat_tables(chunk_counts).group_by(
                        "gram", use_threads=False
                    )
                    totals = totals.aggregate([("n", "sum")]).rename_columns(
                        ["gram", "count"]
                    )
                    yield from totals.append_column(
                        "lang", pa.repeat(lang, len(totals))
                    ).to_batches()

    partial_counts = texts.mapInArrow(
        count_partition, "gram long, count long, lang string"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _build_filters(
    ngrams: DataFrame, languages: list[str], settings: FilterSettings
) -> np.ndarray:
    """Build the filters from ``lang`` and ``gram`` rows, collecting only packed 64-bit words."""

    @arrow_udf("array<long>")
    def compute_slots(grams: pa.Array) -> pa.Array:
        slots = np.stack(
            list(_iter_probe_slots(grams.to_numpy().view(np.uint64), settings)), axis=1
        )
        offsets = np.arange(0, slots.size + 1, settings.probes)
        return pa.ListArray.from_arrays(offsets, slots.ravel().astype(np.int64))

    language_index = (array_position(lit(languages), col("lang")) - 1).alias("language")
    packed_bits = (
        ngrams.select(language_index, explode(compute_slots("gram")).alias("slot"))
        .groupBy(
            expr("language div 8").alias("plane"), expr("slot div 8").alias("word")
        )
        .agg(bit_or(expr("shiftleft(1L, slot % 8 * 8 + language % 8)")).alias("bits"))
        .toArrow()
    )
    planes = np.zeros((-(-len(languages) // 8), -(-settings.slots // 8)), "<i8")
    planes[packed_bits["plane"].to_numpy(), packed_bits["word"].to_numpy()] = (
        packed_bits["bits"].to_numpy()
    )
    return planes.view(np.uint8)


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters, with one plane of slots for every eight of the sorted ``languages``."""

    languages: list[str]
    planes: np.ndarray
    settings: FilterSettings

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        bits_set = [
            np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.planes
        ]
        fill_ratio = np.ravel(bits_set)[: len(self.languages)] / self.settings.slots
        return fill_ratio**self.settings.probes

    def _hit_shares(self, texts: list[str]) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language's filter."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros((len(texts), 1))
        for hashes, text_ids in _iter_ngram_hashes(texts, self.settings.orders):
            totals[:, 0] += np.bincount(text_ids, minlength=len(texts))
            probes = list(_iter_probe_slots(hashes, self.settings))
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slots) for slots in probes])
                mask_counts = np.bincount(
                    text_ids * 256 + masks, minlength=len(texts) * 256
                )
                hits[:, plane_index] += mask_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        return hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, using the full ``text`` as the only input.

        The score is the fraction of the text's n-grams that match the language, corrected for
        false positives, from 0 to 1. Ties go to the language that sorts first. A text that is null
        or has no letters is `UNDETERMINED` with score 0, as is every text if no languages were
        fitted. Rows are scored independently, so duplicates get identical results and empty input
        gives empty output. Existing columns with these two names are overwritten; all others are
        preserved.
        """
        fp_rates = self.false_positive_rates()
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_slice(column: pa.Array) -> pa.Array:
            texts = column.to_pylist()
            scores = np.zeros((len(texts), len(labels)))
            scores[:, :-1] = (self._hit_shares(texts) - fp_rates) / np.maximum(
                1 - fp_rates, 1e-9
            )
            scores = scores.clip(0, 1)
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            best_indices = np.where(
                has_letter, scores.argmax(axis=1), len(self.languages)
            )
            fields = [
                labels.take(best_indices),
                scores[np.arange(len(texts)), best_indices],
            ]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            return map_slices(predict_slice, texts, _SLICE_BYTES)

        prediction_col = unique_column_name(docs, "prediction")
        # Mark the UDF nondeterministic so the optimiser does not rerun it for a downstream filter.
        return (
            docs.withColumn(
                prediction_col, predict.asNondeterministic()(sanitized_text())
            )
            .withColumns(
                {field: col(prediction_col)[field] for field in ("lang_pred", "score")}
            )
            .drop(prediction_col)
        )


def fit_filters(
    docs: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Fit filters on the full ``text`` of rows with a non-null ``lang``, including duplicates."""
    texts = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    counts = materialize(_count_ngrams(texts, settings))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    languages = sorted(row["lang"] for row in totals.take(settings.max_languages + 1))
    if len(languages) > settings.max_languages:
        raise ValueError(f"there are more than {settings.max_languages} languages")
    if not languages:
        return LanguageFilters([], np.zeros((0, settings.slots), np.uint8), settings)
    frequent_ngrams = counts.join(broadcast(totals), "lang").filter(
        col("count") >= col("total") * settings.min_share
    )
    return LanguageFilters(
        languages, _build_filters(frequent_ngrams, languages, settings), settings
    )
