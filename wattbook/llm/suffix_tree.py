"""Score texts with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). The root is the add-one smoothed
unigram distribution over the full vocabulary. A longer context becomes a state only if it is
frequent and its next-token distribution diverges from that of its suffix. Each token is predicted
by the longest state that is a suffix of its history, smoothed with the shorter states.

Counts are exact and cover all training texts. The tree grows with the corpus, so it is built and
stored as tables. A text's score is the sum of the weights of the tree sequences it contains.
Weights of the most frequent sequences are broadcast and the rest are joined. Bloom filters drop
most irrelevant sequences before each shuffle; false positives only affect performance. The
remaining sequences are shuffled as compressed payloads, with a bucket count that scales with the
input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log10,
    log2,
    octet_length,
    transform,
    zeroifnull,
)

from wattbook.llm.batches import (
    sizes_to_offsets,
    splitmix64_mix,
    iter_slices,
    split_words,
)
from wattbook.llm.expressions import sanitized_text
from wattbook.llm.parcels import PARCEL_SCHEMA, hash_to_bucket, pack_by_bucket, unpack
from wattbook.operators.columns import stack
from wattbook.operators.partitioning import with_shuffle_hint
from wattbook.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_shuffles,
    create_scratch_folder,
    scratch_scope,
)

# End-of-text token. Words are lowercased, so none can collide with it.
END = "END"
_SLICE_BYTES = 4 << 20
_BUCKET_TOKENS = 1 << 19
_BUCKET_TEXT_BYTES = 4 << 20
_SUMS_SCHEMA = "run long, place long, known double, log_count double, lift double"
_SUMMARY_OR_PAYLOAD_SCHEMA = (
    f"{_SUMS_SCHEMA}, n_tokens long, doc_id long, {PARCEL_SCHEMA}"
)
_WEIGHT_COLUMNS = ("known", "log_count", "lift")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for building the tree.

    A sequence is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    A context of up to ``max_depth`` tokens is retained if its count times its Kullback-Leibler
    divergence from its suffix exceeds ``min_gain`` nats per frequent successor. ``discount`` is
    subtracted from each frequent successor's count; that mass, plus the mass of all infrequent
    successors, backs off to the suffix.
    """

    max_depth: int = 3
    min_count: int = 5
    min_gain: float = 3.0
    discount: float = 0.9

    def __post_init__(self) -> None:
        if not 0 < self.discount < self.min_count:
            raise ValueError("discount must be positive and less than min_count")


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct_words, categorize=False)[
        encoded.indices.to_numpy()
    ]


def _hash_sequences(sequences: pa.Array) -> np.ndarray:
    """Hash each sequence by summing its word hashes, each mixed with the word's position."""
    words = pc.split_pattern(sequences, " ")
    offsets = words.offsets.to_numpy()
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    mixed_hashes = splitmix64_mix(
        _hash_words(words.values) + positions.astype(np.uint64)
    )
    return np.add.reduceat(mixed_hashes, offsets[:-1])


def _bloom_positions(
    hashes: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter block index and three-bit mask for each hash."""
    masks = np.zeros_like(hashes)
    for shift in (46, 52, 58):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes % np.uint64(n_blocks)).view(np.int64), masks.view(np.int64)


def _build_bloom_filter(
    sequences: DataFrame, n_rows: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of 64-bit blocks on ``sequence``. More space cuts false positives."""
    n_blocks = max(1, min(n_rows // 3, max_bytes // 8))

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = _bloom_positions(_hash_sequences(batch["sequence"]), n_blocks)
            yield pa.record_batch(list(positions), ["block", "bits"])

    positions_df = sequences.select("sequence").mapInArrow(
        compute_positions, "block long, bits long"
    )
    block_masks = (
        positions_df.groupBy("block").agg(bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks


class _TokenBatch:
    """Flattened tokens for a batch of texts. A sequence is a space-separated n-gram."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = split_words(
            pc.binary_join_element_wise(pc.ascii_lower(texts), END, " ")
        )
        self.values = tokens.values
        self.offsets = tokens.offsets.to_numpy()
        self.text_of = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(self.offsets)
        )

    def hashes(self, max_length: int) -> Iterator[np.ndarray]:
        """For each length, yield the n-gram hash at every position, matching `_hash_sequences`."""
        word_hashes = _hash_words(self.values)
        sums = np.zeros(len(word_hashes) + 1, np.uint64)
        for position in range(max_length):
            sums = sums[:-1] + splitmix64_mix(
                word_hashes[position:] + np.uint64(position)
            )
            yield sums

    def sequences(
        self, start_mask: np.ndarray, length: int
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the start index and words of each selected n-gram that fits within its text."""
        starts = np.flatnonzero(start_mask)
        starts = starts[self.text_of[starts] == self.text_of[starts + length - 1]]
        words = (self.values.take(starts + position) for position in range(length))
        return starts, pc.binary_join_element_wise(*words, " ")


def _might_contain(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks, masks = _bloom_positions(hashes, len(bloom))
    return bloom[blocks] & masks == masks


def _iter_token_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _TokenBatch]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            yield batch[row_slice], _TokenBatch(batch["text"][row_slice])


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _iter_token_slices(batches):
            yield pa.record_batch(
                pc.value_counts(tokens.values).flatten(), ["sequence", "count"]
            )

    partial_counts = texts.mapInArrow(count_partition, "sequence string, count long")
    totals = partial_counts.groupBy("sequence").agg(F.sum("count").alias("count"))
    return totals.withColumn("length", lit(1))


def _find_frequent_sequences(
    texts: DataFrame, length: int, bloom: np.ndarray, min_count: int, n_buckets: int
) -> DataFrame:
    """Find frequent sequences, counting only those whose prefix and suffix pass ``bloom``.

    The prefix and suffix of a frequent sequence are also frequent, so this pruning is lossless.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _iter_token_slices(batches):
            *_, shorter_hashes, hashes = tokens.hashes(length)
            maybe_frequent = _might_contain(shorter_hashes, bloom)
            starts, candidates = tokens.sequences(
                maybe_frequent[:-1] & maybe_frequent[1:], length
            )
            encoded = candidates.dictionary_encode()
            codes = encoded.indices.to_numpy()
            buckets = np.empty(len(encoded.dictionary), int)
            buckets[codes] = hash_to_bucket(hashes[starts], n_buckets)
            yield pa.record_batch(
                pack_by_bucket(buckets, encoded.dictionary, np.bincount(codes))
            )

    def merge_counts(payloads: pa.Table) -> pa.Table:
        sequences, counts = unpack(payloads)
        encoded = sequences.dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts)).astype(
            np.int64
        )
        sequence_counts = pa.table({"sequence": encoded.dictionary, "count": totals})
        return sequence_counts.filter(totals >= min_count)

    buckets = texts.mapInArrow(count_partition, PARCEL_SCHEMA).groupBy("bucket")
    frequent = buckets.applyInArrow(merge_counts, "sequence string, count long")
    return frequent.withColumn("length", lit(length))


def _take_words(sequence: str, count: Column) -> Column:
    """Return the first ``count`` words of a sequence, or the last ones if ``count`` is negative."""
    return call_function("substring_index", col(sequence), lit(" "), count)


def _get_successors(frequent: DataFrame) -> DataFrame:
    """Return multi-token sequences with their ``context``, ``context_count`` and ``suffix``."""
    length = col("length")
    contexts = frequent.select("sequence", "count").toDF("context", "context_count")
    return (
        frequent.where(length > 1)
        .withColumn("context", _take_words("sequence", length - 1))
        .join(with_shuffle_hint(contexts), "context")
        .withColumn("suffix", _take_words("sequence", 1 - length))
    )


def _select_states(
    successors: DataFrame, root: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Select the divergent contexts and all their suffixes, each with its backoff weight.

    ``root`` contains each frequent token and its relative frequency in the corpus.
    """
    context_prob = col("count") / col("context_count")
    suffix_prob = col("inherited")
    suffix_probs = root.union(successors.select("sequence", context_prob)).toDF(
        "suffix", "inherited"
    )
    context_tail, suffix_tail = (
        greatest(1 - F.sum(p), lit(1e-12)) for p in (context_prob, suffix_prob)
    )
    divergence = F.sum(
        context_prob * log(context_prob / suffix_prob)
    ) + context_tail * log(context_tail / suffix_tail)
    total = col("context_count")
    n_successors = F.count("*")
    contexts = materialize(
        successors.join(with_shuffle_hint(suffix_probs), "suffix")
        .groupBy("context", "context_count", "length")
        .agg(
            (total * divergence > settings.min_gain * n_successors).alias("diverges"),
            ((total - F.sum("count") + settings.discount * n_successors) / total).alias(
                "left"
            ),
        )
    )
    suffixes = transform(
        F.sequence(lit(1), col("length") - 1),
        lambda count: _take_words("context", -count),
    )
    retained_contexts = (
        contexts.where("diverges").select(explode(suffixes).alias("context")).distinct()
    )
    states = contexts.join(with_shuffle_hint(retained_contexts), "context", "semi")
    return states.select("context", "context_count", "left")


def _compute_weights(
    root: DataFrame,
    states: DataFrame,
    successors: DataFrame,
    max_length: int,
    discount: float,
) -> DataFrame:
    """Compute the weights that each occurrence of a ``sequence`` adds to a text's totals.

    Each token in ``root`` contributes to ``known`` and ``log_count``. ``lift`` is the log10
    likelihood ratio of the tree to the root: a state scales every next-token probability by its
    backoff weight, and a frequent successor corrects that with its own probability.
    """
    count = col("count")

    def build_lift_weights(df: DataFrame, factor: Column) -> DataFrame:
        return df.select("sequence", "count", lit(0.0), lit(0.0), log10(factor))

    weight_dfs = [
        root.select("sequence", "count", lit(1.0), log10(count + 1), lit(0.0)),
        build_lift_weights(states.toDF("sequence", "count", "left"), col("left")),
    ]
    level = root
    backoff_prob = col("left") * col("inherited")
    probability = (count - discount) / col("context_count") + backoff_prob
    for length in range(2, max_length + 1):
        suffix_probs = level.select("sequence", "probability").toDF(
            "suffix", "inherited"
        )
        level = materialize(
            successors.where(col("length") == length)
            .join(with_shuffle_hint(states.select("context", "left")), "context")
            .join(with_shuffle_hint(suffix_probs), "suffix")
            .select("sequence", "count", probability, probability / backoff_prob)
            .toDF("sequence", "count", "probability", "factor")
        )
        weight_dfs.append(build_lift_weights(level, col("factor")))
    return (
        stack([df.toDF("sequence", "count", *_WEIGHT_COLUMNS) for df in weight_dfs])
        .groupBy("sequence", "count")
        .agg(*(F.sum(name).alias(name) for name in _WEIGHT_COLUMNS))
    )


def _build_tree(
    texts: DataFrame, settings: TreeSettings, shared_bytes: int
) -> tuple[DataFrame, int, int, int]:
    """Return the tree weights, total and distinct token counts, and maximum length counted."""
    count = col("count")
    is_frequent = count >= settings.min_count
    vocabulary, metrics = materialize_with_metrics(
        _count_tokens(texts),
        tokens=F.sum("count"),
        distinct=F.count("*"),
        n_rows=count_if(is_frequent),
    )
    n_tokens = metrics["tokens"] or 0
    n_distinct = metrics["distinct"]
    levels = [vocabulary.where(is_frequent)]
    n_buckets = 1 + n_tokens // _BUCKET_TOKENS
    while len(levels) <= settings.max_depth and metrics["n_rows"]:
        bloom = _build_bloom_filter(levels[-1], metrics["n_rows"], shared_bytes)
        level, metrics = materialize_with_metrics(
            _find_frequent_sequences(
                texts, len(levels) + 1, bloom, settings.min_count, n_buckets
            ),
            n_rows=F.count("*"),
        )
        levels.append(level)

    successors = materialize(_get_successors(stack(levels)))
    unigram_probs = levels[0].select("sequence", count / n_tokens)
    states = materialize(_select_states(successors, unigram_probs, settings))
    root = vocabulary.withColumn(
        "probability", (count + 1) / (n_tokens + n_distinct + 1)
    )
    weights = _compute_weights(root, states, successors, len(levels), settings.discount)
    return weights, n_tokens, n_distinct, len(levels)


def _sum_payload_weights(
    payloads: DataFrame, weights: DataFrame, n_buckets: int
) -> DataFrame:
    """Sum the weights of the payload sequences by batch (``run``) and text index (``place``)."""

    @arrow_udf("long")
    def assign_bucket(sequences: pa.Array) -> pa.Array:
        return pa.array(hash_to_bucket(_hash_sequences(sequences), n_buckets))

    def compute_partial_sums(
        bucket_payloads: pa.Table, bucket_weights: pa.Table
    ) -> pa.Table:
        sequences, text_indices = unpack(bucket_payloads)
        weight_indices = (
            pc.index_in(sequences, bucket_weights["sequence"])
            .fill_null(len(bucket_weights))
            .to_numpy()
        )
        values = np.stack(
            [
                np.append(bucket_weights[name].to_numpy(), 0.0)
                for name in _WEIGHT_COLUMNS
            ]
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        partial_sums = []
        for indices, (start, stop) in zip(
            text_indices, pairwise(sizes_to_offsets(list(map(len, text_indices))))
        ):
            sums = np.stack(
                [
                    np.bincount(indices, w)
                    for w in values[:, weight_indices[start:stop]]
                ],
                axis=1,
            )
            nonzero_indices = np.flatnonzero(sums)
            deltas = np.diff(nonzero_indices, prepend=0).astype("<u4")
            partial_sums.append(
                (compress(deltas), compress(sums.ravel()[nonzero_indices]))
            )
        return pa.table(
            {
                "run": bucket_payloads["run"],
                "steps": pa.array([deltas for deltas, _ in partial_sums], pa.binary()),
                "sums": pa.array([sums for _, sums in partial_sums], pa.binary()),
            }
        )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        width = len(_WEIGHT_COLUMNS)
        deltas, sums = (
            [
                np.frombuffer(decompress(compressed), dtype)
                for compressed in partial_sums[name].to_pylist()
            ]
            for name, dtype in (("steps", "<u4"), ("sums", np.float64))
        )
        flat_indices = np.concatenate(
            [np.cumsum(chunk, dtype=np.int64) for chunk in deltas]
        )
        text_indices = np.arange(flat_indices.max(initial=0) // width + 1)
        totals = np.bincount(
            flat_indices, np.concatenate(sums), len(text_indices) * width
        ).astype(np.float64)
        batch_ids = np.full(len(text_indices), partial_sums["run"][0].as_py())
        return pa.table(
            [batch_ids, text_indices, *totals.reshape(-1, width).T],
            ["run", "place", *_WEIGHT_COLUMNS],
        )

    bucketed_weights = weights.select(
        assign_bucket("sequence").alias("bucket"), "sequence", *_WEIGHT_COLUMNS
    )
    return (
        payloads.groupBy("bucket")
        .cogroup(bucketed_weights.groupBy("bucket"))
        .applyInArrow(compute_partial_sums, "run long, steps binary, sums binary")
        .groupBy("run")
        .applyInArrow(merge_partial_sums, _SUMS_SCHEMA)
    )


def _collect_most_frequent(weights: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent rows, taking whole log-scale count bins up to ``max_bytes``."""
    count_bin = floor(8 * log2("count"))
    row_bytes = octet_length("sequence") + 8 * (1 + len(_WEIGHT_COLUMNS))
    bin_sizes = sorted(
        weights.groupBy(count_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    cumulative_bytes = accumulate(size for _, size in bin_sizes)
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(bin_sizes, cumulative_bytes)
            if total > max_bytes
        ),
        -1,
    )
    return (
        weights.where(count_bin > cutoff_bin)
        .select("sequence", *_WEIGHT_COLUMNS)
        .toArrow()
    )


@dataclass(frozen=True)
class _BroadcastModel:
    """Data sent to every task: the top sequences, their weights and a Bloom filter of the tree."""

    sequences: pa.Array
    hashes: pd.Index
    weights: dict[str, np.ndarray]
    bloom: np.ndarray
    longest: int

    def summarise(
        self, tokens: _TokenBatch, n_buckets: int
    ) -> tuple[pa.Table, pa.Table]:
        """Sum broadcast weights per text and pack the other candidate sequences into payloads."""
        n_texts, misses = len(tokens.offsets) - 1, []
        sums = {name: np.zeros(n_texts) for name in _WEIGHT_COLUMNS}
        for length, hashes in enumerate(tokens.hashes(self.longest), 1):
            starts, sequences = tokens.sequences(
                _might_contain(hashes, self.bloom), length
            )
            text_indices = tokens.text_of[starts]
            hashes = hashes[starts]
            weight_indices = self._find(sequences, hashes)
            is_miss = weight_indices < 0
            for name, values in self.weights.items():
                sums[name] += np.bincount(
                    text_indices[~is_miss], values[weight_indices[~is_miss]], n_texts
                )
            misses.append(
                (hashes[is_miss], sequences.filter(is_miss), text_indices[is_miss])
            )
        hashes, sequences, text_indices = zip(*misses)
        buckets = hash_to_bucket(np.concatenate(hashes), n_buckets)
        n_tokens = np.diff(tokens.offsets).astype(np.int64)
        return (
            pa.table({"place": np.arange(n_texts), **sums, "n_tokens": n_tokens}),
            pa.table(
                pack_by_bucket(
                    buckets, pa.concat_arrays(sequences), np.concatenate(text_indices)
                )
            ),
        )

    def _find(self, sequences: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Look up each sequence's index by hash, returning -1 for a miss or a hash collision."""
        indices = self.hashes.get_indexer(hashes)
        hits = np.flatnonzero(indices >= 0)
        is_collision = pc.not_equal(
            sequences.take(hits), self.sequences.take(indices[hits])
        )
        indices[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return indices


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model. ``weights`` covers every training token, state and successor of a state."""

    weights: DataFrame
    n_tokens: int
    n_distinct: int
    common: _BroadcastModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: TreeSettings = TreeSettings(),
        shared_bytes: int = 16 << 20,
    ) -> SuffixTreeModel:
        """Fit the model on the ``text`` column, with one pass per sequence length.

        Tokens are the ASCII-lowercased words followed by `END`. Null text is treated as empty and
        rows are not deduplicated. With empty input, every token maps to the single unknown token.

        ``shared_bytes`` limits the size of each Bloom filter and of the broadcast weights. It
        affects only performance, not the model or its scores.
        """
        spark = docs.sparkSession
        texts = docs.select(sanitized_text().alias("text"))
        path = f"{create_scratch_folder(spark)}/weights"
        with releasing_shuffles(spark):
            with scratch_scope():
                tree, n_tokens, n_distinct, max_length = _build_tree(
                    texts, settings, shared_bytes
                )
                tree.write.parquet(path, compression="zstd")
            weights = spark.read.schema(tree.schema).parquet(path)
            most_frequent = _collect_most_frequent(weights, shared_bytes)
            bloom = _build_bloom_filter(weights, weights.count(), shared_bytes)
        sequences = most_frequent["sequence"].combine_chunks()
        # On a hash collision, keep the first sequence; the others fall back to the join.
        hashes, first_indices = np.unique(_hash_sequences(sequences), return_index=True)
        values = {
            name: most_frequent[name].to_numpy()[first_indices]
            for name in _WEIGHT_COLUMNS
        }
        broadcast_model = _BroadcastModel(
            sequences.take(first_indices), pd.Index(hashes), values, bloom, max_length
        )
        return cls(weights, n_tokens, n_distinct, broadcast_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``base_score`` and ``score`` are the log10 probabilities of the full, untruncated text under
        the root alone and under the tree. Known tokens are those seen in training. Null or empty
        text is scored as just `END`. Rows with duplicate or null ids are scored independently. Only
        ``doc_id`` and ``text`` are read, and empty input produces empty output.

        Only the rarer sequences are joined to their weights, which avoids skew from hot keys.
        """
        broadcast_model = self.common
        (n_bytes,) = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()
        n_buckets = 1 + max(
            n_bytes // _BUCKET_TEXT_BYTES, self.weights.count() // _BUCKET_TOKENS
        )

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_batch_id = TaskContext.get().partitionId() << 32
            for batch_id, (batch, tokens) in enumerate(
                _iter_token_slices(batches), first_batch_id
            ):
                sums, payloads = broadcast_model.summarise(tokens, n_buckets)
                sums = sums.append_column("doc_id", batch["doc_id"])
                combined = pa.concat_tables([sums, payloads], promote_options="default")
                yield from combined.add_column(
                    0, "run", pa.repeat(batch_id, len(combined))
                ).to_batches()

        texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
        materialized = materialize(
            texts.mapInArrow(summarise_partition, _SUMMARY_OR_PAYLOAD_SCHEMA)
        )
        is_payload = col("bucket").isNotNull()
        summaries = materialized.where(~is_payload)
        payloads = materialized.where(is_payload).select(
            "run", "bucket", "sequences", "numbers"
        )
        payload_sums = _sum_payload_weights(
            payloads, self.weights, n_buckets
        ).withColumnsRenamed({name: f"rest_{name}" for name in _WEIGHT_COLUMNS})
        n_known, log_count, lift = (
            col(name) + zeroifnull(f"rest_{name}") for name in _WEIGHT_COLUMNS
        )
        base_score = log_count - col("n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        return summaries.join(
            with_shuffle_hint(payload_sums), ["run", "place"], "left"
        ).select(
            "doc_id",
            "n_tokens",
            n_known.cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + lift).alias("score"),
        )
