"""Maximum inner product search using random rotation and one-bit quantization.

Based on Gao and Long, "RaBitQ" (2024). Each vector is randomly rotated and quantized to its sign
bits, plus two scalars that give an unbiased estimate of any inner product and bound the error
of that estimate. A vector is scored exactly only if its upper bound reaches the query's current
k-th best exact score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattbook.scratch import materialize_with_metrics

_ESTIMATES_PER_BATCH = 1 << 21
_PRODUCTS_PER_BATCH = 1 << 18
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Settings that control search recall and task partitioning.

    A true neighbour is missed only if its score is underestimated by more than ``confidence``
    standard errors. A task compares a block of queries with a block of the index, each holding
    about ``block_values`` vector components.
    """

    k: int = 20
    confidence: float = 3.0
    block_values: int = 1 << 20


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, nonzero vector."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.select(col("vec_id").cast("long"), embedding).filter(
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _rotate(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotated unit vectors and the original L2 norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True) * max_abs
    return (vectors / norms) @ rotation, norms[:, 0]


def _encode(batch: pa.RecordBatch, rotation: np.ndarray) -> pa.RecordBatch:
    unit_vectors, norms = _rotate(_to_matrix(batch["embedding"]), rotation)
    n_bits = rotation.shape[1]
    cosine = np.minimum(np.abs(unit_vectors).sum(axis=1) / math.sqrt(n_bits), 1)
    codes = map(np.ndarray.tobytes, np.packbits(unit_vectors > 0, axis=1))
    return (
        batch.append_column("code", pa.array(codes, pa.binary()))
        .append_column("scale", pa.array(norms / cosine / math.sqrt(n_bits)))
        .append_column(
            "error", pa.array(norms * np.sqrt((cosine**-2 - 1) / (n_bits - 1)))
        )
    )


def _compute_exact_scores(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products with a fixed summation order, so identical vectors tie exactly."""
    batch_size = max(1, _PRODUCTS_PER_BATCH // vectors.shape[1])
    batches = (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    )
    return np.concatenate(
        [
            (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
            for batch in batches
        ]
    )


def _search_block(
    queries: pa.Table, block: pa.Table, rotation: np.ndarray, settings: SearchSettings
) -> Iterator[pa.Table]:
    """Yield the top ``k`` matches for each query within one index block."""
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["embedding"].combine_chunks())
    scale = block["scale"].to_numpy()
    margin = settings.confidence * block["error"].to_numpy()
    codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(
        len(block), -1
    )
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    k = min(settings.k, len(block))
    batch_size = max(1, _ESTIMATES_PER_BATCH // len(block))
    for batch in queries.combine_chunks().to_batches(batch_size):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"])
        unit_vectors, norms = _rotate(query_vectors, rotation)
        is_self = query_ids[:, None] == ids
        estimates = np.where(
            is_self, -np.inf, (unit_vectors.astype(np.float32) @ signs.T) * scale
        )

        approx_top_k = np.argpartition(estimates, -k, axis=1)[:, -k:].ravel()
        approx_top_k = np.repeat(np.arange(len(batch)), k), approx_top_k
        thresholds = (
            _compute_exact_scores(query_vectors, vectors, *approx_top_k)
            .reshape(-1, k)
            .min(axis=1)
            / norms
        )
        candidate_mask = estimates + margin >= thresholds[:, None]
        candidate_mask[approx_top_k] = True

        rows, columns = np.nonzero(candidate_mask)
        scores = _compute_exact_scores(query_vectors, vectors, rows, columns)
        order = np.lexsort((ids[columns], -scores, rows))
        order = order[~is_self[rows, columns][order]]
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < k]
        yield pa.table(
            [query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]], _RESULT_SCHEMA
        )


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        size("embedding") == dimension
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class OneBitIndex:
    """Vectors with their ``code``, ``scale`` and ``error``, and the rotation used to encode them."""

    entries: DataFrame
    n_entries: int
    rotation: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> OneBitIndex:
        """Build an index from ``vec_id`` and ``embedding``, without training or sampling.

        Codes use one bit per dimension and at least ``min_bits`` bits, which reduces the error for
        low-dimensional vectors. Rows are excluded if their id is null, or if their vector is null,
        is zero, has a null or non-finite component, or does not have the most common dimension.
        For duplicate ids, the lexicographically smallest vector is kept. Other columns are ignored.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        dimension = most_common["length"] if most_common else 1
        n_bits = 64 * math.ceil(max(min_bits, dimension) / 64)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, dimension))
        )[0].T

        unique_vectors = _deduplicate_vectors(vectors, dimension)
        schema = (
            f"{unique_vectors.schema.toDDL()}, code binary, scale double, error double"
        )
        encoded = unique_vectors.mapInArrow(
            lambda batches: (_encode(b, rotation) for b in batches), schema
        )
        entries, metrics = materialize_with_metrics(encoded, n=count("*"))
        return cls(entries, metrics["n"], rotation)

    def search(
        self, queries: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries follow the same schema, validation and deduplication rules as indexed vectors. The
        score is the exact inner product in double precision, and ties go to the smaller id. An
        entry with the query's own id is skipped; if fewer than ``k`` remain, all are returned. If
        either table is empty, the result is empty.

        Blocks are hash-partitioned by id, so large groups of identical vectors do not cause skew,
        and each task returns at most ``k`` rows per query.
        """
        rotation = self.rotation
        queries, metrics = materialize_with_metrics(
            _deduplicate_vectors(queries, len(rotation)), n=count("*")
        )
        n_query_blocks, n_index_blocks = (
            max(1, math.ceil(n_rows * len(rotation) / settings.block_values))
            for n_rows in (metrics["n"], self.n_entries)
        )
        tile_keys = ["query_block", "index_block"]
        queries = queries.withColumn(tile_keys[0], _assign_block(n_query_blocks))
        queries = queries.withColumn(tile_keys[1], _explode_block_ids(n_index_blocks))
        entries = self.entries.withColumn(
            tile_keys[0], _explode_block_ids(n_query_blocks)
        )
        entries = entries.withColumn(tile_keys[1], _assign_block(n_index_blocks))

        def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            if not len(query_block) or not len(index_block):
                return _RESULT_SCHEMA.empty_table()
            return pa.concat_tables(
                _search_block(query_block, index_block, rotation, settings)
            )

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            queries.groupBy(*tile_keys)
            .cogroup(entries.groupBy(*tile_keys))
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= settings.k)
        )
