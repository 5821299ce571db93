"""Test one-bit quantised nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, collect_rows
from wattbook.llm.neighbours import OneBitIndex, SearchSettings
from wattbook.llm.queries import nearest_neighbours


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def assert_recall(results, vectors, query_ids, k, min_recall):
    results, hits = sorted(collect_rows(results)), 0
    assert [row[:2] for row in results] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        exact_scores = vectors @ vectors[query_id]
        exact_scores[query_id] = -math.inf
        _, _, ids, actual_scores = zip(*results[i * k : i * k + k])
        assert actual_scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert list(actual_scores) == sorted(actual_scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    assert hits >= min_recall * len(results)


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    neighbours_df = nearest_neighbours(spark, sample_dir)
    assert_recall(neighbours_df, vectors, range(0, len(vectors), 20), 20, 0.99)


def test_recall_across_blocks_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3_000, 24)) + 0.5) * rng.uniform(0.2, 2, (3_000, 1))
    vectors[::3] = 2 * vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(k=10, block_values=24 * 250)
    neighbours_df = OneBitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 10 = 0"), settings
    )
    assert_recall(neighbours_df, vectors, range(0, 3_000, 10), 10, 0.99)


def test_estimates_are_unbiased_and_match_their_standard_error(spark):
    rng = np.random.default_rng(2)
    vectors, queries = rng.normal(size=(2, 200, 64))
    index = OneBitIndex.build(make_vectors_df(spark, enumerate(vectors.tolist())))
    _, _, codes, scale, std_error = zip(*sorted(collect_rows(index.entries)))
    signs = (
        np.unpackbits(np.frombuffer(b"".join(codes), np.uint8)).reshape(200, -1) * 2.0
        - 1
    )
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    z_scores = (
        queries @ index.rotation @ signs.T * scale - queries @ vectors.T
    ) / std_error
    assert abs(z_scores.mean()) < 0.05 and z_scores.std() == pytest.approx(1, abs=0.1)
    assert (z_scores < -SearchSettings().confidence).mean() < 0.005


def test_handles_invalid_vectors_ties_duplicate_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [1.0, 0.0]), (3, [2.0, 1.0]), (2, [2.0, 1.0]), (4, [-1e200, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (None, [5.0, 5.0]),
            *enumerate(invalid_vectors, start=10),
        ],
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["code", "score", "rank"], lit("mine"))
    )
    neighbours_df = OneBitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e200)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        OneBitIndex.build(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, [(1, [1.0])]))
        .isEmpty()
    )
