"""Test MinHash signatures, the multi-index guarantee and duplicate groups against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_docs_df,
    compute_shingles,
)
from wattbook.llm import tables
from wattbook.llm.minhash import SignatureLayout, compute_shingle_sets
from wattbook.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wattbook.llm.queries import near_duplicates
from wattbook.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from wattbook.scratch import materialize


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_groups_match_sql_reference(spark, corpus_dir):
    expected = run_sql(corpus_dir, NEAR_DUPLICATE_GROUPS)
    assert_same_table(near_duplicates(spark, corpus_dir), expected)


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_number_text(0, 9),
        make_number_text(2, 12),
        make_number_text(0, 5),
    ]
    hashed = [
        set(hashes)
        for hashes in compute_shingle_sets(pa.array(["cut off", *texts])[1:], 5)
    ]
    unhashed = [compute_shingles(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@settings(deadline=None)
@given(
    st.integers(1, 6),
    st.integers(3, 6),
    st.integers(0, 2),
    st.randoms(use_true_random=False),
)
def test_signatures_within_radius_always_share_a_key(chunks, chunk_size, errors, rng):
    layout = SignatureLayout(chunks, chunk_size, errors)
    signatures = np.array(
        [[rng.randrange(2**16) for _ in range(layout.size)]] * 2, np.uint16
    )
    signatures[1, rng.sample(range(layout.size), layout.radius)] ^= 1
    left_keys, right_keys = map(set, layout.keys(signatures))
    assert left_keys & right_keys


@pytest.mark.parametrize("bits", [1, 4, 16])
def test_hamming_distances_match_binomial_mean_and_variance(bits):
    layout = SignatureLayout(16, 6, bits=bits)
    starts = (base + offset for base in range(0, 10**5, 200) for offset in (0, 10))
    texts = [make_number_text(start, start + 94) for start in starts]
    signatures = layout.sign(compute_shingle_sets(pa.array(texts), 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    p_mismatch = 0.2 * (1 - 2**-bits)
    assert distances.mean() == pytest.approx(layout.size * p_mismatch, rel=0.05)
    assert distances.var() == pytest.approx(
        layout.size * p_mismatch * (1 - p_mismatch), rel=0.25
    )


def test_near_threshold_duplicates_are_linked_across_blocks(spark):
    rng, texts = random.Random(3), {}
    for doc_id in rng.sample(range(1_000), 150):
        words = rng.choice(
            [make_number_text(0, 120)] * 40 + list(texts.values())
        ).split()
        for _ in range(rng.choice((0, 1, 1, 2, 3))):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        texts[doc_id] = " ".join(words)
    texts |= {
        2_000 - step: make_number_text(500 + 5 * step, 600 + 5 * step)
        for step in range(12)
    }
    boundary_texts = {
        3_000: make_number_text(900, 924),
        3_001: make_number_text(900, 921),
        3_002: make_number_text(904, 924),
    }
    expected = brute_force_components(texts | boundary_texts, 85)
    assert [expected[doc_id] for doc_id in boundary_texts] == [3_000, 3_000, 3_002]

    docs_df = make_docs_df(spark, (texts | boundary_texts).items())
    groups_df = find_near_duplicate_groups(
        docs_df, SimilaritySettings(0.85, block_docs=16)
    )
    assert_same_rows(groups_df.select("doc_id", "component_id"), list(expected.items()))


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = make_number_text(0, 50)
    other_text = make_number_text(100, 150)
    expected = [(1, text), (1, other_text), (None, text), (4, None), (5, None), (6, "")]
    conflicting_columns = ["kept", "component_id", "leader", "a.b"]
    docs_df = make_docs_df(
        spark, [*expected, (1, text), (2, text), (3, f"{other_text} more")]
    )
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, lit("mine")))
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text", "kept"), [(*row, "mine") for row in expected]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).isEmpty()


def test_deduplication_broadcasts_only_a_single_bitmap_filter(spark, written_plans):
    docs_df = make_docs_df(
        spark,
        [(doc_id, make_number_text(0, 100 + doc_id // 2)) for doc_id in range(12)],
    )
    deduplicated_df = materialize(
        drop_near_duplicates(docs_df, SimilaritySettings(block_docs=2))
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,)])
    (plan,) = [plan for plan in written_plans if "BroadcastExchange" in plan]
    assert plan.count("BroadcastExchange") == 1 and "bit_or" in plan


def test_filter_by_ids_is_exact_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(tables, "_FILTER_WORDS", 1)
    ids_df = spark.range(0, 900, 3)
    filtered_df = tables.filter_by_ids(spark.range(900), ids_df.union(ids_df), "id")
    assert_same_rows(filtered_df, [(row_id,) for row_id in range(0, 900, 3)])
