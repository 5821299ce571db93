"""Tests for hierarchical token budget allocation and document sampling."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import assert_no_python_udfs_or_cross_joins, make_docs_df, words
from tests.model import group_by_key
from wattbook.llm import recipe, tables
from wattbook.llm.mixing import Mixture, compute_leaf_budgets, sample_mixture
from wattbook.llm.queries import training_mix


def compute_expected_budgets(token_counts, mixture, budget, level=0):
    """Compute reference leaf budgets by capping groups at capacity and redistributing the rest."""
    if level == len(mixture.weights):
        return dict.fromkeys(token_counts, budget)
    groups = group_by_key(
        (path[level], (path, size)) for path, size in token_counts.items()
    )
    weights = {
        name: list(mixture.weights.values())[level].get(name, 1) for name in groups
    }
    capacity = {
        name: mixture.max_epochs * sum(dict(groups[name]).values()) for name in groups
    }
    allocations = {}
    while weights:
        rate = Fraction(budget - sum(allocations.values())) / sum(weights.values())
        capped = {
            name: capacity[name]
            for name in weights
            if capacity[name] <= rate * weights[name]
        }
        allocations |= capped or {
            name: rate * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in allocations
        }
    return {
        path: leaf_budget
        for name, leaves in groups.items()
        for path, leaf_budget in compute_expected_budgets(
            dict(leaves), mixture, allocations[name], level + 1
        ).items()
    }


def collect_leaf_budgets(spark, token_counts, mixture):
    sizes_df = spark.createDataFrame(
        list(token_counts.items()), "path array<string>, tokens long"
    )
    return {
        tuple(path): budget
        for path, _, budget in collect_rows(compute_leaf_budgets(sizes_df, mixture))
    }


@pytest.mark.parametrize(
    ("total", "expected"),
    [(200, [10, 90, 100]), (600, [10, 200, 390]), (5_000, [10, 200, 1_000])],
    ids=["to siblings", "then to ancestors", "never over capacity"],
)
def test_redistributes_unused_budget(spark, total, expected):
    token_counts = {("a", "x"): 10, ("a", "y"): 200, ("b", "x"): 1_000}
    mixture = Mixture({"domain": {}, "source": {"banned": 0}}, tokens=total)
    assert collect_leaf_budgets(
        spark, token_counts | {("a", "banned"): 999}, mixture
    ) == dict(zip(token_counts, expected))


def test_random_tree_budgets_sum_to_total_and_match_reference(spark):
    rng = random.Random(2)
    names = ["a", "b", "c", "d", None]
    token_counts = {
        tuple(rng.choices(names, k=3)): rng.choice((3, 50, 2_000)) for _ in range(60)
    }
    weights = {level: {name: rng.randint(1, 9) for name in "abc"} for level in "xyz"}
    mixture = Mixture(weights, tokens=2 * sum(token_counts.values()), max_epochs=3)
    actual = collect_leaf_budgets(spark, token_counts, mixture)
    expected = compute_expected_budgets(token_counts, mixture, mixture.tokens)
    assert sum(actual.values()) == mixture.tokens
    assert all(abs(actual[path] - expected[path]) < 3 for path in token_counts)


def test_fills_each_leaf_budget_in_epoch_order(spark, corpus_dir, documents):
    domain_by_source = {
        source: domain
        for domain, sources in recipe.CURATED_SOURCES.items()
        for source in sources
    }
    doc_sizes = {row.doc_id: len(words(row.text)) for row in documents}
    token_counts = Counter()
    for row in documents:
        token_counts[
            domain_by_source.get(row.source, "web"), row.lang, row.source
        ] += doc_sizes[row.doc_id]
    expected = compute_expected_budgets(
        token_counts, Mixture(recipe.MIX_WEIGHTS, max_epochs=2), token_counts.total()
    )

    result = training_mix(spark, corpus_dir)
    assert_no_python_udfs_or_cross_joins(result)
    samples_by_leaf = group_by_key(
        (row[1:4], (*row[4:6], row[0])) for row in collect_rows(result)
    )
    assert samples_by_leaf.keys() == token_counts.keys()
    for path, samples in samples_by_leaf.items():
        sampled_sizes = [doc_sizes[doc_id] for _, _, doc_id in sorted(samples)]
        assert sum(sampled_sizes[:-1]) - 3 < expected[path] < sum(sampled_sizes) + 3
        assert len(set(samples)) == len(samples) and max(samples)[0] <= 1
        first_epoch_tokens = sum(
            doc_sizes[doc_id] for epoch, _, doc_id in samples if epoch == 0
        )
        assert max(samples)[0] == 0 or first_epoch_tokens == token_counts[path]


def test_sampling_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    docs = make_docs_df(spark, [(doc_id, "two words") for doc_id in range(100)])

    def sample_doc_ids(df, **options):
        sampled_df = sample_mixture(df, Mixture({"source": {}}, **options))
        return [row.doc_id for row in sampled_df.orderBy("epoch_rank").collect()]

    baseline_ids = sample_doc_ids(docs, share=0.5)
    assert (
        len(baseline_ids) == 50
        and sample_doc_ids(docs, share=0.5, seed=1) != baseline_ids
    )
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    assert sample_doc_ids(docs.repartition(5), share=0.7)[:50] == baseline_ids


def test_handles_nulls_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, "a b", None),
        (None, "a b", None),
        (2, None),
        (3, " "),
        (4, "c d e f"),
    ]
    colliding_cols = ["plan", "path", "tokens", "a.b", "epoch"]
    docs = make_docs_df(spark, rows).withColumns(
        dict.fromkeys(colliding_cols, lit("mine"))
    )
    sampled_df = sample_mixture(docs, Mixture({"lang": {"en": 7}}, max_epochs=2))
    assert_same_rows(
        sampled_df.select("doc_id", "epoch", "plan"),
        [(None, 0, "mine"), (None, 0, "mine"), (4, 0, "mine"), (4, 1, "mine")],
    )


def test_handles_empty_input(spark):
    assert sample_mixture(make_docs_df(spark, []), Mixture({"lang": {}})).isEmpty()


def test_running_totals_span_range_partitions_of_large_group(spark):
    group_col = when(col("id") % 10 == 0, "small").alias("group")
    df = spark.range(60_000).select(
        "id", group_col, lit(2).alias("size"), xxhash64("id")
    )
    offsets_df = tables.with_offset(df, "before", "group", ["id"], "size")
    assert len(offsets_df.inputFiles()) > 1
    for offsets in group_by_key(
        collect_rows(offsets_df.orderBy("id").select("group", "before"))
    ).values():
        assert offsets == list(range(0, 2 * len(offsets), 2))
