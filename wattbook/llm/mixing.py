"""Sample a corpus to match hierarchical mixture weights, using only built-in expressions.

The token budget is allocated top-down: across domains, then languages within a domain, then sources
within a language. If a group has too few tokens, the shortfall is redistributed to its siblings;
only what they cannot absorb is redistributed to the parent's siblings. Each leaf then samples its
documents in seeded epochs until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattbook.llm.expressions import WORD_PATTERN, unique_column_name, sanitized_text
from wattbook.llm.tables import prepare_lookup_table, with_offset
from wattbook.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Mixture:
    """Target weights and token budget for sampling a corpus.

    ``weights`` maps each hierarchy column, top level first, to the weights of its values relative
    to their siblings. Unlisted values and nulls get ``default_weight``; 0 excludes a group.
    The budget is ``tokens`` or, if that is None, ``share`` times the corpus token count. No
    document is sampled more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    weights: Mapping[str, Mapping[str, float]]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        explicit_weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(*explicit_weights, self.default_weight, self.share, self.tokens or 0)
            < 0
        ):
            raise ValueError("weights and budgets cannot be negative")
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a mixture needs a level and an epoch")

    def leaf(self) -> Column:
        """Return a document's root-to-leaf path in the hierarchy."""
        return array(*(col(level).cast("string") for level in self.weights))

    def weight(self, path: Column, level: int) -> Column:
        """Return the weight of the group at ``level`` of ``path``."""
        level_weights = list(self.weights.values())[level].items()
        cases = (
            when(path[level] == name, float(weight)) for name, weight in level_weights
        )
        return coalesce(*cases, lit(float(self.default_weight)))


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each ``parent_budget`` in proportion to ``weight``, capping children at ``capacity``.

    Uses water-filling: if the first i children by capacity per weight are saturated, the others
    share the remaining budget at a common rate. The final rate is the maximum over all i.
    Rounding the cumulative sums keeps the total exact.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent").orderBy(capacity / weight, "path")
    cumulative_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy("parent").orderBy(
        (capacity / weight).desc(), desc("path")
    )
    remaining_budget = (
        col("parent_budget") - F.sum(capacity).over(cumulative_window) + capacity
    )
    cumulative_budget = F.round(F.sum("exact").over(cumulative_window)).cast("long")
    budget = least(capacity, col("reached") - lag("reached", 1, 0).over(sibling_window))
    return (
        children.withColumn(
            "rate", remaining_budget / F.sum(weight).over(reverse_window)
        )
        .withColumn("exact", least(capacity, F.max("rate").over(full_window) * weight))
        .withColumn("reached", cumulative_budget)
        .select("path", "tokens", budget.alias("budget"))
    )


def compute_leaf_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Sum ``tokens`` by ``path`` and return each eligible leaf's total ``tokens`` and ``budget``."""
    leaves, metrics = materialize_with_metrics(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("tokens")),
        tokens=F.sum("tokens"),
    )
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(mixture.share * (metrics["tokens"] or 0))
    path = col("path")
    levels = range(len(mixture.weights))
    leaves = leaves.filter(
        least("tokens", *(mixture.weight(path, i) for i in levels)) > 0
    )

    budgets = None
    for level in levels:
        children = (
            leaves.groupBy(F.slice(path, 1, level + 1).alias("path"))
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("parent", F.slice(path, 1, level))
            .withColumn("weight", mixture.weight(path, level))
            .withColumn("capacity", col("tokens") * mixture.max_epochs)
        )
        if budgets is None:
            children = children.withColumn("parent_budget", lit(total_budget))
        else:
            parents = budgets.select(
                path.alias("parent"), col("budget").alias("parent_budget")
            )
            children = children.join(parents, "parent")
        budgets = _allocate_budget(children)
    return budgets


def _epoch_rank(doc_key: Column, epoch: Column, seed: int) -> Column:
    """Return a document's deterministic pseudorandom sort key for an epoch."""
    return xxhash64(lit(seed), epoch, doc_key)


def _build_sampling_plan(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``full_epochs`` and the ``last_rank`` cutoff for its partial epoch."""
    budgets = prepare_lookup_table(
        compute_leaf_budgets(token_counts, mixture).select(
            "path",
            expr("budget div tokens").cast("int").alias("full_epochs"),
            (col("budget") % col("tokens")).alias("rest"),
        )
    )
    ranked = (
        token_counts.join(budgets, "path")
        .filter(col("rest") > 0)
        .withColumn("rank", _epoch_rank(col("key"), col("full_epochs"), mixture.seed))
        .select("path", "rank", "tokens", "rest")
    )
    rank_cutoffs = (
        with_offset(ranked, "before", "path", ["rank"], "tokens")
        .filter(col("before") < col("rest"))
        .groupBy("path")
        .agg(F.max("rank").alias("last_rank"))
    )
    return budgets.join(rank_cutoffs, "path", "left").drop("rest")


def sample_mixture(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None = None
) -> DataFrame:
    """Return the sampled documents, one row per occurrence, with ``epoch`` and ``epoch_rank``.

    Each leaf reads its documents in a new seeded order every epoch. A document is sampled if its
    starting token offset is within the leaf's budget, so the last one may exceed it. The order
    depends only on the seed, ``doc_id`` and ``text``. Only counts and ranks are sorted; texts are
    filtered without a shuffle.

    ``n_tokens`` is a document's token count and defaults to its word count. Documents with no
    tokens, such as null or empty texts, are never sampled. Nulls in a hierarchy column form their
    own group, and a null id is treated like any other id. Duplicate rows have the same rank and
    are sampled together. Existing columns with the two new names are overwritten; all others are
    preserved. Empty input gives empty output.
    """
    has_tokens = (
        sanitized_text().rlike(WORD_PATTERN) if n_tokens is None else n_tokens > 0
    )
    n_tokens = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN))
        if n_tokens is None
        else n_tokens
    )
    docs = docs.filter(has_tokens)
    doc_key = xxhash64("doc_id", "text")
    token_counts = materialize(
        docs.select(
            mixture.leaf().alias("path"),
            doc_key.alias("key"),
            n_tokens.cast("long").alias("tokens"),
        )
    )

    plan_col = unique_column_name(docs, "plan")
    plans = prepare_lookup_table(
        _build_sampling_plan(token_counts, mixture).select(struct("*").alias(plan_col))
    )
    plan = col(plan_col)
    in_partial_epoch = (
        _epoch_rank(doc_key, plan["full_epochs"], mixture.seed) <= plan["last_rank"]
    )
    n_epochs = plan["full_epochs"] + in_partial_epoch.eqNullSafe(True).cast("int")
    return (
        docs.join(plans, mixture.leaf() == plan["path"])
        .filter(n_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), n_epochs - 1)))
        .withColumn("epoch_rank", _epoch_rank(doc_key, col("epoch"), mixture.seed))
        .drop(plan_col)
    )
