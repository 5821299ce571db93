"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and the number of iterations is polylogarithmic regardless of graph diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from wattbook.operators.partitioning import prepare_skewed_join, with_shuffle_hint
from wattbook.scratch import materialize, materialize_with_metrics


def _large_star(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Reconnect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    parents = edges.groupBy(*group_cols, col("high").alias("low")).agg(
        F.min("low").alias("parent")
    )
    return (
        with_shuffle_hint(edges)
        .join(prepare_skewed_join(parents), [*group_cols, "low"], "left")
        .select(
            *group_cols,
            "high",
            coalesce("parent", "low").alias("low"),
            col("parent").isNotNull().alias("moved"),
        )
    )


def _small_star(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    parents = edges.groupBy(*group_cols, "high").agg(F.min("low").alias("parent"))
    is_moved = col("low") != col("parent")
    return (
        with_shuffle_hint(edges)
        .join(prepare_skewed_join(parents), [*group_cols, "high"])
        .select(
            *group_cols,
            when(is_moved, col("low")).otherwise(col("high")).alias("high"),
            col("parent").alias("low"),
            (col("moved") | is_moved).alias("moved"),
        )
    )


def connected_components(
    df: DataFrame, group_cols: Sequence[str], endpoint_cols: tuple[str, str]
) -> DataFrame:
    """Label the vertices of an edge list with the smallest vertex in their connected component.

    Vertices are the values of ``endpoint_cols``, scoped by ``group_cols``. Returns the group
    columns, ``vertex`` and ``component`` for every vertex except the smallest in each component.
    """
    group_cols = list(group_cols)
    edges = df.select(
        *group_cols,
        greatest(*endpoint_cols).alias("high"),
        least(*endpoint_cols).alias("low"),
    )
    edges = materialize(edges.filter(col("high") != col("low")))
    while True:
        updated_edges = _small_star(_large_star(edges, group_cols), group_cols)
        edges, metrics = materialize_with_metrics(
            updated_edges.groupBy(*group_cols, "high", "low").agg(
                bool_or("moved").alias("moved")
            ),
            moved=count_if("moved"),
        )
        if not metrics["moved"]:
            return edges.select(
                *group_cols, col("high").alias("vertex"), col("low").alias("component")
            )
