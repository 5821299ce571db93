"""Price zones: connected components of a market's nodes, linked by nearly equal day-ahead prices.

Two nodes are linked if they share enough hours and their prices are close in most of them. Nodes
with identical series are deduplicated to one representative. Each market's remaining nodes are
hashed into blocks, and a task compares one pair of blocks (a tile) as matrices. It returns each
node's link count and a spanning forest, so node pairs are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hour,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from wattbook.feeds import DAM, FLAG_COLUMN, NODE_KEYS
from wattbook.operators.components import connected_components
from wattbook.operators.partitioning import (
    prepare_skewed_join,
    repartition_for_parallelism,
)
from wattbook.operators.series import max_per_hour, filter_by_curves
from wattbook.scratch import materialize

MIN_SHARED_HOURS = 24
MIN_CLOSE_PERCENT = 90
BLOCK_NODES = 128

# Differences below this round to at most 0.50 at six decimals.
_CLOSE_PRICE_THRESHOLD = 0.5000005
_NUM_HOUR_CHUNKS = 8
_TILE_KEYS = ("iso", "low", "high")


def _build_node_series(prices: DataFrame) -> DataFrame:
    """Collect each node's ``hours`` indices and ``prices`` into arrays bounded by the date range."""
    hour_start = col("hour_start")
    hour_index = (unix_date(hour_start.cast("date")) * 24 + hour(hour_start)) * 2 + col(
        FLAG_COLUMN
    )
    points = sort_array(collect_list(struct(hour_index.alias("hour"), "price")))
    return (
        max_per_hour(filter_by_curves(prices, [DAM.name]))
        .groupBy(*NODE_KEYS)
        .agg(points.alias("points"))
        .select(
            *NODE_KEYS,
            col("points.hour").alias("hours"),
            col("points.price").alias("prices"),
        )
    )


def _summarize_nodes(series: DataFrame) -> DataFrame:
    """Return each node's ``n_hours``, and the ``representative`` and count of its identical series."""
    hashes = array(*(xxhash64(lit(seed), "hours", "prices") for seed in (1, 2)))
    nodes = series.select(
        *NODE_KEYS, size("hours").alias("n_hours"), hashes.alias("hash")
    )
    dedup_keys = ["iso", "n_hours", "hash"]
    representatives = nodes.groupBy(*dedup_keys).agg(
        F.min("node").alias("representative"), count("*").alias("copies")
    )
    return nodes.join(prepare_skewed_join(representatives), dedup_keys).drop("hash")


def _build_price_matrix(tile: pa.Table) -> np.ndarray:
    """Build a node-by-hour price matrix over all hours in the tile, with NaN for missing prices."""
    hours, prices = (tile[name].combine_chunks() for name in ("hours", "prices"))
    encoded_hours = hours.flatten().dictionary_encode()
    matrix = np.full((len(tile), len(encoded_hours.dictionary)), np.nan)
    matrix[hours.value_parent_indices(), encoded_hours.indices] = prices.flatten()
    return matrix


def _find_linked_rows(
    matrix: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the ``candidates`` linked to ``row``, pruning early any that can no longer qualify."""
    max_mismatches = (
        np.count_nonzero(~np.isnan(matrix[row])) * (100 - MIN_CLOSE_PERCENT) // 100
    )
    n_matches, n_mismatches = np.zeros((2, len(candidates)), np.int64)
    for chunk in np.array_split(matrix, _NUM_HOUR_CHUNKS, axis=1):
        abs_diffs = np.abs(chunk[candidates] - chunk[row])
        n_matches += np.count_nonzero(abs_diffs < _CLOSE_PRICE_THRESHOLD, axis=1)
        n_mismatches += np.count_nonzero(abs_diffs >= _CLOSE_PRICE_THRESHOLD, axis=1)
        can_qualify = n_mismatches <= max_mismatches
        candidates = candidates[can_qualify]
        n_matches = n_matches[can_qualify]
        n_mismatches = n_mismatches[can_qualify]
    n_shared = n_matches + n_mismatches
    return candidates[
        (n_shared >= MIN_SHARED_HOURS)
        & (100 * n_matches >= MIN_CLOSE_PERCENT * n_shared)
    ]


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Return each linked node's link count and the smallest node in its component within the tile."""
    tile = tile.sort_by("node")
    block_ids = tile["block"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    matrix = _build_price_matrix(tile)
    is_diagonal = tile["low"][0] == tile["high"][0]
    n_links = np.zeros(len(tile), np.int64)
    component_ids = np.arange(len(tile))
    for row in range(len(tile)):
        neighbours = _find_linked_rows(
            matrix,
            row,
            np.flatnonzero(is_diagonal | (block_ids[:row] != block_ids[row])),
        )
        n_links[row] += copy_counts[neighbours].sum()
        n_links[neighbours] += copy_counts[row]
        ids_to_merge = component_ids[np.append(neighbours, row)]
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return (
        tile.select(list(NODE_KEYS))
        .append_column("n_links", pa.array(n_links))
        .append_column("reaches", tile["node"].take(component_ids))
        .filter(n_links > 0)
    )


def _compare_block_pairs(
    nodes: DataFrame, series: DataFrame, block_nodes: int
) -> DataFrame:
    """Run `_compare_tile` on every pair of blocks in a market, including each block with itself."""
    n_blocks = col("n_blocks")
    block_counts = nodes.groupBy("iso").agg(
        ceil(count("*") / block_nodes).alias("n_blocks")
    )
    tiles = (
        nodes.join(prepare_skewed_join(block_counts), "iso")
        .join(series, list(NODE_KEYS))
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*_TILE_KEYS, "block", "node", "copies", "hours", "prices")
    )
    schema = "iso string, node string, n_links long, reaches string"
    return (
        repartition_for_parallelism(tiles, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(_compare_tile, schema)
    )


def compute_price_zones(prices: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Compute each node's link count, ``zone`` (named after its smallest node) and zone size.

    Each task holds the series of about twice ``block_nodes`` nodes; this does not affect results.
    """
    series = materialize(_build_node_series(prices))
    nodes = materialize(_summarize_nodes(series))
    can_link = col("n_hours") >= MIN_SHARED_HOURS
    representatives = nodes.filter(can_link & (col("node") == col("representative")))
    edges = materialize(_compare_block_pairs(representatives, series, block_nodes))

    external_link_counts = edges.groupBy(
        "iso", col("node").alias("representative")
    ).agg(F.sum("n_links").alias("outer_links"))
    components = connected_components(edges, ["iso"], ("node", "reaches"))
    n_links = zeroifnull("outer_links") + col("copies") - 1
    zone = coalesce("component", "representative")
    assignments = materialize(
        nodes.join(external_link_counts, ["iso", "representative"], "left")
        .join(
            components.withColumnRenamed("vertex", "representative"),
            ["iso", "representative"],
            "left",
        )
        .select(
            *NODE_KEYS,
            when(can_link, n_links).otherwise(0).alias("n_links"),
            when(can_link, zone).otherwise(col("node")).alias("zone"),
        )
    )
    zone_sizes = assignments.groupBy("iso", "zone").agg(count("*").alias("zone_size"))
    assignments_with_size = assignments.join(
        prepare_skewed_join(zone_sizes), ["iso", "zone"]
    )
    return assignments_with_size.select(*assignments.columns, "zone_size")
