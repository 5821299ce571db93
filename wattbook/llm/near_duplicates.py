"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are bucketed by their index keys (see `SignatureLayout`). Buckets that share
   the same minimum id, their *leader*, form one *neighbourhood*. Any two signatures within the
   Hamming radius therefore share a neighbourhood, without generating a row per candidate pair.
3. Each neighbourhood is partitioned into blocks of bounded weight. A task processes a *tile* of
   two blocks, verifies the pairs within the radius against their full shingle sets, and returns
   a spanning forest.
4. The first pass compares only one block, the *probe*, with the others. This takes linear time and
   connects most of a large duplicate group. The second pass compares only the members still
   outside their neighbourhood's largest group with the rest, so no link is lost.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wattbook.llm.batches import map_slices, sizes_to_offsets
from wattbook.llm.expressions import sanitized_text
from wattbook.llm.minhash import SignatureLayout, compute_shingle_sets
from wattbook.llm.tables import filter_by_ids
from wattbook.operators.components import connected_components
from wattbook.operators.partitioning import prepare_skewed_join, with_shuffle_hint
from wattbook.scratch import materialize, materialize_with_metrics

_SLICE_BYTES = 1 << 19
_LINK_SCHEMA = pa.schema([("vertex", pa.int64()), ("component", pa.int64())])


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets meet a Jaccard similarity ``threshold``.

    ``miss_rate`` bounds the false negative rate for pairs exactly at the threshold; the rate drops
    sharply above it. A block holds about ``block_docs`` short documents or ``block_shingles``
    shingles, which bounds task memory without affecting the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_docs: int = 256
    block_shingles: int = 1 << 19

    def layout(self) -> SignatureLayout:
        return SignatureLayout.for_similarity(self.threshold, self.miss_rate)


def _compute_sketch(
    text: Column, similarity: SimilaritySettings, layout: SignatureLayout
) -> Column:
    def sketch_slice(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(
                map(np.ndarray.tobytes, layout.sign(shingle_sets)), pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    @arrow_udf("n_shingles long, digest binary, signature binary")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return map_slices(sketch_slice, texts, _SLICE_BYTES)

    return sketch_udf(text)


def _find_candidate_neighbourhoods(
    representatives: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Return distinct (``leader``, ``doc_id``) pairs for buckets with at least two members."""

    @arrow_udf("array<long>")
    def index_keys_udf(signatures: pa.Array) -> pa.Array:
        keys = layout.keys(layout.unpack(signatures))
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
        )

    entries = representatives.select(
        "doc_id", explode(index_keys_udf("signature")).alias("key")
    )
    leaders = (
        entries.groupBy("key")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = with_shuffle_hint(entries).join(prepare_skewed_join(leaders), "key")
    return members.select("leader", "doc_id").distinct()


def _pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.count_nonzero(left[:, None, :] != right[None, :, :], axis=2)


def _merge_confirmed(
    groups: np.ndarray,
    candidate_mask: np.ndarray,
    shingle_sets: list[np.ndarray],
    threshold: Fraction,
) -> np.ndarray:
    """Merge the groups of candidate pairs whose Jaccard similarity is at least ``threshold``."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, sizes_to_offsets(sizes)[1:-1])
    groups = groups.copy()
    in_current_set = np.zeros(len(unique_shingles), bool)
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[row] & (groups != groups[row]))
        if not len(candidates):
            continue
        in_current_set[shingle_sets[row]] = True
        hits = in_current_set[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        in_current_set[shingle_sets[row]] = False
        intersection = np.add.reduceat(
            hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        matches = candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
        groups_to_merge = groups[np.append(matches, row)]
        groups[np.isin(groups, groups_to_merge)] = groups_to_merge.min()
    return groups


def _find_tile_links(
    tile: pa.Table, similarity: SimilaritySettings, layout: SignatureLayout
) -> pa.Table:
    """Return a spanning forest of the links between a tile's two blocks, or within a single block."""
    signatures = layout.unpack(tile["signature"])
    blocks = tile["block"].to_numpy()
    left = blocks == tile["low"][0].as_py()
    right = blocks == tile["high"][0].as_py()
    candidate_mask = np.zeros((len(tile), len(tile)), bool)
    candidate_mask[np.ix_(left, right)] = (
        _pairwise_hamming_distances(signatures[left], signatures[right])
        <= layout.radius
    )
    groups = tile["group"].to_numpy()
    candidate_mask = np.triu(candidate_mask | candidate_mask.T) & (
        groups[:, None] != groups
    )
    candidate_rows = np.flatnonzero(
        candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
    )
    if not len(candidate_rows):
        return _LINK_SCHEMA.empty_table()

    shingle_sets = compute_shingle_sets(
        tile["text"].take(candidate_rows).combine_chunks(), similarity.shingle_words
    )
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    old_groups = groups[candidate_rows]
    new_groups = _merge_confirmed(
        old_groups,
        candidate_mask[np.ix_(candidate_rows, candidate_rows)],
        shingle_sets,
        threshold,
    )
    _, first_indices = np.unique(old_groups, return_index=True)
    changed_indices = first_indices[
        old_groups[first_indices] != new_groups[first_indices]
    ]
    return pa.table(
        [old_groups[changed_indices], new_groups[changed_indices]], _LINK_SCHEMA
    )


def _find_links(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    layout: SignatureLayout,
) -> DataFrame:
    """Compare each neighbourhood's first ``n_probes`` blocks with all its ``n_blocks`` blocks."""
    block = col("block")
    n_partners = when(block < col("n_probes"), col("n_blocks")).otherwise(
        col("n_probes")
    )
    return (
        members.join(with_shuffle_hint(candidates), "doc_id")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            "leader",
            least(block, "partner").alias("low"),
            greatest(block, "partner").alias("high"),
            "block",
            "group",
            "signature",
            "text",
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(
            lambda tile: _find_tile_links(tile, similarity, layout),
            "vertex long, component long",
        )
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id", n_blocks), n_blocks)


def _required_block_count(weight: Column, similarity: SimilaritySettings) -> Column:
    return ceil(weight / similarity.block_shingles)


def _assign_probe_blocks(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, using the first block as the probe."""
    weight = col("n_shingles") + similarity.block_shingles // similarity.block_docs
    members = members.withColumn(
        "weight", least(weight, lit(similarity.block_shingles))
    )
    n_blocks = _required_block_count(F.sum("weight"), similarity)
    block_counts = members.groupBy("leader").agg(n_blocks.alias("n_blocks"))
    return (
        with_shuffle_hint(members)
        .join(prepare_skewed_join(block_counts), "leader")
        .withColumns(
            {
                "block": _assign_block(col("n_blocks")),
                "n_probes": lit(1),
                "group": col("doc_id"),
            }
        )
    )


def _assign_unmatched_probe_blocks(
    members: DataFrame, groups: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Reassign members to blocks, using those outside the highest-weight group as probes."""
    members = materialize(
        members.join(
            with_shuffle_hint(groups), col("doc_id") == col("vertex"), "left"
        ).select(
            "leader", "doc_id", "weight", coalesce("component", "doc_id").alias("group")
        )
    )
    block_counts = (
        members.groupBy("leader", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(struct("weight", "group"))["group"].alias("bulk"),
            _required_block_count(F.max("weight"), similarity).alias("n_bulk"),
            _required_block_count(F.sum("weight") - F.max("weight"), similarity).alias(
                "n_probes"
            ),
        )
        .filter(col("n_probes") > 0)
    )
    n_probes = col("n_probes")
    n_bulk = col("n_bulk")
    block = when(col("group") == col("bulk"), n_probes + _assign_block(n_bulk))
    return (
        with_shuffle_hint(members)
        .join(prepare_skewed_join(block_counts), "leader")
        .withColumns(
            {
                "block": block.otherwise(_assign_block(n_probes)),
                "n_blocks": n_probes + n_bulk,
            }
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links, [], ("vertex", "component"))


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Each connected component is identified by its minimum id, and that document is kept. Texts
    are never truncated. A text that is null or contains no words has no shingles and no links.
    Rows with the same id are treated as one document, with the links of all their texts and their
    maximum shingle count; rows with a null id are ignored. Only ``doc_id`` and ``text`` are
    read, and empty input produces an empty result.
    """
    layout = similarity.layout()
    texts = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna()
    sketch = _compute_sketch(col("text"), similarity, layout)
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    nonempty_sketches = sketches.filter(col("n_shingles") > 0)
    representatives = materialize(
        nonempty_sketches.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    exact_links = (
        with_shuffle_hint(
            nonempty_sketches.select("digest", col("doc_id").alias("vertex"))
        )
        .join(
            representatives.select("digest", col("doc_id").alias("component")), "digest"
        )
        .drop("digest")
    )

    neighbours = materialize(_find_candidate_neighbourhoods(representatives, layout))
    candidate_texts = filter_by_ids(texts, neighbours, "doc_id")
    candidates = materialize(
        candidate_texts.withColumn("signature", sketch["signature"])
    )
    neighbour_sizes = neighbours.join(
        with_shuffle_hint(representatives.select("doc_id", "n_shingles")), "doc_id"
    )
    is_non_probe = col("block") > 0
    members, metrics = materialize_with_metrics(
        _assign_probe_blocks(neighbour_sizes, similarity), left=count_if(is_non_probe)
    )
    groups = _find_components(
        exact_links.unionByName(_find_links(members, candidates, similarity, layout))
    )
    if metrics["left"]:
        remaining_members = _assign_unmatched_probe_blocks(
            members.filter(is_non_probe), groups, similarity
        )
        groups = _find_components(
            groups.unionByName(
                _find_links(remaining_members, candidates, similarity, layout)
            )
        )

    component = coalesce("component", "doc_id")
    return (
        sketches.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(with_shuffle_hint(groups), col("doc_id") == col("vertex"), "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows are deduplicated on id and text. Rows with a null id are otherwise retained.
    """
    duplicates = find_near_duplicate_groups(docs, similarity).filter(~col("kept"))
    retained_docs = docs.join(
        with_shuffle_hint(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"]).to(docs.schema)
