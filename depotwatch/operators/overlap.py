"""Cluster sets by Jaccard similarity without materializing a row per candidate pair or edge.

Sets drawn from a few hundred items almost all overlap, so a join on items would prune very little, and the edge count
itself is quadratic when many sets are similar. Instead, each scope's sets are split into tiles of bounded size. One
matrix product gives all intersection sizes between two tiles, and the task emits only one row per set. Sets are tiled
by size and minimum item, and tile pairs whose set sizes or items rule out any match are pruned.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.functions.integers import bit_length, floor_div
from depotwatch.operators.components import connected_components
from depotwatch.operators.numbering import with_row_number
from depotwatch.operators.skew import find_skewed_keys, max_group_rows
from depotwatch.scratch import Scratch

# Together these limit a task's matrices to about 100 MB.
_MAX_TILE_SETS = 1_000
_ITEM_BATCH_SIZE = 4_096


def group_similar_sets(
    sets_df: DataFrame, min_overlap: int, min_jaccard: Fraction, scratch: Scratch
) -> DataFrame:
    """Add ``component``, the lowest id in each set's connected component, and ``links``, its neighbours' total weight.

    Two sets in the same ``scope`` are neighbours if they share at least ``min_overlap`` items and have a Jaccard
    similarity of at least ``min_jaccard``. ``sets_df`` is read more than once. It must have a unique ``id``, a
    ``weight`` and an array of distinct ``items``.
    """
    tile, other_tile = F.col("tile"), F.col("other")
    schema = sets_df.select(
        "id", F.col("id").alias("reaches"), F.col("weight").cast("long").alias("links")
    ).schema
    matches_df = scratch.save(
        explode_tile_pairs(sets_df, min_overlap, min_jaccard)
        .groupBy(
            "scope",
            F.least(tile, other_tile).alias("low"),
            F.greatest(tile, other_tile).alias("high"),
        )
        .applyInArrow(_make_tile_comparator(min_overlap, min_jaccard), schema)
    )
    components_df = connected_components(
        matches_df.select("id", "reaches").toDF("left", "right"), scratch
    )
    return (
        sets_df.join(matches_df.groupBy("id").agg(F.sum("links").alias("links")), "id")
        .join(components_df.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )


def explode_tile_pairs(
    sets_df: DataFrame, min_overlap: int, min_jaccard: Fraction
) -> DataFrame:
    """Assign each set a ``tile`` and emit one row per candidate tile (``other``) in the same scope."""
    sets_per_tile = min(_MAX_TILE_SETS, max_group_rows(sets_df))
    single_tile_cols = {"tile": F.lit(0).cast("long"), "other": F.lit(0).cast("long")}
    is_skewed = find_skewed_keys(sets_df, ["scope"], sets_per_tile)
    if is_skewed is None:
        return sets_df.withColumns(single_tile_cols)

    set_size = F.size("items")
    numbered_df = with_row_number(
        sets_df.filter(is_skewed),
        ["scope", bit_length(set_size), F.array_min("items"), "id"],
        "tile",
    )
    tiled_df = numbered_df.withColumn(
        "tile", floor_div(F.col("tile") - 1, sets_per_tile)
    )
    tile_stats_df = (
        tiled_df.select(
            "scope",
            "tile",
            set_size.alias("size"),
            F.explode_outer("items").alias("item"),
        )
        .groupBy("scope", "tile")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.collect_set("item").alias("all_items"),
        )
    )
    other_stats_df = tile_stats_df.toDF(
        "scope", "other", "other_least", "other_most", "other_items"
    )
    max_overlap = F.least(
        F.size(F.array_intersect("all_items", "other_items")), "most", "other_most"
    )
    min_union = F.greatest("least", "other_least")
    is_candidate = (max_overlap >= min_overlap) & (
        max_overlap * min_jaccard.denominator >= min_union * min_jaccard.numerator
    )
    tile_pairs_df = tile_stats_df.join(other_stats_df, "scope").filter(
        is_candidate | (F.col("tile") == F.col("other"))
    )
    skewed_df = tiled_df.join(
        tile_pairs_df.select("scope", "tile", "other"), ["scope", "tile"]
    )
    return (
        sets_df.filter(~is_skewed).withColumns(single_tile_cols).unionByName(skewed_df)
    )


def _make_tile_comparator(
    min_overlap: int, min_jaccard: Fraction
) -> Callable[[pa.Table], pa.Table]:
    """Build the Arrow UDF that compares one or two tiles. Helpers are nested so executors don't need this package."""

    def compute_intersection_sizes(items: pa.ListArray) -> np.ndarray:
        row_indices = items.value_parent_indices().to_numpy()
        distinct_items, col_indices = np.unique(
            items.flatten().to_numpy(), return_inverse=True
        )
        intersection_sizes = np.zeros((len(items), len(items)), np.int64)
        for start in range(0, len(distinct_items), _ITEM_BATCH_SIZE):
            incidence = np.zeros(
                (len(items), min(_ITEM_BATCH_SIZE, len(distinct_items) - start)),
                np.float32,
            )
            in_batch = (col_indices >= start) & (col_indices < start + _ITEM_BATCH_SIZE)
            incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return intersection_sizes

    def label_components(adjacency: np.ndarray) -> np.ndarray:
        labels = np.full(len(adjacency), -1)
        for start in range(len(adjacency)):
            frontier = [start] if labels[start] < 0 else []
            while len(frontier):
                labels[frontier] = start
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (labels < 0)
                )
        return labels

    def compare_tiles(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        intersection_sizes = compute_intersection_sizes(block["items"].combine_chunks())
        union_sizes = (
            intersection_sizes.diagonal()[:, None]
            + intersection_sizes.diagonal()
            - intersection_sizes
        )
        adjacency = (intersection_sizes >= min_overlap) & (
            intersection_sizes * min_jaccard.denominator
            >= union_sizes * min_jaccard.numerator
        )
        # Avoid double counting: keep an edge only in the block that pairs the set with its neighbour's tile.
        adjacency &= block["other"].to_numpy()[:, None] == block["tile"].to_numpy()
        np.fill_diagonal(adjacency, False)
        neighbour_weights = adjacency @ block["weight"].to_numpy().astype(np.int64)
        return pa.table(
            {
                "id": block["id"],
                "reaches": block["id"].take(label_components(adjacency)),
                "links": neighbour_weights,
            }
        )

    return compare_tiles
