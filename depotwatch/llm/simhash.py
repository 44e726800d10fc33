"""Cluster near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. A grid join finds candidate pairs within range, which are then verified by Hamming distance.
"""

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.llm.batches import (
    WHITESPACE,
    tokenize_batch,
    build_translation_table,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from depotwatch.llm.columns import unique_column_name
from depotwatch.operators.components import connected_components
from depotwatch.operators.skew import max_group_rows
from depotwatch.scratch import Scratch

_LOWERCASE_TABLE = build_translation_table(WHITESPACE, lower=True)
_HASH_SEED = 42

# Segments are two bits wide. Wider segments yield too few distinct points to separate billions of fingerprints.
_NUM_DIMENSIONS = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
_COUNT_COLLISION_PROBABILITY = 3 / 8
_MAX_DISTANCE = 8
# Cells with more points than this are salted (the ``lane`` column); each salt bucket is joined to the whole cell.
_LANE_POINTS = 500


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with the text's 64-bit SimHash as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Words are split on
    ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words`` is treated as a single shingle, and a
    text with no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_texts(
        docs,
        text,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "fingerprint",
        "bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id`` (the smallest key in its connected component).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. The search is exact.
    Fingerprints are deduplicated first, so exact duplicates do not add to its cost.

    Texts are not truncated. Null and empty texts share fingerprint 0 and therefore form one group. Every input row,
    including duplicates, produces an output row. Null keys sort last, so ``component_id`` is null only if all keys in
    the group are null. Empty input gives empty output, and other columns are ignored.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, key, text
    )
    # Salt the join to spread exact duplicates. Replicate a representative only to the salts its fingerprint uses.
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = members.withColumn("lane", F.pmod(F.hash("identity"), F.lit(n_salts)))
    join_keys = ["fingerprint", "lane"]
    grouped = members.join(
        members.select(*join_keys).distinct().join(representatives, "fingerprint"),
        join_keys,
    )
    return grouped.select(
        F.col("identity.key").alias(key),
        "fingerprint",
        F.col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest key is kept. Ties are broken by text hash, then arbitrarily.
    """
    members, representatives = _cluster_documents(
        docs, shingle_words, max_distance, key, text
    )
    identity_col = unique_column_name(docs, "identity")
    keyed_docs = docs.withColumn(identity_col, _dedup_sort_key(key, text))
    if not members.groupBy("identity").count().filter(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([identity_col])
    # The representatives grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    ids_to_keep = (
        representatives.filter("leads")
        .select(F.col("leader").alias(identity_col))
        .hint("shuffle_hash")
    )
    return keyed_docs.join(ids_to_keep, identity_col, "left_semi").drop(identity_col)


def find_near_duplicate_pairs(
    points: DataFrame, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return all (``left``, ``right``) pairs of ``fingerprint`` values within Hamming distance ``max_distance``.

    ``points`` must contain distinct fingerprints. It is read several times, so it should be materialized.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {_MAX_DISTANCE}")
    left = F.col("left")
    right = F.col("right")
    n_salts = F.col("lanes")
    grids = F.lit(grid_masks(points.count(), max_distance)).cast("array<bigint>")
    point_cells = points.select(
        F.col("fingerprint").alias("left"), F.explode(grids).alias("grid")
    ).select(
        left,
        F.xxhash64("grid", _bit_counts(left).bitwiseAND(F.col("grid"))).alias("cell"),
    )
    # Most points are in single-point cells, so filter those out before the self-join.
    cells = point_cells.groupBy("cell").count().filter(F.col("count") > 1)
    salts = cells.select(
        "cell",
        F.ceil(F.col("count") / min(_LANE_POINTS, max_group_rows(points))).alias(
            "lanes"
        ),
    )
    candidates = scratch.save(point_cells.join(salts, "cell"))
    salted = candidates.select(
        "cell", left, F.pmod(F.xxhash64(left), n_salts).alias("lane")
    )
    replicated = candidates.select(
        "cell",
        left.alias("right"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"),
    )
    candidate_pairs = (
        salted.hint("merge").join(replicated, ["cell", "lane"]).filter(left < right)
    )
    in_range = candidate_pairs.filter(manhattan_distance(left, right) <= max_distance)
    return (
        in_range.filter(F.bit_count(left.bitwiseXOR(right)) <= max_distance)
        .select(left, right)
        .distinct()
    )


def manhattan_distance(left: Column, right: Column) -> Column:
    """Return the Manhattan distance between the segment popcounts of two fingerprints.

    Each popcount is encoded as two flags, ">= 1" and "== 2". The distance is the number of flags that differ.
    """

    def count_diffs(flag_fn) -> Column:
        flags = [flag_fn(bits, F.shiftrightunsigned(bits, 1)) for bits in (left, right)]
        return F.bit_count(flags[0].bitwiseXOR(flags[1]).bitwiseAND(_LOW_BITS_MASK))

    return count_diffs(lambda low, high: low.bitwiseOR(high)) + count_diffs(
        lambda low, high: low.bitwiseAND(high)
    )


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, selecting that grid's axes from the packed popcounts.

    Points within ``max_distance`` share a cell in at least one grid. A single grid over 32 axes would require probing
    thousands of neighbours per cell, but points in range differ on at most ``max_distance`` axes. The axes are
    therefore split into bands, and each grid ignores ``max_distance`` bands and matches exactly on the rest. More
    bands mean more grids with sparser cells. The band count minimizes the estimated cost and does not affect which
    pairs are found.
    """

    def estimate_cost(n_bands: int) -> float:
        expected_collisions = n_points * _COUNT_COLLISION_PROBABILITY ** (
            _NUM_DIMENSIONS * (1 - max_distance / n_bands)
        )
        return comb(n_bands, max_distance) * (1 + expected_collisions)

    n_bands = min(range(max_distance + 1, _NUM_DIMENSIONS + 1), key=estimate_cost)
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(_NUM_DIMENSIONS)
            if axis % n_bands not in ignored_bands
        )
        for ignored_bands in combinations(range(n_bands), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _bit_counts(bits: Column) -> Column:
    """Replace each two-bit segment of a fingerprint with its popcount."""
    high = F.shiftrightunsigned(bits, 1)
    carry = F.shiftleft(bits.bitwiseAND(high).bitwiseAND(_LOW_BITS_MASK), 1)
    return carry.bitwiseOR(bits.bitwiseXOR(high).bitwiseAND(_LOW_BITS_MASK))


def _dedup_sort_key(key: str, text: str) -> Column:
    """Build a struct that identifies rows and orders them by key (nulls last), then by text hash."""
    return F.struct(
        F.col(key).isNull().alias("keyless"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text_hash"),
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Cluster documents by fingerprint and return ``(members, representatives)``.

    ``members`` holds each row's ``identity`` and ``fingerprint``. ``representatives`` maps each fingerprint to the
    identity of its cluster's representative (``leader``) and flags the representative's own fingerprint (``leads``).
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(
        _dedup_sort_key(key, text).alias("identity"), F.col(text).alias("text")
    )
    members = scratch.save(with_fingerprints(texts, shingle_words).drop("text"))
    points = scratch.save(
        members.groupBy("fingerprint").agg(F.min("identity").alias("identity"))
    )
    # Identity is the first field of the node struct, so a component's minimum node is its representative.
    edges = find_near_duplicate_pairs(points, max_distance, scratch)
    for side in ("left", "right"):
        nodes = points.select(
            F.col("fingerprint").alias(side),
            F.struct("identity", "fingerprint").alias("node"),
        )
        edges = edges.join(nodes, side).drop(side).withColumnRenamed("node", side)
    components = connected_components(scratch.save(edges), scratch)
    assignments = components.select(
        "node.fingerprint", F.col("component.identity").alias("leader")
    )
    representatives = points.join(assignments, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("leader", "identity").alias("leader"),
        F.col("leader").isNull().alias("leads"),
    )
    return members, representatives


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = tokenize_batch(texts, _LOWERCASE_TABLE)
    n_words = np.diff(words.firsts)
    nonempty_rows = np.flatnonzero(n_words)
    widths = np.minimum(n_words[nonempty_rows], shingle_words)
    n_shingles = n_words[nonempty_rows] - widths + 1
    start_indices = concat_ranges(words.firsts[nonempty_rows], n_shingles)
    starts = words.bounds[start_indices]
    ends = words.bounds[start_indices + np.repeat(widths, n_shingles)] - 1
    shingles = map(words.spaced.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    ).view(np.int64)

    fingerprints = np.zeros(len(texts), np.int64)
    text_starts = lengths_to_offsets(n_shingles)[:-1]
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, text_starts)
        fingerprints[nonempty_rows] |= (2 * votes > n_shingles).astype(np.int64) << bit
    return pa.array(fingerprints)
