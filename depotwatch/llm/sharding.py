"""Deterministically shuffle rows into balanced shards using a Feistel permutation of their row numbers.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.operators.numbering import with_row_number

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` that any task can compute or invert without a lookup table."""

    size: int
    seed: int

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(
            row_numbers, lambda values: self._network(values, self._keys())
        )

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers, inverting ``position_of``."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _walk(
        self, values: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each value until it is back in range, since the network's domain can be up to four times ``size``."""
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in range({self.size})")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = step(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.size]
        return values.astype(np.int64)

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (_splitmix64_finalize(right + key) & mask)
        return right << half_bits | left


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, a contiguous zero-based index within that shard.

    Rows are numbered from 0 in ``key`` order. Row n maps to position p = ``FeistelPermutation(count,
    seed).position_of(n)``, which is slot ``p // shards`` of shard ``p % shards``. Shard sizes therefore differ by at most
    one row regardless of content, and the result depends on the keys and ``seed`` but not on input order or partitioning.

    Rows with null or duplicate keys are numbered last, by key and content hash, and each gets its own slot. Empty input
    yields empty output. Input columns pass through as is, except that output columns overwrite those with the same name.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keyed = df.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    key_counts = keyed.groupBy("key").agg(F.count("*").alias("copies"))
    is_unique = F.col("key").isNotNull() & (F.col("copies") == 1)
    n_rows, n_unique = key_counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)), F.count_if(is_unique)
    ).first()
    permutation = FeistelPermutation(n_rows, seed)

    # Only the keys are sorted and materialized. They grow with the table, so use a sort-merge join instead of a broadcast.
    row_numbers = with_row_number(
        key_counts.filter(is_unique).select("key"), ["key"], "number"
    ).hint("merge")
    positions = row_numbers.select("key", _position(permutation, F.col("number") - 1))
    shuffled = keyed.join(positions, "key").select("row", "position")
    if n_unique < n_rows:
        unmatched = with_row_number(
            keyed.join(row_numbers, "key", "left_anti"),
            ["key", F.xxhash64(F.to_json("row"))],
            "number",
        )
        shuffled = shuffled.unionByName(
            unmatched.select(
                "row", _position(permutation, F.col("number") + (n_unique - 1))
            )
        )
    shard = (F.col("position") % shards).cast("int")
    slot = F.expr(f"position div {shards:d}")
    return shuffled.select(
        F.col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write shuffled rows as Parquet to a new directory, with one ``shard=N`` partition per shard.

    A shard may be written by multiple tasks. Reading its files in filename order yields its rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _position(permutation: FeistelPermutation, row_number: Column) -> Column:
    @F.arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    return permute(row_number).alias("position")


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
