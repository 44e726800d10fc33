import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from depotwatch.llm.queries import feistel_sharding
from depotwatch.llm.sharding import (
    FeistelPermutation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    write_corpus,
)


@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = FeistelPermutation(size, seed)
    indices = np.arange(size)
    positions = permutation.position_of(indices)
    assert np.array_equal(np.sort(positions), indices)
    assert np.array_equal(permutation.number_at(positions), indices)


def test_permutation_is_uncorrelated_and_supports_large_ranges():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).position_of(indices) for seed in (0, 1)
    )
    for left, right in ((indices, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03
    large_permutation = FeistelPermutation(10**15 + 1, 0)
    assert np.array_equal(
        large_permutation.number_at(large_permutation.position_of(indices)), indices
    )
    with pytest.raises(ValueError, match="range"):
        FeistelPermutation(3, 0).position_of(np.array([3]))


def test_shard_and_slot_are_derived_from_doc_id_rank(spark, tmp_path):
    rows = [
        (
            rank**3 - 500,
            EDGE_CASE_TEXTS[rank] if rank < len(EDGE_CASE_TEXTS) else "same",
        )
        for rank in range(43)
    ]
    positions = FeistelPermutation(43, 0).position_of(np.arange(43)).tolist()
    expected = [
        (
            doc_id,
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "rows",
            position % 8,
            position // 8,
            None,
        )
        for (doc_id, text), position in zip(rows, positions, strict=True)
        for text_bytes in [(text or "").encode()]
    ]
    result = collect_sorted(feistel_sharding(spark, write_corpus(tmp_path, rows[::-1])))
    assert [tuple(row.values()) for row in result] == expected


def test_null_and_duplicate_keys_get_unique_slots_regardless_of_order_and_partitioning(
    spark,
):
    rows = [(7, "copy")] * 20 + [
        (None, "no id"),
        (None, None),
        (3, "a"),
        (3, "b"),
        (1, "c"),
        (2, "d"),
    ]

    def collect_assignments(docs_df):
        return sorted(
            shuffle_into_shards(docs_df, 4, seed=5)
            .select("slot", "shard", "doc_id", "text")
            .collect()
        )

    assignments = collect_assignments(make_docs_df(spark, rows))
    assert [row.slot * 4 + row.shard for row in assignments] == list(range(len(rows)))
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert (
        collect_assignments(make_docs_df(spark, rows[::-1]).repartition(5))
        == assignments
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        shuffle_into_shards(make_docs_df(spark, ["text"] * 50), 3), f"{tmp_path}/shards"
    )
    for shard, size in enumerate((17, 17, 16)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
