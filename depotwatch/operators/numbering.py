"""Global sorting and row numbering without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.operators.skew import choose_partition_count
from depotwatch.scratch import checkpoint_rows, materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def sort_with_tiebreaker(
    stored_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort with a tiebreaker so that rows with equal keys, which a plain sort keeps in one partition, can be split.

    Ties are broken by read position. ``stored_df`` must therefore come directly from files, which a retried task
    reads in the same order. The rows are counted so that no task receives more than it can sort in memory.
    """
    indexed_df = stored_df.withColumn("_place", F.monotonically_increasing_id())
    sort_keys = [*order_by, "_place"]
    num_partitions = choose_partition_count(stored_df, stored_df.count())
    sorted_df = (
        indexed_df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        if num_partitions
        else indexed_df.orderBy(*sort_keys)
    )
    return sorted_df.drop("_place")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add a one-based row number as ``output_col``. The output partitions preserve the sort order.

    The sorted rows are checkpointed because a second sort would sample different partition bounds. Each
    partition's starting offset is then derived from the per-partition row counts.
    """
    sorted_df = sort_with_tiebreaker(materialize(df), order_by)
    indexed_df = checkpoint_rows(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_MASK),
            }
        )
    )
    row_counts = dict(indexed_df.groupBy("_part").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    offset_array = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")
    return indexed_df.select(
        (offset_array[F.col("_part")] + F.col("_row")).alias(output_col), *df.columns
    )
