"""Detect groups that are too large for one task, so that skewed and non-skewed keys each get a suitable plan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_ROWS_SETTING = "spark.depotwatch.maxGroupRows"
TASK_ROWS_SETTING = "spark.depotwatch.taskRows"
_DEFAULT_GROUP_ROWS = 100_000
_DEFAULT_TASK_ROWS = 500_000
_MAX_LISTED_KEYS = 1_000
_MIN_WRITE_PARTITIONS = 512
_LANE, _MAX_LANES = "_lane", 1_024


@dataclass(frozen=True)
class GroupSizes:
    """A table's total row count, and the row count of the skewed groups matched by the ``is_crowded`` predicate."""

    rows: int
    crowded_rows: int = 0
    is_crowded: Column | None = None


def max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows a group may have before operators split it across tasks."""
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def choose_partition_count(df: DataFrame, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if Spark's default is sufficient.

    Spark starts from a fixed number of partitions and coalesces them by compressed size, down to one per core. Readings
    take many times that size in a sort or a hash table, so task memory would otherwise grow with the table.
    """
    parallelism = min(
        _shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    num_waves = ceil(row_count / (parallelism * _task_rows(df)))
    return num_waves * parallelism if num_waves > 1 else None


def repartition_for_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` for a window or join if about ``row_count`` rows need more tasks than Spark would use."""
    num_partitions = choose_partition_count(df, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], row_count: int
) -> DataFrame:
    """Aggregate by high-cardinality ``keys``, with enough partitions for about ``row_count`` rows.

    An explicit repartition has no map-side combine. To keep a hot key from overloading one task, rows are first
    aggregated per input partition. ``agg_exprs`` are therefore applied twice: each must be a sum, min or max
    aliased to its input column name.
    """
    if choose_partition_count(df, row_count):
        salted_df = repartition_for_size(
            df.withColumn(_LANE, F.spark_partition_id()), [*keys, _LANE], row_count
        )
        df = repartition_for_size(
            salted_df.groupBy(*keys, _LANE).agg(*agg_exprs), keys, row_count
        )
    return df.groupBy(*keys).agg(*agg_exprs)


def repartition_and_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``left_df`` to ``right_df``, which is unique on ``keys``, with enough partitions for about ``row_count`` rows.

    Only the evenly distributed right side is then held in memory, regardless of skew on the left.
    """
    if choose_partition_count(left_df, row_count):
        left_df = repartition_for_size(left_df, keys, row_count)
        right_df = repartition_for_size(right_df, keys, row_count).hint("shuffle_hash")
    return left_df.join(right_df, list(keys), how)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> Column | None:
    """Return a predicate matching every group with more than ``limit`` rows, or None if there is no such group."""
    return count_groups(df, keys, limit).is_crowded


def count_groups(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> GroupSizes:
    """Count the rows and identify the skewed groups, those with more than ``limit`` rows.

    Unless set by the caller or the session, the limit scales with the table up to half the average rows per task.
    Smaller groups cause no stragglers, so splitting them would only add shuffles.

    Groups are counted eagerly, from the key columns alone. Callers use the predicate to choose between two exact
    methods, so it may safely match small groups too. It matches all groups when there are too many skewed keys to list.
    """
    key_hash = F.xxhash64(*keys)
    sizes_df = (
        df.groupBy(key_hash.alias("group"))
        .count()
        .rollup("group")
        .agg(F.sum("count").alias("size"))
    )
    # The grand total comes first, followed by the groups in descending order of size.
    largest_groups = sizes_df.orderBy(F.desc("size"), "group").take(
        1 + _MAX_LISTED_KEYS + 1
    )
    row_count = largest_groups[0].size if largest_groups else 0
    if limit is None:
        limit = max_group_rows(df)
        if df.sparkSession.conf.get(GROUP_ROWS_SETTING, None) is None:
            limit = max(
                limit, min(row_count // _shuffle_partitions(df), _task_rows(df)) // 2
            )
    skewed_sizes = {
        row.group: row.size for row in largest_groups[1:] if row.size > limit
    }
    if len(skewed_sizes) > _MAX_LISTED_KEYS:
        return GroupSizes(row_count, row_count, F.lit(True))
    return (
        GroupSizes(
            row_count, sum(skewed_sizes.values()), key_hash.isin(list(skewed_sizes))
        )
        if skewed_sizes
        else GroupSizes(row_count)
    )


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    crowded: Callable[[DataFrame, int], DataFrame],
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``crowded`` to skewed groups, then union the results.

    ``ordinary`` receives its rows repartitioned by ``keys`` into enough partitions, so grouping and sorting within a
    group need no further shuffle. ``crowded`` receives its rows unshuffled, along with their count. Rows with a
    null key are dropped. The groups are counted unless ``group_sizes`` is given.
    """
    df = df.dropna(subset=list(keys))
    group_sizes = group_sizes or count_groups(df, keys)
    num_partitions = choose_partition_count(
        df, group_sizes.rows - group_sizes.crowded_rows
    )

    def process_unskewed(unskewed_df: DataFrame) -> DataFrame:
        return ordinary(
            unskewed_df.repartition(num_partitions, *keys)
            if num_partitions
            else unskewed_df.repartition(*keys)
        )

    if group_sizes.is_crowded is None:
        return process_unskewed(df)
    return process_unskewed(df.filter(~group_sizes.is_crowded)).unionByName(
        crowded(df.filter(group_sizes.is_crowded), group_sizes.crowded_rows)
    )


def salt_join_inputs(
    left_df: DataFrame, right_df: DataFrame, is_skewed: Column | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the skewed keys in ``left_df`` and replicate their rows in ``right_df`` for every salt value.

    Returns both sides and the additional join keys, which are empty if no key is skewed. Duplicate rows can get
    different salts if they come from different partitions.
    """
    if is_skewed is None:
        return left_df, right_df, []
    num_salts = F.when(
        is_skewed, min(_shuffle_partitions(left_df), _MAX_LANES)
    ).otherwise(1)
    salted_df = left_df.withColumn(
        _LANE, F.pmod(F.hash(F.spark_partition_id(), *left_df.columns), num_salts)
    )
    return (
        salted_df,
        right_df.withColumn(_LANE, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [_LANE],
    )


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance for a write partitioned by ``partition_col``: small partitions get one file, large ones many tasks.

    A high initial shuffle partition count keeps large table partitions from colliding. Spark coalesces the small ones.
    """
    return df.hint(
        "rebalance", max(_shuffle_partitions(df), _MIN_WRITE_PARTITIONS), partition_col
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _task_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
