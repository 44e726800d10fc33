"""As-of joins that look up the version of a setting in effect at each row's event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.functions.clock import MINUTE, bucket
from depotwatch.operators.skew import find_skewed_keys, salt_join_inputs, max_group_rows
from depotwatch.operators.timeline import Timeline, last_known

_MAX_VERSIONS_COMPARED = 64


def as_of_join(df: DataFrame, versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join each row to the version of its key that was valid at its ``event_time``.

    Each version applies from ``valid_from`` to ``valid_until``, the start of the next one, if any. Pass ``versions``
    materialized so Spark can broadcast it if it is small. Skewed keys are salted in case it is not. Keys with
    few versions use a range join; other keys are merged in time order.
    """
    has_many_versions = find_skewed_keys(
        versions, keys, min(_MAX_VERSIONS_COMPARED, max_group_rows(df))
    )
    if has_many_versions is None:
        return _as_of_range_join(df, versions, keys)
    range_joined = _as_of_range_join(
        df.filter(~has_many_versions), versions.filter(~has_many_versions), keys
    )
    return range_joined.unionByName(
        _as_of_merge_join(
            df.filter(has_many_versions), versions.filter(has_many_versions), keys
        )
    )


def _as_of_range_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    df, versions, salt_cols = salt_join_inputs(df, versions, find_skewed_keys(df, keys))
    key_aliases = {key: f"_version_{key}" for key in (*keys, *salt_cols)}
    event_time = F.col("event_time")
    valid_until = F.col("valid_until")
    join_condition = (event_time >= F.col("valid_from")) & (
        valid_until.isNull() | (event_time < valid_until)
    )
    for key, version_key in key_aliases.items():
        join_condition &= F.col(key) == F.col(version_key)
    return df.join(
        versions.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values(), *salt_cols)


def _as_of_merge_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    join_keys = [*keys, "event_time"]
    version_starts = versions.select(
        *keys,
        F.col("valid_from").alias("event_time"),
        F.col("valid_from").alias("starts"),
    )
    timestamps = (
        df.select(*join_keys)
        .dropna()
        .unionByName(version_starts, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("starts").alias("starts"))
    )
    effective_versions = (
        Timeline(keys, "event_time", bucket("event_time", MINUTE))
        .scan(timestamps, started=last_known("starts"))
        .select(*join_keys, F.coalesce("starts", "started").alias("valid_from"))
    )
    df, effective_versions, salt_cols = salt_join_inputs(
        df,
        effective_versions.join(versions, [*keys, "valid_from"]),
        find_skewed_keys(df, join_keys),
    )
    return df.join(effective_versions, [*join_keys, *salt_cols], "left").drop(
        *salt_cols
    )
