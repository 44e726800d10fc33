"""Date-partitioned Parquet sink. Refuses to write to a directory that contains unmanaged data."""

from datetime import date

from pyspark.sql import DataFrame

from depotwatch.files import claim_output_directory
from depotwatch.operators.skew import rebalance_for_write


def replace_days(
    df: DataFrame, path: str, partition_col: str = "event_date"
) -> DataFrame:
    """Overwrite only the date partitions present in ``df`` and return the full table."""
    return _write(df, path, partition_col, "dynamic")


def overwrite_table(
    df: DataFrame, path: str, partition_col: str = "event_date"
) -> DataFrame:
    """Overwrite the entire table and return it."""
    return _write(df, path, partition_col, "static")


def replace_day(
    df: DataFrame, path: str, day: date, partition_col: str = "event_date"
) -> DataFrame:
    """Overwrite the partition for ``day``, even if ``df`` has no rows for it, and return the full table."""
    claim_output_directory(df.sparkSession, path)
    day_df = df.filter(df[partition_col] == day).drop(partition_col)
    day_df.hint("rebalance").write.mode("overwrite").parquet(
        f"{path}/{partition_col}={day.isoformat()}"
    )
    return _read(df, path)


def _write(
    df: DataFrame, path: str, partition_col: str, overwrite_mode: str
) -> DataFrame:
    claim_output_directory(df.sparkSession, path)
    writer = rebalance_for_write(df, partition_col).write.partitionBy(partition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )
    return _read(df, path)


def _read(reference_df: DataFrame, path: str) -> DataFrame:
    return (
        reference_df.sparkSession.read.schema(reference_df.schema)
        .parquet(path)
        .select(*reference_df.columns)
    )
