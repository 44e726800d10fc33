"""Joins with the warehouse registry. It grows with the fleet, so Spark decides by its size whether to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_location(df: DataFrame, warehouses_df: DataFrame) -> DataFrame:
    """Add ``region_name`` and ``site_id`` from the registry, filling missing values with ``unknown``."""
    location_cols = ["region_name", "site_id"]
    return df.join(
        warehouses_df.select("warehouse_id", *location_cols), "warehouse_id", "left"
    ).fillna("unknown", location_cols)


def join_known_sites(df: DataFrame, warehouses_df: DataFrame) -> DataFrame:
    """Add ``site_id``, dropping rows whose warehouse has no registered site."""
    return df.join(
        warehouses_df.filter(F.col("site_id").isNotNull()).select(
            "warehouse_id", "site_id"
        ),
        "warehouse_id",
    )
