"""Source tables. Each is stored at ``<data_dir>/<name>.parquet`` as a single file or a directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch import files


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or a Parquet directory as new files arrive."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        directory, _, file_name = path.rpartition("/")
        path = directory + "/{" + re.sub(r"([\\*?\[\]{},])", r"\\\1", file_name) + "}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema)

    def version(self, spark: SparkSession, data_dir: str) -> int:
        """Return a hash of the table's file metadata for change detection. Files are listed but not opened."""
        files_df = spark.read.format("binaryFile").load(self.path(data_dir))
        return (
            files_df.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
            or 0
        )


READINGS = Table(
    "sensor_readings",
    "reading_id BIGINT, warehouse_id STRING, metric STRING, reading INT, event_time TIMESTAMP, ingest_time TIMESTAMP",
)
WAREHOUSES = Table(
    "warehouses", "warehouse_id STRING, site_id STRING, region_name STRING"
)
LIMIT_CHANGES = Table(
    "limit_changes",
    "change_id BIGINT, warehouse_id STRING, metric STRING, max_allowed INT, valid_from TIMESTAMP, entered_at TIMESTAMP",
)
LOTS = Table(
    "stored_lots",
    "lot_id BIGINT, warehouse_id STRING, goods_type STRING, stored_from TIMESTAMP, stored_until TIMESTAMP, damaged INT",
)
