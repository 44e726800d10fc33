"""Streaming sink that writes one Parquet directory per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from depotwatch import files

_PREFIX = "batch_id="


class BatchLog:
    """Idempotent micro-batch log. A retried batch overwrites its own partition, so no row is logged twice."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = files.claim_output_directory(spark, path)
        self._schema = schema
        files.make_directory(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return it, read back from storage."""
        df.select(*self._schema.names).write.mode("overwrite").parquet(
            self._folder(batch_id)
        )
        return self._spark.read.schema(self._schema).parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        schema = StructType([*self._schema, StructField("batch_id", LongType())])
        return self._spark.read.schema(schema).parquet(self._path)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the most recently written row for each key in a log of updates."""
        value_cols = [name for name in self._schema.names if name not in keys]
        latest_df = (
            self.read()
            .groupBy(*keys)
            .agg(*(F.max_by(name, "batch_id").alias(name) for name in value_cols))
        )
        return latest_df.select(*self._schema.names)

    def last_batch_id(self) -> int | None:
        """Return the ID of the latest fully written batch, or ``None`` if there is none."""
        batch_dirs = [
            name
            for name in files.list_directory(self._spark, self._path)
            if name.startswith(_PREFIX)
        ]
        batch_ids = sorted(
            (int(name.removeprefix(_PREFIX)) for name in batch_dirs), reverse=True
        )
        return next(
            (
                batch_id
                for batch_id in batch_ids
                if files.is_write_complete(self._spark, self._folder(batch_id))
            ),
            None,
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/{_PREFIX}{batch_id}"
