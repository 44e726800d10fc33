"""Move expired readings from the history to an archive, except those held as evidence for stored goods."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotwatch import files
from depotwatch.functions.clock import utc_date
from depotwatch.operators.as_of import as_of_join
from depotwatch.operators.timeline import (
    Timeline,
    apply_per_series,
    following,
    sum_before,
)
from depotwatch.scratch import Scratch, fresh_path
from depotwatch.sinks.batch_log import BatchLog
from depotwatch.sinks.day_table import overwrite_table, replace_day, replace_days
from depotwatch.sources.tables import LOTS, READINGS

_PARTITION_COLUMN = "arrival_date"


def compute_hold_periods(lots: DataFrame) -> DataFrame:
    """Split each warehouse's timeline into periods with and without a damaged or still stored lot."""
    stored_until = F.col("stored_until")
    held_lots = lots.filter(
        stored_until.isNull()
        | ((F.col("damaged") == 1) & (F.col("stored_from") < stored_until))
    )
    boundaries = F.posexplode(F.array("stored_from", stored_until)).alias(
        "leaves", "valid_from"
    )

    def build_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        deltas = timeline.combine(
            df.withColumn("added", 1 - 2 * F.col("leaves")),
            F.sum("added").alias("added"),
        )
        running_counts = timeline.scan(deltas, lots=sum_before("added")).withColumn(
            "is_held", F.expr("lots + added > 0")
        )
        return timeline.scan(
            running_counts.filter("is_held != (lots > 0)"),
            valid_until=following("valid_from"),
        )

    lot_events = (
        held_lots.dropna(subset="stored_from")
        .select("warehouse_id", boundaries)
        .dropna()
    )
    return apply_per_series(
        lot_events, ["warehouse_id"], build_periods, time="valid_from"
    ).drop("lots", "added")


class TieredHistory:
    """Manage the ``history`` table, partitioned by arrival date, and the ``archive`` table under one directory.

    An expiry run first stages the retained rows of the affected partitions, then appends a batch to the archive, and
    only then overwrites those partitions. If it fails before the batch is committed, both tables are unchanged. If
    it fails later, the next run completes it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._schema = StructType.fromDDL(
            f"{READINGS.schema}, {_PARTITION_COLUMN} DATE"
        )
        self._history = f"{base_dir}/history"
        self._progress = f"{base_dir}/progress/retention"
        self._archive = BatchLog(spark, f"{base_dir}/archive", self._schema)

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the history table once. Raise ``FileExistsError`` if its directory is not owned by this job."""
        if files.exists(self._spark, f"{self._progress}/started"):
            return
        if files.exists(self._spark, self._history) and not files.exists(
            self._spark, self._progress
        ):
            raise FileExistsError(self._history)
        files.make_directory(
            self._spark, files.claim_output_directory(self._spark, self._progress)
        )
        overwrite_table(
            readings.withColumn(_PARTITION_COLUMN, utc_date("ingest_time")),
            self._history,
            _PARTITION_COLUMN,
        )
        files.write_text(self._spark, f"{self._progress}/started", "")

    def history(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._history)

    def archive(self) -> DataFrame:
        return (
            self._archive.read()
            .filter(F.col("batch_id") <= F.lit(self._archive.last_batch_id()))
            .drop("batch_id")
        )

    def expire(self, cutoff: datetime, lots: DataFrame) -> None:
        """Archive rows ingested before ``cutoff``, unless their event time is on hold per ``compute_hold_periods``."""
        last_batch_id = self._archive.last_batch_id()
        if last_batch_id is not None:
            self._finish(last_batch_id)
        batch_id = 0 if last_batch_id is None else last_batch_id + 1
        should_archive = F.col("goes")
        with Scratch(self._spark) as scratch:
            candidates = self.history().filter(
                F.col(_PARTITION_COLUMN) <= cutoff.astimezone(UTC).date()
            )
            flagged = as_of_join(
                candidates, scratch.save(compute_hold_periods(lots)), ["warehouse_id"]
            )
            is_expired = (F.col("ingest_time") < cutoff) & ~F.col("is_held").eqNullSafe(
                True
            )
            flagged = scratch.save(
                flagged.select(*self._schema.names, is_expired.alias("goes"))
            )
            if affected_dates := _collect_arrival_dates(flagged.filter(should_archive)):
                retained = flagged.filter(
                    ~should_archive & F.col(_PARTITION_COLUMN).isin(affected_dates)
                ).drop("goes")
                retained.write.mode("overwrite").parquet(f"{self._progress}/staying")
                self._archive.write(flagged.filter(should_archive), batch_id)
                self._finish(batch_id)

    def _finish(self, batch_id: int) -> None:
        """Delete an archived batch's rows from the history table. No-op if the batch is already marked finished."""
        marker_path = f"{self._progress}/finished-{batch_id}"
        if not files.exists(self._spark, marker_path):
            retained = self._spark.read.schema(self._schema).parquet(
                f"{self._progress}/staying"
            )
            replace_days(retained, self._history, _PARTITION_COLUMN)
            for day in _collect_arrival_dates(
                self._archive.read().filter(F.col("batch_id") == batch_id)
            ) - _collect_arrival_dates(retained):
                replace_day(retained.limit(0), self._history, day, _PARTITION_COLUMN)
            files.write_text(self._spark, marker_path, "")


def _collect_arrival_dates(df: DataFrame) -> set:
    return {day for (day,) in df.select(_PARTITION_COLUMN).distinct().collect()}


def history_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2025, 2, 17, tzinfo=UTC),
) -> DataFrame:
    """Archive readings ingested before ``cutoff``, unless they are on hold for a damaged or still stored lot.

    Returns the union of both tables, with each row's ``tier``: recent, held or archived.
    """
    tables = TieredHistory(spark, out_dir or fresh_path(spark))
    tables.start_from(READINGS.read(spark, data_dir))
    tables.expire(cutoff, LOTS.read(spark, data_dir))
    retained = tables.history().withColumn(
        "tier", F.when(F.col("ingest_time") < cutoff, "held").otherwise("recent")
    )
    return retained.unionByName(
        tables.archive().withColumn("tier", F.lit("archived"))
    ).drop(_PARTITION_COLUMN)
