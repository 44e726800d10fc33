"""Streaming alerts based on per-warehouse limits, which can change while the job runs."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.operators.own_limits import OwnLimits
from depotwatch.scratch import Scratch, cached
from depotwatch.sinks.batch_log import BatchLog
from depotwatch.sources.tables import LIMIT_CHANGES
from depotwatch.streaming.run import Reader, StreamRun, run_recorded

_SCHEMA = (
    "metric STRING, msg_partition BIGINT, msg_offset BIGINT, warehouse_id STRING, reading INT, event_time TIMESTAMP, "
    "change_id BIGINT, applied_limit INT"
)


def watch_own_limits(run: StreamRun, data_dir: str) -> Reader:
    """Log readings that exceed the warehouse limit in effect at their event time.

    Each micro-batch checks the ``limit_changes`` files in ``data_dir`` and reloads the limits if the files have
    changed, so new limits take effect without a restart.
    """
    name = "own_limit_alerts"
    log = BatchLog(run.spark, run.path(name), StructType.fromDDL(_SCHEMA))
    limits, loaded_version, exit_stack = None, None, ExitStack()

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal limits, loaded_version
        if (version := LIMIT_CHANGES.version(run.spark, data_dir)) != loaded_version:
            exit_stack.close()
            scratch = exit_stack.enter_context(Scratch(run.spark))
            limits, loaded_version = (
                OwnLimits(LIMIT_CHANGES.read(run.spark, data_dir), scratch, run.rules),
                version,
            )
        with cached(batch_df):
            log.write(limits.exceeded_by(batch_df), batch_id)

    run.each_batch(name, run.readings(), write_alerts)
    return lambda: log.read().drop("batch_id")


def custom_limit_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Raise streaming alerts using per-warehouse limits instead of the fleet-wide thresholds."""
    return run_recorded(
        partial(watch_own_limits, data_dir=data_dir), spark, data_dir, out_dir, rules
    )
