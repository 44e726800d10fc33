"""Streaming status with full outer join semantics: matched pairs plus unmatched readings.

Spark's stream-stream outer join withholds an unmatched reading until the watermark passes it, which never happens
while the other topic is idle. It also cannot spread a hot key across partitions, so this job manages its own state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.status import is_from_sensor, classify_state
from depotwatch.operators.pair_counts import unpaired_readings
from depotwatch.operators.pairing import on_own_side
from depotwatch.sinks.batch_log import BatchLog
from depotwatch.streaming.carry_over import Progress, Step, progress_after
from depotwatch.streaming.pairs import new_pairs, past_watermark, start_bulk_pairing
from depotwatch.streaming.run import Reader, StreamRun, run_recorded

_SCHEMA = (
    "warehouse_id STRING, temperature INT, temperature_time TIMESTAMP, humidity INT, humidity_time TIMESTAMP, "
    "state STRING"
)


def watch_outer_status(run: StreamRun) -> Reader:
    """Log matched pairs immediately, and unmatched readings once a match can no longer arrive.

    The returned reader also includes readings that are still waiting for a match.
    """
    name = "outer_status"
    rules = run.rules
    schema = StructType.fromDDL(_SCHEMA)
    log = BatchLog(run.spark, run.path(name), schema)

    def write_batch(batch_df: DataFrame, step: Step) -> None:
        candidates = batch_df.unionByName(step.carried()).filter(
            ~past_watermark(step.after, rules, tolerances=1)
        )
        expired = _find_unpaired_since(candidates, step.before, rules).filter(
            ~past_watermark(step.after, rules, tolerances=-1)
        )
        pairs = new_pairs(batch_df, step).withColumn("state", classify_state(rules))
        log.write(pairs.unionByName(expired, allowMissingColumns=True), step.batch_id)

    def read_output() -> DataFrame:
        last_batch_id = state_table.last_load
        pending = _find_unpaired_since(
            state_table.stored(last_batch_id),
            progress_after(state_table, last_batch_id),
            rules,
        )
        return (
            log.read()
            .filter(F.col("batch_id") <= last_batch_id)
            .drop("batch_id")
            .unionByName(pending.select(*schema.names))
        )

    state_table = start_bulk_pairing(run, name, write_batch)
    return read_output


def _find_unpaired_since(
    readings: DataFrame, progress: Progress, rules: Rules
) -> DataFrame:
    """Return the unmatched readings that were still eligible for a match as of ``progress``."""
    unmatched = unpaired_readings(
        readings.filter(past_watermark(progress, rules, tolerances=-2)), rules
    )
    state = F.when(is_from_sensor(rules.temperature), "no_humidity").otherwise(
        "no_temperature"
    )
    return on_own_side(
        unmatched.filter(past_watermark(progress, rules, tolerances=-1)), rules
    ).withColumn("state", state)


def outer_status_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report pairs and unmatched readings, so that a warehouse with one inactive sensor stays visible."""
    return run_recorded(watch_outer_status, spark, data_dir, out_dir, rules)
