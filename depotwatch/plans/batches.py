"""Reconstruct the streaming report's micro-batches from arrival times, including dropped readings and emitted pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import (
    SECOND,
    bucket_start,
    elapsed_micros,
    to_micros,
    shift,
)
from depotwatch.functions.messages import batch_banner, no_data_notice
from depotwatch.functions.status import is_from_sensor, is_high
from depotwatch.operators.lateness import (
    arrival_slot,
    compute_slot_frontiers,
    slot_timeline,
)
from depotwatch.operators.pair_counts import pairs_per_slot
from depotwatch.operators.pairing import STATUS_COLUMNS, pair_table, with_status
from depotwatch.operators.readings import SERIES_KEYS, filter_keyed_readings
from depotwatch.operators.timeline import sum_before
from depotwatch.scratch import materialize
from depotwatch.sources.topics import read_recorded_readings


def _with_batch_frontier(readings: DataFrame, rules: Rules, *columns: str) -> DataFrame:
    """Return the readings eligible for pairing, with ``is_high`` and the ``frontier`` of their arrival batch."""
    high_flag = F.coalesce(is_high(rules), F.lit(False)).alias("is_high")
    # Materialize because this is read twice, and decoding costs far more than scanning these few columns.
    arrivals = materialize(
        filter_keyed_readings(readings).select(
            "metric", *columns, "event_time", high_flag, arrival_slot(rules)
        )
    )
    # Materialize so Spark knows the size and can broadcast, avoiding a shuffle unless the readings span many weeks.
    return arrivals.join(materialize(compute_slot_frontiers(arrivals, rules)), "slot")


def find_late_readings(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the readings at or before the watermark that the streaming report would have had when they arrived."""
    columns = "msg_partition", "msg_offset", "warehouse_id"
    return (
        _with_batch_frontier(readings, rules, *columns)
        .withColumn("watermark", shift("frontier", -to_micros(rules.lateness)))
        .filter(F.col("event_time") <= F.col("watermark"))
        .select("metric", *columns, "event_time", "watermark", "is_high")
    )


def late_reading_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the readings that the streaming status report drops as late, flagging those that were alerts."""
    return find_late_readings(read_recorded_readings(spark, data_dir, rules), rules)


def find_missed_pairs(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the pairs missing from the streaming report, with their status and a late flag for each reading."""
    is_late = F.coalesce(
        elapsed_micros("event_time", "frontier") >= to_micros(rules.lateness),
        F.lit(False),
    )
    flagged = _with_batch_frontier(readings, rules, "warehouse_id", "reading")
    flagged = materialize(
        flagged.select(*SERIES_KEYS, "reading", "event_time", is_late.alias("late"))
    )
    late_flag_cols = "temperature_late", "humidity_late"
    missed_pairs = pair_table(flagged, rules, carry={"late": "late"}).filter(
        F.greatest(*late_flag_cols)
    )
    return with_status(missed_pairs, rules).select(*STATUS_COLUMNS, *late_flag_cols)


def late_pair_backfill(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return backfill rows for the pairs that the streaming status report missed because of late readings."""
    return find_missed_pairs(read_recorded_readings(spark, data_dir, rules), rules)


def compare_watermark_delays(
    readings: DataFrame, delays_seconds: Sequence[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the readings and high readings that would be dropped, per metric and candidate watermark delay."""
    lateness_micros = elapsed_micros("event_time", "frontier")
    scenarios = []
    for sensor in rules.sensors:
        for delay in delays_seconds:
            is_dropped = is_from_sensor(sensor) & (lateness_micros >= delay * SECOND)
            scenarios.append(
                F.struct(
                    F.lit(sensor.metric).alias("metric"),
                    F.lit(delay).alias("allowance_seconds"),
                    F.count_if(is_from_sensor(sensor)).alias("readings"),
                    F.count_if(is_dropped).alias("dropped"),
                    F.count_if(is_dropped & F.col("is_high")).alias("dropped_high"),
                )
            )
    return (
        _with_batch_frontier(readings, rules)
        .agg(F.array(*scenarios).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def lateness_what_if(
    spark: SparkSession,
    data_dir: str,
    delays_seconds: Sequence[int] = (0, 5, 20, 60, 300, 3600),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report how many readings each candidate delay would drop, for tuning the watermark."""
    return compare_watermark_delays(
        read_recorded_readings(spark, data_dir, rules), delays_seconds, rules
    )


def rebuild_batch_log(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the batch ID, new pair count, banner and notice for each report interval that received messages."""
    arrivals = materialize(
        readings.select("warehouse_id", "metric", "event_time", arrival_slot(rules))
    )
    pair_counts = arrivals.select("slot", F.lit(0).alias("pairs")).unionByName(
        pairs_per_slot(arrivals, rules)
    )
    slot_totals = materialize(
        pair_counts.groupBy("slot").agg(F.sum("pairs").alias("pairs"))
    )
    processed_at = bucket_start(F.col("slot") + 1, to_micros(rules.report_interval))
    batches = slot_timeline().scan(slot_totals, batch_id=sum_before(F.lit(1)))
    return batches.select(
        "batch_id",
        "pairs",
        batch_banner(F.col("batch_id"), processed_at, rules.wording).alias("banner"),
        no_data_notice(F.col("pairs") == 0, rules.wording).alias("notice"),
    )


def report_batch_banners(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the status report's batch log from the arrival times of the recorded messages."""
    return rebuild_batch_log(read_recorded_readings(spark, data_dir, rules), rules)
