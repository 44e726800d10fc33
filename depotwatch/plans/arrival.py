"""Message arrival metrics: topic load, topic stalls, ingestion latency and high-volume senders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import MINUTE, bucket, elapsed_micros, utc_date
from depotwatch.operators.lateness import arrival_slot
from depotwatch.sources.tables import READINGS
from depotwatch.sources.topics import (
    read_recorded_messages,
    read_recorded_readings,
    union_with_metric,
)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def find_stalls(
    messages: DataFrame, min_minutes: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps in one topic during which the other received messages in at least ``min_minutes`` whole minutes.

    A stalled topic holds back the watermark, so the other topic's messages accumulate in the pairing state.
    ``resumed_at`` is null for an ongoing stall. Payloads are not read, and the window runs over one row per minute.
    """
    arrival_time = F.col("msg_timestamp")
    is_same_topic = F.col("sender") == F.col("metric")
    minute_stats = (
        messages.groupBy(
            F.col("metric").alias("sender"),
            bucket(arrival_time, MINUTE).alias("minute"),
        )
        .agg(
            F.min(arrival_time).alias("first"),
            F.max(arrival_time).alias("last"),
            F.count("*").alias("messages"),
        )
        .withColumn("metric", F.explode(F.lit(rules.metrics)))
        .groupBy("metric", "minute")
        .agg(
            F.min(F.when(is_same_topic, F.col("first"))).alias("first"),
            F.max(F.when(is_same_topic, F.col("last"))).alias("last"),
            F.sum("messages").alias("messages"),
        )
    )
    preceding_window = (
        Window.partitionBy("metric")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    messages_during_gap = F.when(F.col("first").isNull(), F.col("messages"))
    return (
        minute_stats.withColumn("last_message_at", F.max("last").over(preceding_window))
        .filter(F.col("last_message_at").isNotNull())
        .groupBy("metric", "last_message_at")
        .agg(
            F.min("first").alias("resumed_at"),
            F.count(messages_during_gap).alias("missed_minutes"),
            F.sum(messages_during_gap).alias("other_messages"),
        )
        .filter(F.col("missed_minutes") >= min_minutes)
    )


def feed_stalls(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find periods when only one topic stalled, which leaves the status report without data for the whole fleet."""
    return find_stalls(
        union_with_metric(read_recorded_messages(spark, data_dir, rules)), rules=rules
    )


def measure_load(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute message and byte totals, their peaks per report interval, and partition skew for each topic and day."""
    group_keys = ["metric", "arrival_date"]
    message_count = F.col("messages")
    byte_count = F.col("bytes")
    totals = F.sum(message_count).alias("messages"), F.sum(byte_count).alias("bytes")
    is_batch = F.col("slot").isNotNull()
    return (
        messages.withColumns(
            {
                "ingest_time": F.col("msg_timestamp"),
                "arrival_date": utc_date("msg_timestamp"),
            }
        )
        .groupBy(*group_keys, arrival_slot(rules), "msg_partition")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("bytes"),
        )
        .groupingSets(
            [[*group_keys, "slot"], [*group_keys, "msg_partition"]],
            *group_keys,
            "slot",
            "msg_partition",
        )
        .agg(*totals)
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(is_batch, message_count)).alias("messages"),
            F.sum(F.when(is_batch, byte_count)).alias("bytes"),
            F.max(F.when(is_batch, message_count)).alias("peak_batch_messages"),
            F.max(F.when(is_batch, byte_count)).alias("peak_batch_bytes"),
            F.count_if(~is_batch).alias("partitions"),
            (
                F.max(F.when(~is_batch, message_count))
                / F.sum(F.when(is_batch, message_count))
            ).alias("fullest_partition_share"),
        )
    )


def topic_load_profile(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each topic's daily volume, peak load and skew, for sizing its partitions and the monitor's batches."""
    return measure_load(
        union_with_metric(read_recorded_messages(spark, data_dir, rules)), rules
    )


def estimate_delays(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate ingestion delay percentiles in microseconds per metric, daily and overall (null ``arrival_date``)."""
    delays = readings.filter(F.col("event_time").isNotNull()).select(
        "metric",
        utc_date("ingest_time").alias("arrival_date"),
        elapsed_micros("event_time", "ingest_time").alias("delay"),
    )
    grouped = delays.groupingSets(
        [["metric", "arrival_date"], ["metric"]], "metric", "arrival_date"
    )
    quantiles = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    percentile_cols = (
        quantiles[i].alias(f"p{percentile}_micros")
        for i, percentile in enumerate(percentiles)
    )
    return grouped.agg(F.count("*").alias("messages"), *percentile_cols)


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate ingestion delay percentiles for the recorded messages."""
    return estimate_delays(read_recorded_readings(spark, data_dir, rules))


def find_heavy_senders(readings: DataFrame, min_share: float = 0.025) -> DataFrame:
    """Return the warehouses that sent at least ``min_share`` of a day's rows.

    Counts are exact. Each task shuffles only one partial count per warehouse and day, so a sketch would save little.
    """
    counts = (
        readings.filter(F.col("warehouse_id").isNotNull())
        .groupBy(utc_date("ingest_time").alias("arrival_date"), "warehouse_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    daily_totals = counts.groupBy("arrival_date").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    return counts.join(daily_totals, "arrival_date").filter(
        F.col("estimated_rows") >= min_share * F.col("day_rows")
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the warehouses that account for a large share of each day's readings."""
    return find_heavy_senders(READINGS.read(spark, data_dir))
