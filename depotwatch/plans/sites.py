"""Compare warehouses with their peers on the same site."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.clock import HOUR, bucket, shift, truncate, utc_date
from depotwatch.functions.status import is_high, exceeds_threshold
from depotwatch.operators.medians import compute_medians, with_peer_median
from depotwatch.operators.overlap import group_similar_sets
from depotwatch.operators.readings import (
    SERIES_KEYS,
    filter_complete_readings,
    filter_plausible_readings,
)
from depotwatch.operators.registry import join_known_sites
from depotwatch.operators.sessions import sessionize
from depotwatch.scratch import Scratch, materialize
from depotwatch.sources.tables import READINGS, WAREHOUSES


def compare_with_peers(
    readings: DataFrame, warehouses: DataFrame, min_peers: int = 2
) -> DataFrame:
    """Return each sensor's daily median alongside the median of the daily medians of the site's other warehouses."""
    dated_readings = filter_complete_readings(readings).withColumn(
        "event_date", utc_date("event_time")
    )
    medians = join_known_sites(
        compute_medians(dated_readings, [*SERIES_KEYS, "event_date"], "reading"),
        warehouses,
    )
    medians = materialize(
        medians.select(
            *SERIES_KEYS, "event_date", "site_id", F.col("median").alias("own_median")
        )
    )
    compared = with_peer_median(
        medians, ["site_id", "metric", "event_date"], "own_median"
    )
    return compared.filter(F.col("peers") >= min_peers).select(
        *medians.columns, "peer_median", "peers"
    )


def site_peer_deviation(
    spark: SparkSession, data_dir: str, margin: float = 3
) -> DataFrame:
    """Find the days on which a warehouse's median reading deviates from its peer median by more than ``margin``."""
    compared = compare_with_peers(
        READINGS.read(spark, data_dir), WAREHOUSES.read(spark, data_dir)
    )
    return compared.filter(F.abs(F.col("own_median") - F.col("peer_median")) > margin)


def find_site_incidents(
    readings: DataFrame,
    warehouses: DataFrame,
    min_share: Fraction = Fraction(1, 2),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find runs of consecutive hours in which at least ``min_share`` of a site's reporting warehouses had alerts.

    At least two warehouses must be affected. Implausible values are excluded. ``ended_at`` is the end of the run's
    last hour.
    """
    hour = truncate("event_time", HOUR).alias("event_time")
    affected_count = F.col("peak_warehouses")
    sensor_hours = (
        filter_plausible_readings(readings)
        .groupBy(*SERIES_KEYS, hour)
        .agg(
            F.count_if(is_high(rules)).alias("alerts"),
            F.max("reading").alias("peak_reading"),
        )
    )
    incident_hours = (
        join_known_sites(sensor_hours, warehouses)
        .groupBy("site_id", "metric", "event_time")
        .agg(
            F.count("*").alias("reporting"),
            F.count_if(F.col("alerts") > 0).alias("peak_warehouses"),
            F.sum("alerts").alias("alerts"),
            F.max("peak_reading").alias("peak_reading"),
        )
        .filter(
            (affected_count >= 2)
            & (
                affected_count * min_share.denominator
                >= F.col("reporting") * min_share.numerator
            )
        )
    )
    incidents = sessionize(
        incident_hours,
        ["site_id", "metric"],
        HOUR,
        ["alerts"],
        ["peak_warehouses", "peak_reading"],
    )
    return incidents.withColumn("ended_at", shift("ended_at", HOUR))


def site_wide_incidents(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Distinguish site-wide cooling or dehumidification failures from those of a single warehouse."""
    return find_site_incidents(
        READINGS.read(spark, data_dir), WAREHOUSES.read(spark, data_dir), rules=rules
    )


def group_by_concurrent_overheating(
    readings: DataFrame,
    warehouses: DataFrame,
    min_hours: int = 3,
    min_similarity: Fraction = Fraction(1, 5),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each registered warehouse to a group that overheats together, and count its direct links.

    Two warehouses on a site are linked if they share at least ``min_hours`` hot hours and their sets of hot hours
    have a Jaccard similarity of at least ``min_similarity``. Warehouses with identical sets are all linked, so they
    are deduplicated to one representative, and a failure that affects a whole site uniformly needs no comparisons.
    """
    scratch = Scratch(readings.sparkSession)
    hot_hours = (
        filter_complete_readings(readings)
        .filter(exceeds_threshold(rules.temperature))
        .groupBy("warehouse_id")
        .agg(
            F.sort_array(F.collect_set(bucket("event_time", HOUR).cast("int"))).alias(
                "items"
            )
        )
        .filter(F.size("items") >= min_hours)
    )
    members = scratch.save(
        join_known_sites(hot_hours, warehouses).withColumnRenamed("site_id", "scope")
    )
    distinct_sets = scratch.save(
        members.groupBy("scope", "items").agg(
            F.min("warehouse_id").alias("id"), F.count("*").alias("weight")
        )
    )
    grouped = (
        group_similar_sets(distinct_sets, min_hours, min_similarity, scratch)
        .withColumnRenamed("component", "group_id")
        .withColumn("links", F.col("links") + F.col("weight") - 1)
    )
    group_sizes = grouped.groupBy("group_id").agg(F.sum("weight").alias("group_size"))
    assignments = members.join(
        grouped.join(group_sizes, "group_id"), ["scope", "items"]
    )
    return (
        warehouses.select("warehouse_id")
        .join(assignments, "warehouse_id", "left")
        .select(
            "warehouse_id",
            F.coalesce("group_id", "warehouse_id").alias("group_id"),
            "group_size",
            "links",
        )
        .fillna({"group_size": 1, "links": 0})
    )


def co_heating_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group the warehouses of a site that overheat at the same times, which points to shared cooling faults."""
    return group_by_concurrent_overheating(
        READINGS.read(spark, data_dir), WAREHOUSES.read(spark, data_dir), rules=rules
    )
