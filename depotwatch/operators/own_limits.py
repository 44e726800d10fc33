"""Per-warehouse overrides of the fleet-wide thresholds, derived from a change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.functions.status import is_from_sensor, metric_threshold
from depotwatch.operators.as_of import as_of_join
from depotwatch.operators.readings import SERIES_KEYS
from depotwatch.operators.timeline import Timeline, apply_per_series, following
from depotwatch.scratch import Scratch


def get_effective_changes(changes_df: DataFrame) -> DataFrame:
    """Return the last change entered per sensor and ``valid_from``, breaking ties by highest id.

    Changes with a null ``valid_from`` are dropped.
    """
    return (
        changes_df.filter(F.col("valid_from").isNotNull())
        .groupBy(*SERIES_KEYS, "valid_from")
        .agg(F.max(F.struct("entered_at", "change_id", "max_allowed")).alias("winner"))
        .select(*SERIES_KEYS, "valid_from", "winner.*")
    )


def limit_periods(changes_df: DataFrame) -> DataFrame:
    """Return the effective changes with ``valid_until`` set to the next change's ``valid_from``."""

    def add_valid_until(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.scan(
            get_effective_changes(df), valid_until=following("valid_from")
        )

    return apply_per_series(changes_df, SERIES_KEYS, add_valid_until, time="valid_from")


class OwnLimits:
    """Validity periods of limit overrides, computed once from a change feed and saved in ``scratch``."""

    def __init__(
        self, changes_df: DataFrame, scratch: Scratch, rules: Rules = DEFAULT_RULES
    ):
        self._versions = scratch.save(limit_periods(changes_df).drop("entered_at"))
        self._could_alert = _exceeds_strictest_limit(self._versions, rules)
        self._limit = F.coalesce("max_allowed", metric_threshold(rules))

    def exceeded_by(self, readings_df: DataFrame) -> DataFrame:
        """Return readings above the ``applied_limit`` as of their event time, with the ``change_id`` that set it.

        Backdated changes apply. If there is no override, or it was cleared, the default threshold is used.
        """
        return (
            as_of_join(
                readings_df.filter(self._could_alert), self._versions, SERIES_KEYS
            )
            .select(
                *readings_df.columns, "change_id", self._limit.alias("applied_limit")
            )
            .filter(F.col("reading") > F.col("applied_limit"))
        )


def _exceeds_strictest_limit(versions_df: DataFrame, rules: Rules) -> Column:
    """Build a predicate for readings that could alert under any limit. It is pushed down, so most skip the join."""
    min_overrides = (
        F.min(F.when(is_from_sensor(sensor), F.col("max_allowed")))
        for sensor in rules.sensors
    )
    temperature_exceeded, humidity_exceeded = (
        is_from_sensor(sensor)
        & (F.col("reading") > F.least(F.lit(min_override), F.lit(sensor.threshold)))
        for sensor, min_override in zip(
            rules.sensors, versions_df.agg(*min_overrides).first(), strict=True
        )
    )
    return temperature_exceeded | humidity_exceeded
