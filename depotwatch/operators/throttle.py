"""Throttle events: emit one only when a cooldown has elapsed since the last emitted event.

Whether an event is emitted depends on all earlier events, so the naive approach loops over each series in one task.
Instead, every event points to the one that would be emitted next, and the chain is resolved by pointer jumping:
self-joins that double the stride each time. A month of continuous events with a one-minute cooldown takes 16 iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotwatch.functions.clock import elapsed_micros
from depotwatch.operators.readings import union_all
from depotwatch.operators.vicinity import Vicinity
from depotwatch.scratch import Scratch


def throttle(
    events_df: DataFrame, keys: Sequence[str], cooldown_micros: int, scratch: Scratch
) -> DataFrame:
    """Return the emitted events, each with the number of events ``suppressed`` during its cooldown.

    ``events_df`` must have one row per key and ``event_time``. Suppressed events don't extend the cooldown.
    """
    event_keys = [*keys, "event_time"]
    linked_df = scratch.save(_link_successors(events_df, keys, cooldown_micros))
    emitted_dfs = [linked_df.filter("passes").select(*event_keys)]
    pointers_df = linked_df.filter(F.col("target").isNotNull()).select(
        *event_keys, "target", "passes"
    )
    while not pointers_df.filter("passes").isEmpty():
        reached_df = pointers_df.filter("passes").select(
            *keys, F.col("target").alias("event_time")
        )
        emitted_dfs.append(reached_df)
        next_hop_df = pointers_df.select(
            *keys, F.col("event_time").alias("target"), F.col("target").alias("beyond")
        )
        pointers_df = scratch.save(
            pointers_df.join(next_hop_df, [*keys, "target"])
            .join(reached_df.withColumn("reached", F.lit(True)), event_keys, "left")
            .select(
                *event_keys,
                F.col("beyond").alias("target"),
                F.coalesce("reached", "passes").alias("passes"),
            )
        )
    return linked_df.join(union_all(emitted_dfs), event_keys, "left_semi").select(
        *events_df.columns, "suppressed"
    )


def _link_successors(
    events_df: DataFrame, keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Flag events that follow a gap of at least the cooldown, and link each event to the first one after its cooldown.

    Flagged events are emitted regardless of earlier events, so no pointer needs to target them.
    """
    vicinity = Vicinity(keys, 2 * cooldown_micros, block_reaches=10)
    annotated_df = vicinity.annotate(
        events_df,
        before=vicinity.last("event_time", -1),
        last_held=vicinity.last("event_time", cooldown_micros - 1),
        successor=vicinity.first("event_time", cooldown_micros),
        suppressed=vicinity.total(F.lit(1), 1, cooldown_micros - 1),
    )
    return annotated_df.select(
        *events_df.columns,
        "suppressed",
        F.coalesce(
            elapsed_micros("before", "event_time") >= cooldown_micros, F.lit(True)
        ).alias("passes"),
        F.when(
            elapsed_micros("last_held", "successor") < cooldown_micros,
            F.col("successor"),
        ).alias("target"),
    )
