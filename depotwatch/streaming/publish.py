"""Publish a stream of readings to the topics that the monitor consumes."""

from collections.abc import Mapping
from threading import Event

from pyspark.sql import DataFrame

from depotwatch.config import DEFAULT_RULES, Rules
from depotwatch.operators.codec import encode
from depotwatch.sources.topics import Topic
from depotwatch.streaming.run import StreamRun


def publish_stream(
    readings: DataFrame,
    topics: Mapping[str, Topic],
    out_dir: str,
    rules: Rules = DEFAULT_RULES,
    follow_until: Event | None = None,
) -> None:
    """Publish each reading to its metric's topic.

    Stops once all available readings are published or, if ``follow_until`` is given, when that event is set.
    Progress is checkpointed in ``out_dir``, so subsequent calls publish only new readings.
    """
    with StreamRun(
        readings.sparkSession,
        {},
        out_dir,
        rules,
        live=follow_until is not None,
        until=follow_until,
    ) as run:
        for sensor in rules.sensors:
            run.start(
                f"publish_{sensor.metric}",
                topics[sensor.metric].stream_writer(encode(readings, sensor)),
            )
        run.wait()
