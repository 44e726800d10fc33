"""Start, monitor and stop a group of related streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from depotwatch import files
from depotwatch.config import DEFAULT_RULES, Rules, Sensor
from depotwatch.functions.clock import to_micros
from depotwatch.operators.codec import decode, decode_all
from depotwatch.scratch import fresh_path
from depotwatch.session import default_settings, is_local, stream_partitions
from depotwatch.sinks.batch_log import BatchLog
from depotwatch.sources.topics import (
    Topic,
    is_paced,
    recorded_topics,
    union_with_metric,
)

Reader = Callable[[], DataFrame]
StreamJob = Callable[["StreamRun"], Reader]

_ENGINE = "org.apache.spark.sql.execution.streaming"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = f"{_ENGINE}.state.RocksDBStateStoreProvider"
_STREAM_DEFAULTS = {
    # Keep state on disk so that backlog processing is not limited by executor heap size.
    _PROVIDER: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle so that rows for a high-volume warehouse are pre-aggregated.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_ROCKSDB_DEFAULTS = {
    # Use one state store per join partition instead of four. Only the RocksDB provider supports this.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_LOCAL_DEFAULTS = {
    # On a local filesystem, the default manager spawns a process for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": f"{_ENGINE}.checkpointing.FileSystemBasedCheckpointFileManager",
}
_POLL_SECONDS = 0.1
_INBOX = "inbox"


class StreamRun:
    """Manage the streaming queries that read one pair of topics and write under one ``out_dir``.

    Checkpoints are also stored in ``out_dir``, so a new run on the same directory resumes where the last one stopped.
    A ``live`` run triggers at the interval set in ``rules``; otherwise it processes the available messages and ends.
    As a context manager, it stops its queries on exit. Jobs are sized from the existing messages in ``topics``, which
    the first run also processes unless ``from_end`` is set. Setting the ``until`` event interrupts ``wait``.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: Mapping[str, DataFrame],
        out_dir: str,
        rules: Rules = DEFAULT_RULES,
        live: bool = False,
        topics: Mapping[str, Topic] | None = None,
        from_end: bool = False,
        until: Event | None = None,
    ):
        self.spark = spark
        self.messages = messages
        self.out_dir = out_dir
        self.rules = rules
        self.live = live
        self.topics = topics
        self.from_end = from_end
        self._until = until or Event()
        self.queries: dict[str, StreamingQuery] = {}
        self._fill_inbox: DataStreamWriter | None = None

    @classmethod
    def subscribe(
        cls,
        spark: SparkSession,
        topics: Mapping[str, Topic],
        out_dir: str,
        rules: Rules = DEFAULT_RULES,
        live: bool = False,
        from_end: bool = False,
        until: Event | None = None,
    ) -> "StreamRun":
        """Create a run for ``topics``, keyed by metric. With ``from_end``, the first run skips existing messages.

        Rate-limited topics are staged to an inbox in ``out_dir`` in batches of the configured size. Jobs read from the
        inbox and start only once it holds the full backlog, so rate limiting cannot turn that backlog into late data.
        """
        messages = {}
        for metric, topic in topics.items():
            bookmark_path = f"{out_dir}/progress/{metric}.json"
            messages[metric] = (
                topic.stream_from_end(spark, bookmark_path)
                if from_end
                else topic.stream(spark)
            )
        run = cls(spark, messages, out_dir, rules, live, topics, from_end, until)
        if any(map(is_paced, topics.values())) or run._has_started(_INBOX):
            run._read_through_inbox()
        return run

    def _read_through_inbox(self) -> None:
        started_queries = set(
            filter(
                self._has_started,
                files.list_directory(self.spark, f"{self.out_dir}/progress"),
            )
        )
        if started_queries and _INBOX not in started_queries:
            raise ValueError(
                f"the job in {self.out_dir} was first started without pacing, and must go on that way"
            )
        source_df = union_with_metric(self.messages)
        path = self.path(_INBOX)
        self._fill_inbox = source_df.writeStream.format("parquet").option("path", path)
        files.make_directory(self.spark, path)
        inbox_df = (
            self.spark.readStream.schema(source_df.schema)
            .option("ignoreMissingFiles", "true")
            .parquet(path)
        )
        self.messages = {
            metric: inbox_df.filter(inbox_df["metric"] == metric).drop("metric")
            for metric in self.messages
        }

    def _has_started(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.checkpoint(name)}/offsets")

    def readings(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        return decode_all(self.messages, self.rules, keep_columns)

    def readings_of(self, sensor: Sensor) -> DataFrame:
        return decode(self.messages[sensor.metric], sensor)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.out_dir}/progress/{name}"

    def start(
        self, name: str, writer: DataStreamWriter, interval: timedelta | None = None
    ) -> None:
        """Start the query ``name``. In a live run it triggers every ``interval`` (default: the report interval)."""
        if self._fill_inbox is not None:
            if not self._until.is_set():
                self._launch(_INBOX, self._fill_inbox, live=False)
                self.wait()
            if self._until.is_set():
                # The backlog may be only partially staged, so do not start any job on the inbox.
                return
            if self.live:
                self._launch(_INBOX, self._fill_inbox, live=True)
            self._fill_inbox = None
        self._launch(name, writer, self.live, interval)

    def _launch(
        self,
        name: str,
        writer: DataStreamWriter,
        live: bool,
        interval: timedelta | None = None,
    ) -> None:
        interval_micros = to_micros(
            self.rules.report_interval if interval is None else interval
        )
        trigger = (
            {"processingTime": f"{interval_micros} microseconds"}
            if live
            else {"availableNow": True}
        )
        with default_settings(self.spark, _stream_defaults(self.spark)):
            self.queries[name] = (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint(name))
                .start()
            )

    def append(
        self, name: str, df: DataFrame, interval: timedelta | None = None
    ) -> Reader:
        """Append ``df`` to the Parquet directory ``name`` with exactly-once semantics."""
        self.start(
            name,
            df.writeStream.format("parquet").option("path", self.path(name)),
            interval,
        )
        return lambda: self.spark.read.schema(df.schema).parquet(self.path(name))

    def update(self, name: str, df: DataFrame, keys: Sequence[str]) -> Reader:
        """Log aggregation updates to the directory ``name`` and return a reader for the latest row per key."""
        log = BatchLog(self.spark, self.path(name), df.schema)
        self.start(name, df.writeStream.outputMode("update").foreachBatch(log.write))
        return lambda: log.latest(keys)

    def each_batch(
        self, name: str, df: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``handler`` with each micro-batch of ``df`` and its ID. A batch may be replayed after a failure."""
        self.start(name, df.writeStream.foreachBatch(handler))

    def saved_state(self, name: str, **options: str) -> DataFrame | None:
        """Return the state store rows of the query ``name``, or None if no batch has been committed yet."""
        if not any(
            entry.isdigit()
            for entry in files.list_directory(
                self.spark, f"{self.checkpoint(name)}/commits"
            )
        ):
            return None
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(self.checkpoint(name))
        )

    def execute(self, job: StreamJob) -> DataFrame:
        """Start ``job``, wait for it to finish and return its full output."""
        with self:
            reader = job(self)
            self.wait()
        return reader()

    def wait(self) -> None:
        """Block until all queries finish (any query, in a live run) or the ``until`` event is set.

        Raises the first query failure.
        """
        active_queries = list(self.queries.values())
        while active_queries and not self._until.is_set():
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if self.live and len(active_queries) < len(self.queries):
                break

    def catch_up(self) -> None:
        """Block until a live run has processed all available messages and applied the resulting watermark."""
        for query in self.queries.values():
            # The first call can return early if a trigger polled the source just before new data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop every query, even if stopping one of them fails."""
        with ExitStack() as stack:
            for query in self.queries.values():
                stack.callback(query.stop)

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, *_) -> None:
        self.stop()


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STREAM_DEFAULTS)
    if spark.conf.get(_PROVIDER, _ROCKSDB) == _ROCKSDB:
        defaults |= _ROCKSDB_DEFAULTS
    if is_local(spark):
        defaults |= {
            **_LOCAL_DEFAULTS,
            "spark.sql.shuffle.partitions": str(stream_partitions(spark)),
        }
    return defaults


def run_recorded(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    rules: Rules,
) -> DataFrame:
    """Run ``job`` over the recorded topics as a single backlog and return its output."""
    topics = recorded_topics(data_dir, rules)
    return StreamRun.subscribe(
        spark, topics, out_dir or fresh_path(spark), rules
    ).execute(job)
