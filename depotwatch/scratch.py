"""Intermediate results. They live under ``spark.checkpoint.dir``, where they outlast any executor."""

import itertools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from depotwatch.files import ManagedDirectory
from depotwatch.session import is_local

_WORKSPACE_SETTING = "spark.depotwatch.workspace"


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="depotwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in the shared directory. Jobs write there when no ``out_dir`` is given."""
    parent = (
        spark.conf.get(_WORKSPACE_SETTING, None) or f"{shared_root(spark)}/depotwatch"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope all ``fresh_path`` calls in the block to a temporary directory that is deleted on exit.

    Job results read these tables lazily, so write or collect them inside the block.
    """
    previous_path = spark.conf.get(_WORKSPACE_SETTING, "")
    directory = ManagedDirectory(spark, fresh_path(spark, "workspace"))
    spark.conf.set(_WORKSPACE_SETTING, directory.path)
    try:
        yield
    finally:
        spark.conf.set(_WORKSPACE_SETTING, previous_path)
        directory.remove()


class Scratch:
    """Scratch storage for the intermediate tables of one computation.

    When used as a context manager, it deletes the tables on exit, as long-running streams require.
    Otherwise they are retained, because the DataFrames that a job returns read them lazily.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedDirectory(spark, fresh_path(spark, "scratch"))
        self._numbers = itertools.count()

    def save(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, truncating lineage and giving the planner size statistics.

        If ``by`` is set, the output is partitioned by that column, which moves to the end of the schema.
        """
        path = f"{self._folder.path}/{next(self._numbers)}"
        rows.write.parquet(path, partitionBy=by)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Save an intermediate result to scratch storage for reuse by multiple steps."""
    return Scratch(rows.sparkSession).save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike saving a table, this preserves partitioning and ordering."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
