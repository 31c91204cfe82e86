"""Truncate lineage by writing Parquet checkpoints to the cluster's shared checkpoint directory.

Parquet checkpoints survive executor loss. Unlike RDD checkpoints, they are columnar and have size
statistics, so downstream steps benefit from column pruning and Spark broadcasts them only when
they are actually small.
"""

import tempfile
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from railspark.sources.files import Folder, Scratch

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_scratch", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="railspark-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when no output path is specified."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def pin(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Checkpoint `rows` to Parquet and return a DataFrame that reads it back.

    The checkpoint is kept until the enclosing `temporary_pins` block exits or, outside one, until
    the application ends. `reader` is the session that reads it, by default the session of `rows`.
    """
    spark = reader or rows.sparkSession
    path = f"{_current_scratch_dir(spark)}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pin_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` with `pin` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return pin(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the checkpoints that this thread created within the block.

    Yields a function that checkpoints a result in the outer scope so that it outlives the block.
    """
    outer_dir = _current_scratch_dir(spark)

    def pin_in_outer_scope(rows: DataFrame) -> DataFrame:
        with _use_scratch_dir(outer_dir):
            return pin(rows)

    with Folder(spark, get_shared_dir(spark)).scratch() as scratch, _use_scratch_dir(
        scratch
    ):
        yield pin_in_outer_scope


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each query in the block completes.

    Shuffle files are not read after checkpointing, but otherwise remain until garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class RollingCheckpoint:
    """Checkpoints for iterations that read only the previous iteration. Older ones are deleted."""

    def __init__(self, spark: SparkSession):
        self._parent = Folder(spark, _current_scratch_dir(spark))
        self._live: deque[Scratch] = deque()

    def advance(self) -> None:
        """Start a new iteration, retaining only the previous iteration's checkpoints."""
        self._live.append(self._parent.scratch())
        if len(self._live) > 2:
            self._live.popleft().remove()

    def pin(self, rows: DataFrame) -> DataFrame:
        with _use_scratch_dir(self._live[-1].uri):
            return pin(rows)

    def pin_and_measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        with _use_scratch_dir(self._live[-1].uri):
            return pin_and_measure(rows, **aggregates)


class AppendableCheckpoint:
    """An append-only checkpoint that is read in one scan regardless of the number of appends."""

    def __init__(self, spark: SparkSession):
        self._path = f"{_current_scratch_dir(spark)}/{uuid4().hex}"

    def add(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Append `rows` and return the full table and the number of rows appended."""
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.mode(
            "append"
        ).parquet(self._path)
        return (
            rows.sparkSession.read.schema(rows.schema).parquet(self._path),
            observation.get["rows"],
        )


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return a scratch directory under the shared directory that is deleted on application exit."""
    return _create_app_scratch_dir(spark, get_shared_dir(spark))


def _current_scratch_dir(spark: SparkSession) -> str:
    return _scoped_scratch_dir.get() or get_app_scratch_dir(spark)


@contextmanager
def _use_scratch_dir(scratch: str) -> Iterator[None]:
    token = _scoped_scratch_dir.set(scratch)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)


@cache
def _create_app_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch = Folder(spark, parent).scratch()
    scratch.remove_at_exit()
    return scratch.uri
