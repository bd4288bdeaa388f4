"""Intermediate tables and default output folders, kept under ``spark.checkpoint.dir``.

An intermediate result that is used more than once, or that a loop builds on, is written as Parquet
and read back. That cuts its lineage, survives the loss of any executor, and tells Spark its true
size, so a join broadcasts it only while it is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtside.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

ObservedResult = tuple[DataFrame, dict[str, Any]]

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_persistent_folders: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtside-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/courtside-{spark.sparkContext.applicationId}"


def output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, otherwise a unique output path under the shared root."""
    return str(path) if path else f"{_application_folder(spark)}/output-{uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    Outside such a block they are kept until the process ends, since a lazy result may need them.
    """
    with FileSystem(spark).temporary_folder(_application_folder(spark)) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _stage_folder(spark: SparkSession) -> str:
    if scratch := _scratch_folder.get():
        return scratch
    parent = _application_folder(spark)
    if parent not in _persistent_folders:
        _persistent_folders[parent] = FileSystem(spark).folder_until_exit(
            f"{parent}/stages"
        )
    return _persistent_folders[parent]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result as Parquet, and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = f"{_stage_folder(spark)}/stage-{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a reliable checkpoint.

    This is cheaper per call than ``materialize``, which suits the state of a long loop, but gives
    Spark no size statistics.
    """
    sc = rows.sparkSession.sparkContext
    root = shared_root(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return rows.checkpoint()


def _store_with_metrics(
    store_fn: Callable, rows: DataFrame, metrics: dict[str, Column]
) -> ObservedResult:
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    materialized = store_fn(rows.observe(observation, *metric_columns))
    return materialized, observation.get


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> ObservedResult:
    """Materialize ``rows`` and evaluate the aggregates in ``metrics`` in the same pass."""
    return _store_with_metrics(materialize, rows, metrics)


def checkpoint_with_metrics(rows: DataFrame, **metrics: Column) -> ObservedResult:
    """Checkpoint ``rows`` and evaluate the aggregates in ``metrics`` in the same pass."""
    return _store_with_metrics(checkpoint, rows, metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized, metrics["rows_written"]
