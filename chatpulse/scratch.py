"""Intermediate results persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatpulse.session import is_local
from chatpulse.sources.files import write_table
from chatpulse.sources.filesystem import SharedPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chatpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/chatpulse/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch directory path and delete the directory on exit."""
    temp_dir = new_scratch_path(spark, "temporary")
    try:
        yield temp_dir
    finally:
        SharedPath(spark, temp_dir).remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that downstream steps can reuse the result without recomputing it."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the named aggregate metrics in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return checkpoint(observed_df), observation.get


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a staging table, at ``path`` if given, and read them back.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer an accurate size.
    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    return write_table(rows, path or new_scratch_path(rows.sparkSession, "stage"))


def stage_with_metrics(
    rows: DataFrame, path: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute the named aggregate metrics in the same pass."""
    observed_df, observation = _observe(rows, metrics)
    return stage(observed_df, path), observation.get


def _observe(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation
