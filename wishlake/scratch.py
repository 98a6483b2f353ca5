"""Intermediate results materialized to shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# One entry per active ``releasing_scratch`` block, listing the scratch paths created inside it.
_scratch_path_stack: list[list[str]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wishlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/wishlake-{label}-{uuid.uuid4().hex}"
    for tracked_paths in _scratch_path_stack:
        tracked_paths.append(path)
    return path


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch data this process created in the block. DataFrames backed by it become unreadable."""
    _scratch_path_stack.append([])
    try:
        yield
    finally:
        for path in _scratch_path_stack.pop():
            _remove_scratch_dir(spark, path)


def stash(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics for join planning.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, label))


class Workspace:
    """Context manager that stores a job's intermediate results in a scratch directory and deletes it on exit.

    While it is active, Spark cleans up each step's shuffle files as soon as the step is written, so a long job only
    needs enough disk for its largest step. Use the module-level ``stash`` for results that must outlive the workspace.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> Workspace:
        self._dropped_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        if not self._dropped_before:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
        _remove_scratch_dir(self._spark, self._folder)

    def stash(self, df: DataFrame, label: str) -> DataFrame:
        return _write_and_read(df, f"{self._folder}/{label}-{uuid.uuid4().hex[:8]}")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory whose path came from ``new_scratch_path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(hadoop_path, True)
