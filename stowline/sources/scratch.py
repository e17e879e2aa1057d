"""Intermediate tables, stored in the shared directory set by ``spark.checkpoint.dir``.

They survive executor loss. Each is written to a new, randomly named directory, and only those
directories are ever deleted: on application exit, or at the end of an enclosing ``scratch_scope``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stowline.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory that is accessible to all executors."""
    scratch_dir = f"{_shared_scratch_root(spark)}/stowline-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if (scoped_dirs := _scoped_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Meant for long-running streams."""
    scoped_dirs: list[str] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def write_and_read_back(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write rows to a new path as Parquet and read them back, using ``spark`` if provided."""
    rows.write.parquet(path)
    return files.read_parquet(spark or rows.sparkSession, rows.schema, path)


def materialize(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Compute rows once for reuse. This truncates lineage and gives Spark accurate size statistics."""
    return write_and_read_back(
        rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows", spark
    )


def materialize_steps(
    spark: SparkSession, purpose: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps``, then delete its intermediate tables and shuffle files.

    Spark would otherwise retain the shuffle files until its next full garbage collection.
    """
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            return write_and_read_back(steps(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stowline-"))
    return sc.getCheckpointDir()
