"""Working storage that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from termtide.session import is_local

_CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanups: ContextVar[list[Callable[[], None]]] = ContextVar("cleanups")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="termtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory URI and register it for cleanup."""
    scratch_dir = qualify_path(
        spark, f"{shared_folder(spark)}/termtide-{purpose}-{uuid.uuid4().hex}"
    )
    filesystem, path = _resolve_filesystem(spark, scratch_dir)
    on_cleanup(lambda: filesystem.delete(path, True))
    return scratch_dir


@contextmanager
def cleaning_up() -> Iterator[None]:
    """Release scratch storage allocated in the block. On failure, keep it as it may be needed.

    DataFrames that read lazily from this storage must be consumed inside the block.
    """
    callbacks = []
    token = _cleanups.set(callbacks)
    try:
        yield
    finally:
        _cleanups.reset(token)
    for callback in reversed(callbacks):
        callback()


def on_cleanup(callback: Callable[[], None]) -> None:
    """Register a callback to run when the innermost :func:`cleaning_up` block, if any, succeeds."""
    _cleanups.get([]).append(callback)


def materialize(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to truncate its lineage."""
    spark = rows.sparkSession
    output_dir = output_dir or fresh_folder(spark, "rows")
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path with the scheme and authority of the filesystem Spark resolves it to."""
    filesystem, path = _resolve_filesystem(spark, location)
    return filesystem.makeQualified(path).toString()


def path_exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_filesystem(spark, location)
    return filesystem.exists(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating parent directories. Fail if the target exists."""
    filesystem, path = _resolve_filesystem(spark, target)
    filesystem.mkdirs(path.getParent())
    if filesystem.exists(path) or not filesystem.rename(
        _resolve_filesystem(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def count_children(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the direct children matching a glob pattern. Return 0 if the directory is missing."""
    filesystem, path = _resolve_filesystem(spark, directory)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return (
        len(filesystem.listStatus(path, glob_filter)) if filesystem.exists(path) else 0
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. Fail if the path already exists."""
    filesystem, path = _resolve_filesystem(spark, location)
    filesystem.create(path, False).close()


def _resolve_filesystem(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
