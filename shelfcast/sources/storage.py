"""Helpers for the shared work directory and for file system operations that Spark's readers and writers lack.

Paths are resolved through the Hadoop FileSystem API, so any location Spark can write to is supported.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

WORK_FOLDER_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the work directory shared by all executors. It must be configured unless running in local mode."""
    root = (
        spark.conf.get(WORK_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {WORK_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared work directory."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in the shared work directory and delete it when the context exits."""
    path = new_work_path(spark, purpose)
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class OwnedFolders(set):
    """Directories created by a writer during this run. The writer may delete only these."""

    def remove_among(self, spark: SparkSession, paths: Iterable[str]) -> None:
        """Delete each path in ``paths`` that is an owned directory or a direct child of one."""
        for path in paths:
            if path in self or path.rpartition("/")[0] in self:
                fs, hadoop_path = _resolve(spark, path)
                fs.delete(hadoop_path, True)
                self.discard(path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the work directory so long iterative fits can truncate their lineage."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the work directory as Parquet and read it back.

    The result survives executor loss and gives the planner accurate size statistics for choosing a join strategy.
    Each call writes to a new directory, which is deleted when the application exits.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    fs, hadoop_path = _resolve(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved the way Spark would resolve it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def is_non_empty_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a non-empty directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def fingerprint_folder(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed, renamed, resized or rewritten."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{path}: {n_files} files, digest {digest}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file, overwriting any existing file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_text_file`, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
