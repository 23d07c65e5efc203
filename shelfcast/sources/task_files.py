"""File system access from Python tasks, for byte-level I/O that Spark's readers and writers do not support."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem, HadoopFileSystem, LocalFileSystem, S3FileSystem
from pyspark.sql import SparkSession

from shelfcast.session import register_module_by_value
from shelfcast.sources.storage import qualify_path

register_module_by_value(__name__)

# Maps PyArrow S3 options to the corresponding Hadoop config keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


def make_file_system_factory(
    spark: SparkSession, path: str
) -> Callable[[], FileSystem]:
    """Return a factory that tasks call to open a PyArrow file system for ``path`` with the session's Hadoop config.

    Schemes that only Hadoop supports raise ``ValueError`` on the driver, before any task starts.
    """
    scheme, authority, *_ = urlsplit(qualify_path(spark, path))
    if scheme == "file":
        return LocalFileSystem
    if scheme in ("hdfs", "viewfs"):
        spark_conf = spark.sparkContext.getConf().getAll()
        extra_conf = {
            key.removeprefix("spark.hadoop."): value
            for key, value in spark_conf
            if "spark.hadoop." in key
        }
        return lambda: HadoopFileSystem(
            f"{scheme}://{authority}", 0, extra_conf=extra_conf
        )
    if scheme in ("s3", "s3a"):
        hadoop_conf = spark._jsc.hadoopConfiguration()
        options = {
            option: hadoop_conf.get(key)
            for option, key in _S3_SETTINGS.items()
            if hadoop_conf.get(key)
        }
        return lambda: S3FileSystem(**options)
    raise ValueError(
        f"Tasks cannot open files under {scheme}://; use a shared mount, HDFS or S3 for {path}"
    )


def to_file_system_path(uri: str) -> str:
    """Convert a fully qualified URI to the path expected by the file system from :func:`make_file_system_factory`."""
    parts = urlsplit(uri)
    return (parts.netloc if parts.scheme in ("s3", "s3a") else "") + unquote(parts.path)
