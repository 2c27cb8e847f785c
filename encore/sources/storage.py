"""Small file-system operations through Hadoop's FileSystem API.

Going through the JVM's FileSystem keeps these working on any Hadoop URI
(HDFS, object stores, local files) exactly like Spark's own readers and
writers. Only markers and folders are created here, and only folders that
their own job made are removed. Tasks in Python open files through Arrow.
"""

from __future__ import annotations

import re
import time
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def arrow_path(uri: str) -> tuple[FileSystem, str]:
    """The Arrow file system of a Hadoop URI or local path, and the path on it."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+|^/+", "file:///", uri)))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, so that tasks find the same place as Spark's writers."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, folder: str) -> bool:
    """True once a Spark write to ``folder`` has committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that a folder exists; one that is there stays as it is."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a work folder that the calling job made itself with ``fresh_dir``, once nothing reads it any more."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (fails if it already exists)."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed ``attempt=<id>`` subfolder of ``folder``, if any."""
    for name in list_names(spark, folder):
        if name.startswith("attempt=") and committed(spark, f"{folder.rstrip('/')}/{name}"):
            return f"{folder.rstrip('/')}/{name}"
    return None


def new_attempt(folder: str) -> str:
    """A fresh ``attempt=<id>`` subfolder: retries write beside earlier attempts, never over them."""
    return f"{folder.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
