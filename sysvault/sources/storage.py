"""File-system helpers over Hadoop's FileSystem API (works for HDFS, S3A, local)."""

from __future__ import annotations

import re

import pyarrow.fs
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """The length of a file in bytes."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getLen()


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under path ([] when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_small(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file that appears under its name only once it is whole."""
    fs, p = _fs(spark, path)
    _, hidden = _fs(spark, f"{path.rpartition('/')[0]}/_{p.getName()}")
    out = fs.create(hidden, True)
    try:
        out.write(data)
    finally:
        out.close()
    if not fs.rename(hidden, p):
        raise RuntimeError(f"{path} could not be written")


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete path recursively. Callers only pass folders they wrote in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a file, creating the destination's parent folders."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a full URI, in the session's default file system if it names none."""
    fs, p = _fs(spark, path)
    return re.sub(r"^file:/(?=[^/])", "file:///", str(fs.makeQualified(p).toString())).rstrip("/")


def in_task(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a full URI and the path in it, for use inside tasks, where Hadoop's API is out of reach."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time."""
    fs, p = _fs(spark, path)
    fs.setTimes(p, millis, -1)
