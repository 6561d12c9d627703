"""Paths as Spark sees them: local folders, HDFS and object stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The Hadoop path and the file system that holds it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, the same from every working directory."""
    location, files = _located(spark, path)
    return files.makeQualified(location).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    location, files = _located(spark, path)
    return files.exists(location)


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Size and modification time of a single file; None for a folder."""
    location, files = _located(spark, path)
    status = files.getFileStatus(location)
    return None if status.isDirectory() else (status.getLen(), status.getModificationTime())
