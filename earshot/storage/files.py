"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

import json
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    java_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return java_path.getFileSystem(spark._jsc.hadoopConfiguration()), java_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, java_path = hadoop_path(spark, path)
    return file_system.exists(java_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, fetched from the JVM in a single batch."""
    file_system, java_path = hadoop_path(spark, pattern)
    if not (statuses := file_system.globStatus(java_path)):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    path_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON value, such as a report or a model's settings."""
    content = json.dumps(value, indent=2).encode()
    file_system, java_path = hadoop_path(spark, path)
    stream = file_system.create(java_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, java_path = hadoop_path(spark, path)
    stream = file_system.open(java_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
