"""Path utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the files that match a glob pattern, excluding directories."""
    path, filesystem = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(path) or ()
        if status.isFile()
    ]


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI so that other libraries resolve the same location as Spark."""
    path, filesystem = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
