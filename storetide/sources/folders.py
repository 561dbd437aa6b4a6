"""Path and directory utilities for Hadoop-compatible file systems."""

import os
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def scheme_of(spark: SparkSession, path: str) -> str:
    """Return the file system URI scheme for ``path``, such as 'file' or 'hdfs'."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_marker_writer(df: DataFrame, finished: bool = True) -> DataFrameWriter:
    """Return a writer that emits a ``_SUCCESS`` marker only if ``finished``, overriding the cluster setting."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on the ``_SUCCESS`` marker it writes last."""
    return exists(spark, f"{path}/_SUCCESS")


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether ``other_path`` resolves to the same location as ``path``, which must exist."""

    def canonicalize(raw_path: str) -> str:
        file_system, hadoop_path = resolve_hadoop_path(spark, raw_path)
        uri = file_system.resolvePath(hadoop_path).toUri()
        return (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.toString()
        )

    return exists(spark, other_path) and canonicalize(path) == canonicalize(other_path)


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file found recursively under ``path`` has a ``.parquet`` extension."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    unvisited = list(file_system.globStatus(hadoop_path) or ())
    while unvisited:
        status = unvisited.pop()
        if status.isFile():
            return status.getPath().getName().endswith(".parquet")
        unvisited.extend(
            file_system.globStatus(status.getPath().suffix("/[!_.]*")) or ()
        )
    return False


def iter_child_names(
    spark: SparkSession, path: str, pattern: str = "*"
) -> Iterator[str]:
    """Iterate over child names matching ``pattern`` in descending order. A missing directory yields nothing.

    Names are fetched lazily, which matters once a streaming job has added thousands of entries.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{path}/{pattern}")
    sorted_statuses = file_system.globStatus(hadoop_path) or ()
    return (status.getPath().getName() for status in reversed(sorted_statuses))


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a text file on the driver without starting a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within one file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
