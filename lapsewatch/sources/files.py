"""File and directory helpers for any Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.create(path, False).close()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def get_modification_time(spark: SparkSession, location: str) -> int:
    """Return a path's modification time in epoch milliseconds, or 0 if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    return (
        file_system.getFileStatus(path).getModificationTime()
        if file_system.exists(path)
        else 0
    )


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/stage-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return temp_dir


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
