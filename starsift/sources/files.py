"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession

_COMPLETE_MARKER = "_COMPLETE"


def locate(spark: SparkSession, path: str):
    """Resolve a path string to its Hadoop ``FileSystem`` and ``Path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a path or glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or directory."""
    fs, hadoop_path = locate(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str | None, description: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if the path is unset or does not exist."""
    if not path or not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create a marker file indicating that the directory has been fully written."""
    fs, marker_path = locate(spark, f"{directory}/{_COMPLETE_MARKER}")
    fs.create(marker_path, True).close()


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a path or glob pattern and contain a completion marker."""
    marker_paths = glob_paths(spark, f"{pattern}/{_COMPLETE_MARKER}")
    return [marker_path.rpartition("/")[0] for marker_path in marker_paths]
