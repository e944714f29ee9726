"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

import os
from collections.abc import Iterator, Mapping, Sequence
from posixpath import dirname
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def get_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and the path within it. Does not require the JVM."""
    if "://" in path:
        return fs.FileSystem.from_uri(
            quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        )
    return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the names of a directory's direct children. A missing directory is treated as empty."""
    hadoop_fs, hadoop_path = locate(spark, folder)
    entries = hadoop_fs.listStatus(hadoop_path) if hadoop_fs.exists(hadoop_path) else []
    return (entry.getPath().getName() for entry in entries)


def glob_paths(spark: SparkSession, folder: str, patterns: Sequence[str]) -> list[str]:
    """Return the paths under ``folder`` that match any of the glob patterns."""
    if not patterns:
        return []
    hadoop_fs, hadoop_path = locate(spark, join(folder, "{" + ",".join(patterns) + "}"))
    return [
        entry.getPath().toString() for entry in hadoop_fs.globStatus(hadoop_path) or []
    ]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds, or 0 if it does not exist."""
    hadoop_fs, hadoop_path = locate(spark, path)
    return (
        hadoop_fs.getFileStatus(hadoop_path).getModificationTime()
        if hadoop_fs.exists(hadoop_path)
        else 0
    )


def move(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move files or directories within one file system. Destinations must not already exist."""
    if not destinations:
        return
    hadoop_fs, _ = locate(spark, next(iter(destinations)))
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for parent_dir in set(map(dirname, destinations.values())):
        hadoop_fs.mkdirs(path_class(parent_dir))
    for source, destination in destinations.items():
        if not hadoop_fs.rename(path_class(source), path_class(destination)):
            raise OSError(f"Could not move {source} to {destination}")


def delete_staged(spark: SparkSession, path: str) -> None:
    """Recursively delete a staging path. Use only for staged data the caller has just written."""
    hadoop_fs, hadoop_path = locate(spark, path)
    hadoop_fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    hadoop_fs, hadoop_path = locate(spark, path)
    hadoop_fs.create(hadoop_path, True).close()
