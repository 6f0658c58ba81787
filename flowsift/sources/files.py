"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a percent-encoded URI, as in Spark's `_metadata.file_path`."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_path.toUri().toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Return a lazy iterator of entry names in a directory, empty if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return (status.getPath().getName() for status in statuses)


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively map relative file paths to sizes in bytes, skipping hidden entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)

    def walk(parent: JavaObject, prefix: str) -> Iterator[tuple[str, int]]:
        for status in fs.listStatus(parent):
            path = status.getPath()
            if (name := path.getName())[0] in "_.":
                continue
            if status.isFile():
                yield prefix + name, status.getLen()
            else:
                yield from walk(path, f"{prefix}{name}/")

    return dict(walk(hadoop_path, ""))


def move_data(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from `source` to `target` without overwriting, preserving relative paths."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def merge_dirs(folder: JavaObject, target_dir: JavaObject) -> None:
        for status in fs.listStatus(folder):
            path = status.getPath()
            if (name := path.getName())[0] in "_.":
                continue
            target_path = path_cls(target_dir, name)
            if fs.isDirectory(target_path):
                merge_dirs(path, target_path)
            elif fs.exists(target_path) or not fs.rename(path, target_path):
                raise OSError(f"cannot move {path} to {target_path}")

    merge_dirs(source_path, path_cls(target))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


class TempFolder:
    """A randomly named temporary directory. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._spark = spark
        self.path = make_folder(spark, f"{parent}/{prefix}{uuid4().hex}")

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)

    def remove(self, first: str | None = None) -> None:
        """Recursively delete the directory, starting with the entry named by `first` if given."""
        for path in ([f"{self.path}/{first}"] if first else []) + [self.path]:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
