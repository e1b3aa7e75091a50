"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves the same way in any session."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Return the sorted names of a folder's direct children, or `[]` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.endswith(suffix))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder. The destination must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Schedule a scratch folder for deletion when the application process exits."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    rename(spark, f"{path}.draft", path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a file written by `write_json_atomic`, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_or_create_json(
    spark: SparkSession, path: str, factory: Callable[[], Any]
) -> Any:
    """Return the stored value, creating it with `factory` on first use so restarts reuse it."""
    if not exists(spark, path):
        write_json_atomic(spark, path, factory())
    return read_json(spark, path)
