"""Helpers for small control files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to the path or URI ``folder``."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI for ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(target_path.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, path)
    _, target_path = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a randomly named temporary directory created by this process."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
