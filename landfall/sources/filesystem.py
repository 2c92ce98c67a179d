"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os.path
import re
import uuid
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Combine paths on the same file system into one glob pattern, for readers that accept only a single path."""
    parent = os.path.commonprefix(list(paths)).rpartition("/")[0] + "/"
    return f"{escape_glob(parent)}{{{','.join(escape_glob(path.removeprefix(parent)) for path in paths)}}}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the entry names in a directory that match a glob pattern, or an empty list if there is no such directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    ]


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails without overwriting if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a model's settings."""
    create_file(spark, path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class TempFolder:
    """A uniquely named temporary directory under ``parent``, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/landfall-{uuid.uuid4().hex}"
        self._files, self._location = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the temporary directory."""
        self._files.delete(self._location, True)
