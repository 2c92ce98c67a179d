"""Helpers for measuring shuffle files left on executor disks."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_leftover_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total size of the shuffle files it leaves behind. Requires a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes
