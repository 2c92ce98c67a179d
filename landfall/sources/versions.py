"""Versioned outputs with atomic publishing.

Each write goes to a new subfolder and is committed by creating a marker file next to it. If a job fails
midway, the previous version stays current. Readers never see partial output, and nothing is deleted.
Concurrent writers to the same location are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from landfall.sources.filesystem import (
    create_file,
    exists,
    list_names,
    read_json,
    write_json,
)

_PUBLISH_MARKER_PATTERN = re.compile(
    r"_(?P<name>v(?P<number>\d+)-[0-9a-f]+(?:-(?P<label>.+))?)\.published"
)
_PROVENANCE_FILE = "_provenance.json"

# Label prefix for versions that append to earlier ones. Any other version replaces them.
ADDED_LABEL = "added"


class Version(NamedTuple):
    """A published version of an output."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """An output location and its published versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def versions(self) -> list[Version]:
        """Return all published versions, oldest first."""
        markers = filter(
            None,
            map(
                _PUBLISH_MARKER_PATTERN.fullmatch,
                list_names(self.spark, self.path, "_v*.published"),
            ),
        )
        return sorted(
            Version(int(m["number"]), m["label"] or "", f"{self.path}/{m['name']}")
            for m in markers
        )

    def live_versions(self) -> list[Version]:
        """Return the latest full snapshot and the versions appended after it."""
        versions = self.versions()
        snapshot_indices = [
            index
            for index, version in enumerate(versions)
            if not version.label.startswith(ADDED_LABEL)
        ]
        return versions[max(snapshot_indices, default=0) :]

    def provenance(self) -> dict[str, Any]:
        """Return the provenance passed to :meth:`publish` for the current version, or an empty dict if none."""
        paths = [
            f"{version.path}/{_PROVENANCE_FILE}" for version in self.versions()[-1:]
        ]
        return (
            read_json(self.spark, paths[0])
            if paths and exists(self.spark, paths[0])
            else {}
        )

    def is_published(self) -> bool:
        """Return whether any version has been published."""
        return bool(self.versions())

    def current(self) -> str:
        """Return the path of the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return versions[-1].path

    @contextmanager
    def publish(
        self, label: str = "", provenance: dict[str, Any] | None = None
    ) -> Iterator[str]:
        """Yield a new folder to write to, and commit it as the current version if the block succeeds."""
        number = max((version.number for version in self.versions()), default=0) + 1
        name = f"v{number:06d}-{uuid.uuid4().hex[:8]}" + (f"-{label}" if label else "")
        yield f"{self.path}/{name}"
        if provenance:
            write_json(self.spark, f"{self.path}/{name}/{_PROVENANCE_FILE}", provenance)
        create_file(self.spark, f"{self.path}/_{name}.published")


_PROVENANCE_FILE = "_provenance.json"

# Label prefix for versions that append to earlier ones. Any other version replaces them.
ADDED_LABEL = "added"
