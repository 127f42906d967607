"""Progress markers and shard manifests for resumable, incremental jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from sitetally import storage

_SUFFIX = ".done"
_METADATA_SUFFIX = ".note"
_CLOSED_MARKER = "closed"


@dataclass(frozen=True)
class Progress:
    """Track job progress with one empty marker file per completed step.

    A step is marked after its output is committed and must be idempotent, so a failure between
    the commit and the marker only causes the step to be rerun.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of_open_run(cls, spark: SparkSession, folder: str) -> Progress:
        """Return the tracker for a recurring job's latest run, or for the next run if the latest is closed."""
        latest_run = max(
            (int(name) for name in storage.list_names(spark, folder) if name.isdigit()),
            default=1,
        )
        is_closed = storage.exists(spark, f"{folder}/{latest_run}/{_CLOSED_MARKER}")
        return cls(spark, f"{folder}/{latest_run + 1 if is_closed else latest_run}")

    def finished(self) -> set[str]:
        names = storage.list_names(self.spark, self.folder)
        return {
            unquote(name.removesuffix(_SUFFIX))
            for name in names
            if name.endswith(_SUFFIX)
        }

    def mark(self, step: str, metadata: str | None = None) -> None:
        """Mark a step as completed, optionally saving ``metadata`` for a resumed run."""
        if metadata is not None:
            storage.write_text(self.spark, self._file(step, _METADATA_SUFFIX), metadata)
        storage.touch(self.spark, self._file(step, _SUFFIX))

    def note(self, step: str) -> str | None:
        """Return a step's metadata, or None if it is incomplete. A completed step must have saved metadata."""
        is_finished = storage.exists(self.spark, self._file(step, _SUFFIX))
        return (
            storage.read_text(self.spark, self._file(step, _METADATA_SUFFIX))
            if is_finished
            else None
        )

    def _file(self, step: str, suffix: str) -> str:
        return f"{self.folder}/{quote(step, safe='')}{suffix}"

    def close(self) -> None:
        storage.touch(self.spark, f"{self.folder}/{_CLOSED_MARKER}")


@dataclass(frozen=True)
class ShardManifest:
    """Per-shard job state, such as the last processed version, stored in one small JSON file.

    A missing or partially written manifest is read as empty, so every shard is treated as changed.
    """

    spark: SparkSession
    name: str

    def read(self) -> dict[str, Any]:
        if not storage.exists(self.spark, self._file):
            return {}
        try:
            return json.loads(storage.read_text(self.spark, self._file))
        except ValueError:
            return {}

    def write(self, entries: Mapping[str, Any]) -> None:
        storage.write_text(self.spark, self._file, json.dumps(entries, sort_keys=True))

    def changed(self, entries: Mapping[str, Any]) -> list[str]:
        """Return the shards added, removed or modified in ``entries`` relative to the stored manifest."""
        previous = self.read()
        modified = {
            shard
            for shard in previous.keys() & entries.keys()
            if previous[shard] != entries[shard]
        }
        return sorted(modified | (previous.keys() ^ entries.keys()))

    @property
    def _file(self) -> str:
        return f"{self.name}.json"
