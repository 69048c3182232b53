"""A commit log for publishing results atomically.

Data is written to a uniquely named directory and becomes visible only once a numbered JSON commit
references it. Readers use the latest commit, so they never see partial writes.
Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from tidyacre.sources.files import Files

Fitted = TypeVar("Fitted")


class CommitLog:
    """An append-only log of numbered JSON entries under `<path>/_commits`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = Files(spark)
        self._folder = f"{path}/_commits"

    def latest(self) -> dict[str, Any] | None:
        filename = self._latest_name()
        return (
            json.loads(self._files.read_text(f"{self._folder}/{filename}"))
            if filename
            else None
        )

    def append(self, entry: dict[str, Any]) -> None:
        filename = self._latest_name()
        version = int(filename.removesuffix(".json")) + 1 if filename else 0
        self._files.publish_text(
            f"{self._folder}/{version:012d}.json", json.dumps(entry)
        )

    def _latest_name(self) -> str | None:
        return self._files.last_name(self._folder, ".json")


def unique_name(prefix: str) -> str:
    """Generate a directory name that does not collide with any earlier write, even a failed one."""
    return f"{prefix}-{uuid.uuid4().hex}"


def save_fitted(spark: SparkSession, path: str, model: Any) -> None:
    """Save a scaler, outlier bounds, or a clustering or linear model as a new version at `path`."""
    CommitLog(spark, path).append(
        {"kind": type(model).__name__, "values": asdict(model)}
    )


def load_fitted(
    spark: SparkSession, path: str, model_class: type[Fitted]
) -> Fitted | None:
    """Load the latest fitted model saved at `path`, or return None if there is none."""
    entry = CommitLog(spark, path).latest()
    if entry is None:
        return None
    if entry.get("kind") != model_class.__name__:
        raise TypeError(
            f"{path} holds a {entry.get('kind')}, not a {model_class.__name__}"
        )
    return model_class(**entry["values"])
