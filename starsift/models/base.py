"""Base class for model persistence."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import SparkSession

from starsift.sources.snapshots import (
    SnapshotDraft,
    Snapshot,
    open_snapshot,
    publishing,
)


class SavedModel(ABC):
    """A model that is published atomically as a single snapshot. Earlier versions remain readable."""

    @abstractmethod
    def write_to(self, draft: SnapshotDraft) -> None:
        """Write the model's tables and parameters to ``draft``, and set its ``kind`` in ``draft.info``."""

    @classmethod
    @abstractmethod
    def read_from(cls, snapshot: Snapshot) -> Self:
        """Read the model that ``write_to`` saved in ``snapshot``."""

    def save(self, spark: SparkSession, path: str) -> Self:
        """Publish the model as a new version under ``path`` and return the reloaded model."""
        with publishing(spark, path) as draft:
            self.write_to(draft)
        return self.load(spark, path, draft.version)

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: str | None = None) -> Self:
        """Load the given model version from ``path``, defaulting to the latest."""
        return cls.read_from(open_snapshot(spark, path, version))
