"""Publish a job's tables atomically as versioned snapshots, without modifying earlier output.

Each run writes plain Parquet tables to a new version directory, then commits them with a small manifest::

    output/0000000002-0000-5f1c9a0e/ratings/part-*.parquet
    output/_published/0000000002-0000-5f1c9a0e.json

Readers use the latest version that has a manifest. A rerun therefore supersedes the output, an interrupted run has
no visible effect, and older versions remain readable until their owner expires them.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.session import run_concurrently
from starsift.sources import files

MANIFEST_FOLDER = "_published"
MANIFEST_SUFFIX = ".json"


@dataclass
class Snapshot:
    """One version of a job's output: named tables, plus metadata in ``info``."""

    spark: SparkSession
    path: str
    version: str
    schemas: dict[str, dict] = field(default_factory=dict)
    info: dict[str, Any] = field(default_factory=dict)

    def location(self, name: str) -> str:
        return f"{self.path}/{self.version}/{name}"

    def table(self, name: str) -> DataFrame:
        self.require(name)
        return self.spark.read.schema(StructType.fromJson(self.schemas[name])).parquet(
            self.location(name)
        )

    def require(self, name: str) -> None:
        if name not in self.schemas:
            raise FileNotFoundError(
                f"{self.path} has no table {name}, only {', '.join(sorted(self.schemas))}"
            )


class SnapshotDraft(Snapshot):
    """An unpublished snapshot that is still being written."""

    def write(self, **tables: DataFrame) -> None:
        run_concurrently(
            self.spark,
            [
                partial(df.write.parquet, self.location(name))
                for name, df in tables.items()
            ],
        )
        self.schemas.update(
            {name: df.schema.jsonValue() for name, df in tables.items()}
        )


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """List the published versions under ``path``, oldest first."""
    names = files.list_names(spark, f"{path}/{MANIFEST_FOLDER}")
    return [
        name.removesuffix(MANIFEST_SUFFIX)
        for name in names
        if name.endswith(MANIFEST_SUFFIX)
    ]


def version_number(version: str) -> int:
    return int(version.partition("-")[0])


def find_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """Return the latest published snapshot, or None if nothing has been published."""
    versions = list_versions(spark, path)
    return open_snapshot(spark, path, versions[-1]) if versions else None


def open_snapshot(
    spark: SparkSession, path: str, version: str | None = None
) -> Snapshot:
    """Open the snapshot at ``version``, defaulting to the latest."""
    if version is not None:
        return Snapshot(
            spark,
            path,
            version,
            **json.loads(files.read_text(spark, _manifest_path(path, version))),
        )
    latest_snapshot = find_snapshot(spark, path)
    if latest_snapshot is None:
        raise FileNotFoundError(f"nothing has been published under {path}")
    return latest_snapshot


def resolve_table_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the Parquet path of table ``name`` in the latest snapshot, or ``path`` itself if it has no snapshots."""
    latest_snapshot = find_snapshot(spark, path)
    if latest_snapshot is None:
        return path
    latest_snapshot.require(name)
    return latest_snapshot.location(name)


@contextmanager
def publishing(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[SnapshotDraft]:
    """Yield a draft of the next version, or of a new attempt at ``number``, and publish it if the block succeeds."""
    published_numbers = list(map(version_number, list_versions(spark, path)))
    if number is None:
        number = 1 + max(published_numbers, default=0)
    draft = SnapshotDraft(
        spark,
        path,
        f"{number:010d}-{published_numbers.count(number):04d}-{uuid.uuid4().hex[:8]}",
    )
    yield draft
    manifest = json.dumps({"info": draft.info, "schemas": draft.schemas})
    files.write_text(spark, _manifest_path(path, draft.version), manifest)


def publish(spark: SparkSession, path: str, **tables: DataFrame) -> Snapshot:
    """Publish ``tables`` atomically as the next version."""
    with publishing(spark, path) as draft:
        draft.write(**tables)
    return draft


def run_stage(
    spark: SparkSession,
    path: str,
    inputs: object,
    build: Callable[[SnapshotDraft], None],
) -> Snapshot:
    """Run ``build`` and publish its output, unless the latest snapshot was built from the same ``inputs``.

    ``inputs`` is a JSON-serializable value listing all of the stage's dependencies: config, file fingerprints and
    upstream stage versions. This lets a restarted job skip completed stages and recompute stale ones.
    """
    signature = json.dumps(inputs, sort_keys=True)
    latest_snapshot = find_snapshot(spark, path)
    if latest_snapshot is not None and latest_snapshot.info.get("inputs") == signature:
        return latest_snapshot
    with publishing(spark, path) as draft:
        build(draft)
        draft.info["inputs"] = signature
    return draft


def _manifest_path(path: str, version: str) -> str:
    return f"{path}/{MANIFEST_FOLDER}/{version}{MANIFEST_SUFFIX}"
