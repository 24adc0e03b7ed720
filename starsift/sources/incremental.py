"""An incremental Parquet table whose write cost scales with the size of the change, not the table."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from starsift.functions.expressions import named_exprs
from starsift.sources.files import list_names
from starsift.sources.sizes import fits_broadcast, fits_decoded, estimate_size_bytes
from starsift.sources.snapshots import list_versions, publishing, version_number
from starsift.sources.tables import empty_table

COMPACTION_THRESHOLD = 16

# Each level holds the compacted output of the previous one, numbered by the last change it includes.
COMPACTION_LEVELS = ("changes", "merged-1", "merged-2", "merged-3", "merged-4")


class IncrementalTable:
    """A merge-on-read table made of a ``base`` and numbered ``changes``, each published atomically.

    Re-adding the latest change replaces it, so a retried micro-batch is applied once, using the latest attempt. The
    initial data and each change must have at most one row per key. Concurrent writers are not supported.

    Changes are compacted level by level, so read and write amplification grow logarithmically with the number of
    changes. A keyed table's base is rewritten only once the changes are at least as large as the current base.

    Args:
        schema: the schema of the table and of every change.
        keys: the leading, non-null columns that form the primary key. Without keys, the table is append-only.
        merge: for each non-key column, a commutative and associative SQL aggregate that merges rows with the same key.
        compact_after: the number of directories at a level that triggers compaction into the next level.
        partition_by: an integer SQL expression to partition by, which enables partition pruning in ``read``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        merge: Mapping[str, str] | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._merge = merge
        self._compact_after = compact_after
        self._partition_by = partition_by

    def has_base(self) -> bool:
        return bool(list_versions(self._spark, f"{self._path}/base"))

    def seed(self, df: DataFrame) -> None:
        """Publish ``df`` as the initial base, unless a base already exists."""
        if not self.has_base():
            self._publish(df, "base", 0)

    def add(self, df: DataFrame, number: int | None = None) -> None:
        """Publish a change. ``number`` starts at 1 and defaults to the next in sequence."""
        self._compact(before=self._publish(df, COMPACTION_LEVELS[0], number))

    def read(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current state, or the state ``before`` a given change. Key filters are pushed below the merge."""
        live_paths = self._live_folders(before)
        base_paths = live_paths["base"]
        change_paths = [
            path for level in COMPACTION_LEVELS for path in live_paths[level]
        ]
        if not self._keys or len(base_paths + change_paths) <= 1:
            return self._scan(base_paths + change_paths, partitions)
        base_df = self._scan(base_paths, partitions)
        changes_df = self._scan(change_paths, partitions)
        changed_keys_df = changes_df.select(*self._keys)
        if fits_broadcast(base_df) or not (
            fits_broadcast(changed_keys_df) and fits_decoded(changed_keys_df)
        ):
            return self._merged(base_df.union(changes_df))
        # Large base with few changes: broadcast the changed keys to avoid shuffling unaffected rows.
        unaffected_df, affected_df = (
            base_df.join(broadcast(changed_keys_df), changed_keys_df.columns, how)
            for how in ("anti", "semi")
        )
        return unaffected_df.unionByName(
            self._merged(affected_df.unionByName(changes_df))
        )

    def _compact(self, before: int) -> None:
        """Compact levels that reached the threshold. The latest change is excluded because a retry may replace it."""
        for level, next_level in zip(COMPACTION_LEVELS, COMPACTION_LEVELS[1:]):
            live_paths = self._live_folders(before)
            if len(live_paths[level]) < self._compact_after:
                return
            level_df = self._scan(live_paths[level])
            if self._keys and estimate_size_bytes(level_df) >= estimate_size_bytes(
                self._scan(live_paths["base"])
            ):
                self._publish(self.read(before), "base", before - 1)
            else:
                self._publish(
                    self._merged(level_df) if self._keys else level_df,
                    next_level,
                    before - 1,
                )

    def _scan(
        self, paths: Sequence[str], partitions: Collection[int] | None = None
    ) -> DataFrame:
        if self._partition_by:
            paths = [
                partition_path
                for path in paths
                for partition_path in self._parts(path, partitions)
            ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _parts(self, path: str, partitions: Collection[int] | None) -> list[str]:
        """Return the requested partition paths. A directory that predates partitioning is read in full."""
        partition_dirs = [
            name for name in list_names(self._spark, path) if name.startswith("part=")
        ]
        if partitions is None or not partition_dirs:
            return [path]
        return [
            f"{path}/{name}"
            for name in partition_dirs
            if int(name.removeprefix("part=")) in partitions
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*named_exprs(**self._merge))

    def _live_folders(self, before: int | None) -> dict[str, list[str]]:
        """Return live paths by level: the latest base, and the latest attempt of each version not yet compacted."""
        existing_levels, live_paths, max_covered = (
            list_names(self._spark, self._path),
            {},
            -1,
        )
        for level in ("base", *reversed(COMPACTION_LEVELS)):
            versions = (
                list_versions(self._spark, f"{self._path}/{level}")
                if level in existing_levels
                else []
            )
            latest_attempts = {version_number(version): version for version in versions}
            numbers = [
                number
                for number in latest_attempts
                if max_covered < number and (before is None or number < before)
            ]
            numbers = numbers[-1:] if level == "base" else numbers
            live_paths[level] = [
                f"{self._path}/{level}/{latest_attempts[number]}/rows"
                for number in numbers
            ]
            max_covered = max(numbers, default=max_covered)
        return live_paths

    def _publish(self, df: DataFrame, level: str, number: int | None) -> int:
        with publishing(self._spark, f"{self._path}/{level}", number) as draft:
            if self._partition_by:
                partitioned_df = df.withColumn("part", expr(self._partition_by)).hint(
                    "rebalance", "part"
                )
                partitioned_df.write.parquet(draft.location("rows"), partitionBy="part")
            else:
                draft.write(rows=df)
        return version_number(draft.version)
