"""Intermediate tables in the cluster's shared checkpoint directory."""

import os
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.expressions import quoted
from starsift.sources.files import (
    qualify_path,
    list_names,
    make_temporary_folder,
    remove_folder,
)

WORK_DIR_ENV_VAR = "STARSIFT_WORK_DIR"

_lock = threading.Lock()
_application_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to ``$STARSIFT_WORK_DIR``, then the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(WORK_DIR_ENV_VAR) or spark.conf.get("spark.sql.warehouse.dir")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on application exit."""
    root = get_shared_folder(spark)
    with _lock:
        if root not in _application_folders:
            app_dir = f"{root}/starsift-{uuid.uuid4().hex}"
            make_temporary_folder(spark, app_dir)
            _application_folders[root] = app_dir
    return f"{_application_folders[root]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    The table survives executor loss. Unlike a checkpoint, it has accurate size statistics for broadcast decisions,
    and downstream reads can prune columns, row groups and ``partition_by`` partitions.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return _register_table(spark.read.schema(rows.schema).parquet(path), path)


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], n_buckets: int, *, dealt: bool = False
) -> DataFrame:
    """Like ``materialize``, but with one file per bucket of ``keys``, so joins on them do not shuffle this table.

    Spark reads bucketing metadata only from the catalog. The entry is dropped immediately, since the DataFrame
    retains the metadata. Set ``dealt`` to skip the repartition if ``rows`` already has one partition per bucket.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    table_name = f"starsift_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        (rows if dealt else rows.repartition(n_buckets, *keys))
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, path))
    try:
        return _register_table(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_partitions(
    rows: DataFrame, partition_col: str, values: Iterable[int]
) -> list[DataFrame]:
    """Materialize ``rows`` once and return one DataFrame per partition in ``values``, without ``partition_col``."""
    materialized_df = materialize(rows, partition_by=partition_col)
    with _lock:
        path = _table_paths[materialized_df]
    return _read_partitions(materialized_df, path, partition_col, values)


def materialize_bucketed_partitions(
    rows: DataFrame,
    partition_col: str,
    values: Sequence[int],
    bucket_key: str,
    n_buckets: int,
) -> list[DataFrame]:
    """Like ``materialize_partitions``, for rows already partitioned by ``pmod(hash(bucket_key), n_buckets)``.

    The first returned DataFrame retains this bucketing, so a join on ``bucket_key`` does not shuffle it.
    """
    spark = rows.sparkSession
    if n_buckets > int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")):
        return materialize_partitions(rows, partition_col, values)
    path = scratch_path(spark, "table")
    table_name = f"starsift_{uuid.uuid4().hex}"
    location = qualify_path(spark, path)
    first_partition = f"{partition_col}={values[0]}"
    rows.write.partitionBy(partition_col).bucketBy(n_buckets, bucket_key).saveAsTable(
        table_name, "parquet", path=location
    )
    spark.sql(f"DROP TABLE {table_name}")
    partition_dfs = _read_partitions(
        _register_table(spark.read.schema(rows.schema).parquet(path), path),
        path,
        partition_col,
        values,
    )
    if first_partition not in list_names(spark, path):
        return partition_dfs
    table_ddl = f"({partition_dfs[0].schema.toDDL()}) USING parquet CLUSTERED BY ({quoted(bucket_key)}) INTO {n_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} {table_ddl} LOCATION {f'{location}/{first_partition}'!r}"
    )
    try:
        return [spark.table(table_name), *partition_dfs[1:]]
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def release(*tables: DataFrame) -> None:
    """Delete the files of tables from ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        with _lock:
            path = _table_paths.pop(table, None)
        if path:
            remove_folder(table.sparkSession, path)


@contextmanager
def temporary_tables() -> Iterator[list[DataFrame]]:
    """Yield a list tracking the tables this thread materializes in the block, and release any still in it on exit."""
    tables = []
    token = _scope.set(tables)
    try:
        yield tables
    finally:
        _scope.reset(token)
        release(*tables)


def _read_partitions(
    df: DataFrame, path: str, partition_col: str, values: Iterable[int]
) -> list[DataFrame]:
    empty_df = df.drop(partition_col).limit(0)
    existing_dirs = list_names(df.sparkSession, path)
    reader = df.sparkSession.read.schema(empty_df.schema)
    partition_dirs = [f"{partition_col}={value}" for value in values]
    return [
        reader.parquet(f"{path}/{name}") if name in existing_dirs else empty_df
        for name in partition_dirs
    ]


def _register_table(table: DataFrame, path: str) -> DataFrame:
    with _lock:
        _table_paths[table] = path
    _scope.get([]).append(table)
    return table
