"""DataFrame helpers shared by the corpus operators: preserving input columns and materializing intermediate tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from starsift.functions.expressions import named_exprs
from starsift.session import settings
from starsift.sources.scratch import materialize
from starsift.sources.sizes import estimate_size_bytes

# SQL regex literal matching a word: a run of characters other than ASCII whitespace.
WORD_PATTERN_SQL = r"r'[^\x20\x09-\x0D]+'"

# IDs may be null or duplicated, so results are joined back to their rows on both the ID and a hash of the text.
ROW_KEY = ("doc_id", "text_hash")

STORE_SETTINGS = {
    # Delete shuffle files as soon as the table is written instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger Arrow batches are unnecessary.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Input below the minimum does not justify its own task. Above the maximum per core, all cores are already busy.
MIN_TASK_BYTES, MAX_TASK_BYTES = 2**20, 2**27


def wrap_rows(
    docs: DataFrame, replacing: Sequence[str] = (), **columns: str
) -> DataFrame:
    """Pack all input columns except ``replacing`` into a ``row`` struct, and add the named SQL expressions.

    The struct prevents name collisions between input columns and an operator's own. Select ``row.*`` to unpack it.
    """
    return docs.drop(*replacing).select(
        struct("*").alias("row"), *named_exprs(**columns)
    )


def wrap_rows_with_key(docs: DataFrame, replacing: Sequence[str] = ()) -> DataFrame:
    """Apply ``wrap_rows`` and add the ``ROW_KEY`` columns."""
    return wrap_rows(
        docs, replacing, doc_id="bigint(doc_id)", text_hash="xxhash64(text)"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``."""
    return docs.select(
        *named_exprs(
            doc_id="bigint(doc_id)", text_hash="xxhash64(text)", text="string(text)"
        )
    )


def select_texts_with_row_id(docs: DataFrame, **columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and the named SQL expressions, plus a unique ``row_id`` that is stable across passes.

    ``row_id`` equals ``doc_id`` unless any ID is null or duplicated, in which case IDs are generated and materialized.
    """
    texts = docs.select(
        *named_exprs(doc_id="bigint(doc_id)", text="string(text)", **columns)
    )
    if (
        not texts.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .count()
    ):
        return texts.withColumn("row_id", col("doc_id"))
    return store(texts.withColumn("row_id", monotonically_increasing_id()))


def spread(docs: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input has too few files to use more than half the cores.

    A Parquet row group is read by a single task, no matter how many cores are idle. Large tables are not shuffled.
    """
    n_bytes = estimate_size_bytes(docs)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_bytes // MIN_TASK_BYTES, n_cores)
    if (
        n_bytes <= n_cores * MAX_TASK_BYTES
        and 0 < 2 * len(docs.inputFiles()) <= n_tasks
    ):
        return docs.repartition(n_tasks)
    return docs


def store(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` with ``STORE_SETTINGS`` applied."""
    with settings(rows.sparkSession, STORE_SETTINGS):
        return materialize(rows, partition_by)
