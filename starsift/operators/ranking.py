"""Top-k and global ranking. ``order_by`` must break all ties for the result to be deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.expressions import ColumnOrName, bigint_array_sql, named_exprs
from starsift.sources.scratch import materialize

TOP_K = 10


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based rank in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, group: str, order_by: Sequence[ColumnOrName], k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle (``WindowGroupLimit``), so no task receives a large group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k}")


def rank_all(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a consecutive, 1-based, 64-bit rank to every row as ``place``.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned and numbered within each
    partition, and only one row per partition is collected to compute the offsets. Materialize floating-point sums
    before ordering by them: a retried task could sum in a different order and send a row to a different partition.
    """
    id_exprs = named_exprs(
        _range="spark_partition_id()", _row="monotonically_increasing_id()"
    )
    sorted_df = materialize(df.orderBy(*order_by).select("*", *id_exprs))
    offsets, n_rows = [], 0
    for partition_id, n, last_row_id in sorted(
        sorted_df.groupBy("_range")
        .agg(*named_exprs(n="count(*)", last="max(_row)"))
        .collect()
    ):
        n_rows += n
        offsets += [n_rows - last_row_id] * (partition_id + 1 - len(offsets))
    return sorted_df.select(
        *df.columns, *named_exprs(place=f"_row + {bigint_array_sql(offsets)}[_range]")
    )
