"""Size checks applied before broadcasting any table that grows with the input data."""

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    count,
    lit,
    map_entries,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starsift.sources.scratch import materialize

MAX_DECODED_BYTES = 128 * 2**20
BYTES_PER_ELEMENT = 8

_small_table_cache: deque[tuple[int, int]] = deque(maxlen=16)


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes.

    It is far too high after a join or aggregation; see ``materialize_for_size_check``.
    """
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(table) <= _get_broadcast_threshold(table)


def would_fit_broadcast(keys: DataFrame, n_values: int) -> bool:
    """Return whether a table with ``n_values`` numbers per row of ``keys`` would be small enough to broadcast."""
    return keys.count() * n_values * BYTES_PER_ELEMENT <= min(
        _get_broadcast_threshold(keys), MAX_DECODED_BYTES
    )


def fits_decoded(table: DataFrame) -> bool:
    """Return whether the variable-length data of a table that passes ``fits_broadcast`` is also small once decoded.

    File sizes are unreliable here because repeated values compress away. The table is measured in a single task,
    and tables that recently passed are not measured again.
    """
    row_size = _variable_length_bytes(struct("*"), table.schema)
    if row_size is None:
        return True
    cache_key = table.semanticHash(), estimate_size_bytes(table)
    if cache_key in list(_small_table_cache):
        return True
    if (
        table.select(row_size.alias("size"))
        .coalesce(1)
        .agg(F.sum("size"))
        .collect()[0][0]
        or 0
    ) > MAX_DECODED_BYTES:
        return False
    _small_table_cache.append(cache_key)
    return True


def materialize_for_size_check(table: DataFrame) -> DataFrame:
    """Materialize a derived table to get its actual size, unless its estimate is within the broadcast threshold."""
    return table if fits_broadcast(table) else materialize(table)


def find_min_broadcastable_rank(table: DataFrame, rank_col: Column) -> int | None:
    """Return the lowest rank such that a materialized table's rows at or above it are small enough to broadcast.

    Both the broadcast threshold and the decoded size limit apply. Returns None if even the highest rank does not fit.
    One row per rank is collected to the driver, so ``rank_col`` must have low cardinality.
    """
    row_size = _variable_length_bytes(struct("*"), table.schema)
    sizes_df = table.select(
        rank_col.alias("rank"), (lit(0) if row_size is None else row_size).alias("size")
    )
    rank_stats = sorted(
        sizes_df.groupBy("rank").agg(count("*"), F.sum("size")).collect(), reverse=True
    )
    row_budget = (
        sum(n_rows for _, n_rows, _ in rank_stats)
        * _get_broadcast_threshold(table)
        / max(estimate_size_bytes(table), 1)
    )
    byte_budget, min_rank = MAX_DECODED_BYTES, None
    for rank, n_rows, decoded_bytes in rank_stats:
        row_budget = row_budget - n_rows
        byte_budget = byte_budget - decoded_bytes
        if min(row_budget, byte_budget) < 0:
            break
        min_rank = rank
    return min_rank


def _get_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return an expression for the byte size of a value's variable-length data, or None for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(value)).cast("bigint")
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_length_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, StructType):
        sizes = [
            size
            for field in data_type
            if (size := _variable_length_bytes(value[field.name], field.dataType))
            is not None
        ]
        return sum(sizes) if sizes else None
    if not isinstance(data_type, ArrayType):
        return None
    array_bytes = array_size(value).cast("bigint") * BYTES_PER_ELEMENT
    if _variable_length_bytes(value[0], data_type.elementType) is not None:
        array_bytes = aggregate(
            value,
            array_bytes,
            lambda acc, x: acc + _variable_length_bytes(x, data_type.elementType),
        )
    return zeroifnull(array_bytes)
