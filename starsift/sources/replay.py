"""Replay archived inputs as files to backfill or test file-source streaming jobs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from starsift.functions.expressions import ColumnOrName, as_column

# Spark pads part-file numbers to five digits, so names beyond this limit would not sort in numeric order.
MAX_FILES = 99_999
LINES_PER_FILE = 1_000_000

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION_LIMIT = 2**33


def export_lines(lines: DataFrame, output_dir: str, *, ordered: bool = False) -> str:
    """Append a DataFrame of ``line_no`` and ``line`` to ``output_dir`` as text files, and return the directory.

    With ``ordered``, reading the files in name order yields the lines in ``line_no`` order.
    """
    if ordered:
        n_files = min(max(math.ceil(lines.count() / LINES_PER_FILE), 1), MAX_FILES)
        lines = lines.repartitionByRange(n_files, "line_no").sortWithinPartitions(
            "line_no"
        )
    # Readers strip one leading BOM per file, so prepend another if the first line already starts with one.
    line = col("line")
    is_first_line = monotonically_increasing_id() % ROWS_PER_PARTITION_LIMIT == 0
    escaped_line = when(
        is_first_line & line.startswith(BYTE_ORDER_MARK),
        concat(lit(BYTE_ORDER_MARK), line),
    )
    lines.select(escaped_line.otherwise(line)).write.mode("append").text(output_dir)
    return output_dir


def split_into_batches(
    rows: DataFrame, arrival_col: ColumnOrName, n_deliveries: int
) -> list[DataFrame]:
    """Split ``rows`` into consecutive, equal-width ranges of the integer ``arrival_col`` that cover every row."""
    arrival_col = as_column(arrival_col)
    min_arrival, max_arrival = rows.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_arrival is None:
        return [rows]
    width = (max_arrival - min_arrival) // n_deliveries + 1
    return [
        rows.filter(arrival_col.between(start, min(start + width - 1, max_arrival)))
        for start in range(min_arrival, max_arrival + 1, width)
    ]
