"""Pack document pieces into as few training sequences as possible, using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A subset-sum search over the available lengths, using a bitset of
reachable totals, finds the combination with the least slack. Those pieces are removed and the process repeats (Gupta
and Ho, 1999; Fleszar and Hindi, 2002).

The search only needs the length histogram, which has at most one row per possible length regardless of corpus size,
and it reuses each combination as often as the counts allow. A single plan therefore covers all documents. Spark numbers
the pieces of each length, and that number determines a piece's position in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from starsift.functions.expressions import bigint_array_sql, named_exprs
from starsift.llm.rows import wrap_rows, store
from starsift.llm.tokenizing import tokenize
from starsift.operators.joins import lookup_join
from starsift.session import get_shuffle_parallelism

SEQUENCE_LENGTH = 4096

# Pieces are shuffled with their token ids, so buckets (lanes) are sized in tokens, plus a fixed overhead per row.
MAX_LANE_TOKENS = 2**23
TOKENS_PER_ROW = 64
MIN_PIECES_PER_LANE = 64
BUCKETS_PER_TASK = 8

PIECE_ORDER = ("doc_id", "piece", "ids_crc32")
BUCKET_KEY = ("length", "lane", "crowd", "part")

# A run assigns the pieces of one length numbered [first, stop) to consecutive sequences, per_sequence at a time.
RUN_COLUMNS = (
    "length",
    "first",
    "stop",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_file: str | None = None
) -> DataFrame:
    """Split documents into pieces with ``tokenize``, and assign each piece a ``sequence_id`` and ``offset``.

    A very long text fills whole sequences, and its remainder is packed like any other piece. Empty input gives no rows.
    """
    return place_pieces(tokenize(docs, capacity, tokenizer_file), capacity)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset``, both contiguous from 0, to every row from ``tokenize``.

    Ties in length are broken by id, piece number and checksum, so the result does not depend on partitioning. Duplicate
    rows each get their own position. Existing ``sequence_id`` and ``offset`` columns are replaced; others pass through.
    """
    helper_columns = {
        "length": "bigint(length)",
        "position": "monotonically_increasing_id()",
    }
    rows = store(
        wrap_rows(
            pieces,
            replacing=("sequence_id", "offset"),
            **helper_columns,
            **{name: name for name in PIECE_ORDER},
        )
    )
    validated_length = f"IF(length BETWEEN 1 AND {capacity}, length, raise_error('a piece must have 1 to {capacity} tokens'))"
    histogram = dict(rows.groupBy(expr(validated_length)).count().collect())

    plan_columns = list(zip(*_iter_placement_runs(histogram, capacity))) or [()] * len(
        RUN_COLUMNS
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(
            [pa.array(column, pa.int64()) for column in plan_columns], list(RUN_COLUMNS)
        )
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(*BUCKET_KEY).orderBy("ticket", *PIECE_ORDER)
        )
        - 1
    )
    numbered = deal_into_lanes(rows, histogram).withColumn(
        "number", col("lane_start") + index_in_bucket
    )
    planned = numbered.join(broadcast(plan), "length")
    return planned.filter("number >= first AND number < stop").select(
        "row.*",
        *named_exprs(
            sequence_id="first_sequence + (number - first) DIV per_sequence",
            offset="first_offset + (number - first) % per_sequence * length",
        ),
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = placed_pieces.groupBy("sequence_id").agg(
        *named_exprs(pieces="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    # concat_ws only accepts strings, but Spark's casts between binary and string preserve the bytes.
    ids = "binary(concat_ws('', transform(pieces, piece -> string(piece.ids))))"
    sequences = pieces.select(
        "sequence_id",
        *named_exprs(ids=ids, doc_ids="pieces.doc_id", offsets="pieces.offset"),
    )
    return sequences.withColumn("length", expr("octet_length(ids) DIV 4"))


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of lengths, each with the number of sequences that use it, until ``histogram`` is exhausted.

    Each combination reduces some length's count to less than half, and to fewer pieces than fit in one sequence. The
    number of combinations is therefore bounded by a small multiple of the capacity, regardless of the piece count.
    """
    counts = dict(histogram)
    lengths = sorted(counts)
    while lengths:
        combination = find_best_fit_combination(lengths, counts, capacity)
        n_sequences = min(counts[length] // n for length, n in combination.items())
        for length, n in combination.items():
            counts[length] -= n * n_sequences
            if not counts[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield combination, n_sequences


def find_best_fit_combination(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Return the longest of the sorted ``lengths`` plus the lengths that best fill the remaining capacity.

    Longer pieces are tried first and the search stops at an exact fit, which saves short pieces for later gaps.
    """
    longest = lengths[-1]
    remaining = capacity - longest
    capacity_mask = (2 << remaining) - 1
    reachable = 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, remaining)]):
        for _ in range(min(counts[length] - (length == longest), remaining // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> remaining:
            break

    combination = Counter([longest])
    total = reachable.bit_length() - 1
    for length, reachable_before in reversed(steps):
        if not (reachable_before >> total) & 1:
            combination[length] += 1
            total -= length
    return combination


def deal_into_lanes(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign materialized pieces to buckets of bounded size, adding the ``BUCKET_KEY`` columns and ``lane_start``.

    ``lane_start`` is the bucket's offset among pieces of the same length. Buckets are ranges of the ``ticket`` hash, so
    a piece's number does not depend on the bucket count. Duplicate rows share a hash and can cause skew, so oversized
    buckets are split by hash and then salted by the rows' materialized ``position``.
    """
    n_tokens = sum((length + TOKENS_PER_ROW) * n for length, n in histogram.items())
    bucket_tokens = min(
        n_tokens // (BUCKETS_PER_TASK * get_shuffle_parallelism(rows.sparkSession)),
        MAX_LANE_TOKENS,
    )
    pieces_per_bucket = f"greatest({bucket_tokens} DIV (length + {TOKENS_PER_ROW}), {MIN_PIECES_PER_LANE})"
    counts = bigint_array_sql(
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    hashed = rows.withColumn("ticket", shiftrightunsigned(xxhash64(*PIECE_ORDER), 1))
    bucket_id = f"shiftright(shiftright(ticket, 32) * ({counts}[int(length)] DIV {pieces_per_bucket} + 1), 31)"
    bucketed = hashed.select(
        "*", *named_exprs(lane=bucket_id, crowd="0L", part="0L", lane_start="0L")
    )
    bucketed, buckets = _split_buckets(bucketed, ["length"], ["lane"])

    is_oversized = f"n > 2 * {pieces_per_bucket}"
    if buckets.filter(is_oversized).isEmpty():
        return bucketed
    split_keys = {
        "crowd": "ticket",
        "part": f"pmod(xxhash64(position), n DIV {pieces_per_bucket})",
    }
    bucketed = bucketed.withColumns(
        {
            name: expr(f"IF({is_oversized}, {value}, 0)")
            for name, value in split_keys.items()
        }
    )
    return _split_buckets(bucketed.drop("n"), ["length", "lane"], list(split_keys))[0]


def _iter_placement_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    n_placed, sequence_id = Counter(), 0
    for combination, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, n in combination.items():
            yield length, n_placed[length], n_placed[
                length
            ] + n * n_sequences, n, sequence_id, offset
            n_placed[length] += n * n_sequences
            offset += n * length
        sequence_id += n_sequences


def _split_buckets(
    rows: DataFrame, parent_keys: list[str], split_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each ``parent_keys`` group by ``split_keys``, adding the sizes of its preceding buckets to ``lane_start``.

    Returns the rows, each with the size ``n`` of its new bucket, and the materialized table of those buckets.
    """
    keys = [*parent_keys, *split_keys]
    n_preceding = F.sum("n").over(
        Window.partitionBy(*parent_keys).orderBy(*split_keys)
    ) - col("n")
    buckets = store(
        rows.groupBy(*keys)
        .agg(*named_exprs(n="count(*)"))
        .withColumn("earlier", n_preceding)
    )
    joined = lookup_join(rows, buckets, keys, key_counts=buckets)
    return (
        joined.withColumn("lane_start", expr("lane_start + earlier")).drop("earlier"),
        buckets,
    )
