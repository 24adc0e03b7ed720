"""Token alignment between two tokenizers over the same texts, for model distillation or porting.

Within each batch of documents, an as-of merge keyed by document matches each token to the other tokenizer's token that
covers its first byte. The union of both directions gives all overlaps. A group ends at an overlap whose two tokens end
at the same offset, and every A token in a group is linked to every B token in it. Texts are shuffled only when the
input is concentrated in a few files.

Aggregated over a corpus, the links show which B token each A token most often corresponds to.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import (
    counts_to_offsets,
    get_string_buffers,
    split_texts,
    pack_arrays,
    positions_within_runs,
    sum_runs,
    iter_text_chunks,
    get_text_array,
)
from starsift.llm.rows import wrap_rows, spread, store
from starsift.llm.tokenizer_pair import WORD_START, TokenizerPair, EncodedTexts
from starsift.sources.scratch import release

A_TOKENIZER = "byte_bpe_50k.json"
B_TOKENIZER = "piece_bpe_32k.model"

BATCH_BYTES = 2**19

# Groups with more links than this are pre-aggregated by token id before the cross product.
MAX_LISTED_LINKS = 256

# Maximum number of id pairs to broadcast. Each takes under 100 bytes.
MAX_BROADCAST_PAIRS = 2**20

# Bits per token id in a packed pair, with the A id in the high bits and the B id in the low bits.
ID_BITS = 20

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
OUTPUT_TYPES = {
    "a_ids": pa.list_(pa.int32()),
    "b_ids": pa.list_(pa.int32()),
    "overlaps": pa.list_(
        pa.struct(
            {
                "start": pa.int32(),
                "stop": pa.int32(),
                "a_id": pa.int32(),
                "b_id": pa.int32(),
            }
        )
    ),
    "groups": pa.string(),
    "links": pa.struct({"pairs": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}),
}

# Separators after an id in ``groups``: within a side, between the A and B ids, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")
_NEVER_MATCH_PATTERN = re.compile(rb"(?!)")


def align_tokens(
    docs: DataFrame,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
    a_file: str | None = None,
    b_file: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Tokenize each document with both tokenizers and align the tokens.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and the requested ``outputs``:

    - ``a_ids``, ``b_ids``: token ids of the text with a space prepended. Special token strings are plain text.
    - ``overlaps``: byte spans that fall within one token on each side, with offsets counted from the prepended space.
    - ``groups``: token ids by group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the distinct linked id ``pairs``, packed as ``a_id << ID_BITS | b_id``, and the link count of each.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenization does not round-trip to the
    same bytes. Very long texts are aligned in pieces split before a space, tab or line feed, which does not affect the
    result; a span with none of these is held in memory unsplit. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored. Empty input yields no rows.

    Args:
        a_file: a byte-level BPE file for the ``tokenizers`` library. Both files are read on the driver.
        b_file: a SentencePiece model that adds a leading space. Both default to files in ``$TOKENIZER_DIR``.
    """
    if not set(outputs) <= set(OUTPUT_TYPES):
        raise ValueError(f"the outputs are {', '.join(OUTPUT_TYPES)}")
    a_definition = Path(
        a_file or os.path.join(os.environ["TOKENIZER_DIR"], A_TOKENIZER)
    ).read_text(encoding="utf-8")
    b_model = Path(
        b_file or os.path.join(os.environ["TOKENIZER_DIR"], B_TOKENIZER)
    ).read_bytes()
    schema = pa.schema(
        dict.fromkeys(["doc_id", *COUNT_COLUMNS], pa.int64())
        | {name: OUTPUT_TYPES[name] for name in outputs}
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        tokenizers = TokenizerPair(a_definition, b_model)
        labels = _labels(max(map(len, tokenizers.spellings)))
        boundary = WORD_START if tokenizers.word_by_word else _NEVER_MATCH_PATTERN

        def align_pieces(pieces: pa.Table) -> pa.Table:
            alignment = Alignment(
                *tokenizers.encode(get_text_array(pieces)),
                pieces["start"].to_numpy(),
                labels,
            )
            return pa.table(
                [
                    pieces["doc_id"],
                    *(getattr(alignment, name) for name in schema.names[1:]),
                ],
                schema=schema,
            )

        chunks = iter_text_chunks(
            split_texts(chain([first_batch], batches), batch_bytes // 2, boundary),
            batch_bytes,
        )
        for table in _reassemble_documents(chunks, align_pieces):
            yield from table.to_batches()

    prefixed_text_sql = "concat(' ', nullif(try_validate_utf8(string(text)), ''))"
    texts = spread(docs).select(
        *named_exprs(doc_id="bigint(doc_id)", text=prefixed_text_sql)
    )
    return texts.mapInArrow(align_partition, from_arrow_schema(schema))


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return a materialized table of linked ``a_id`` and ``b_id`` pairs with ``n_documents`` and ``is_best``.

    ``is_best`` marks the pairs with the highest document frequency for their A id, including ties.
    """
    pair_counts = (
        aligned_df.select(explode("links.pairs").alias("pair"))
        .groupBy("pair")
        .agg(*named_exprs(n_documents="count(*)"))
    )
    id_columns = named_exprs(
        a_id=f"int(shiftright(pair, {ID_BITS}))", b_id=f"int(pair & {2**ID_BITS - 1})"
    )
    # The size of each window partition is bounded by the B vocabulary size.
    is_best = named_exprs(
        is_best="n_documents = max(n_documents) OVER (PARTITION BY a_id)"
    )
    return store(
        pair_counts.select("pair", *id_columns, "n_documents").select("*", *is_best)
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the ``links`` column from ``align_tokens`` with two metrics of how common the links are in the corpus.

    ``n_best`` counts the links whose pair has ``is_best`` set, and ``count_sum`` sums ``n_documents`` over all links.
    Both are 0 for documents with no tokens. Other columns pass through.

    The most frequent pairs use a broadcast join and the rest use a shuffle join. The latter has no hot keys, since each
    remaining pair accounts for at most ``1 / max_broadcast_pairs`` of the rows.
    """
    working_columns = {"links": "links", "row_id": "monotonically_increasing_id()"}
    rows = store(
        wrap_rows(aligned_df, ("n_best", "count_sum"), **working_columns).withColumn(
            "row", col("row").dropFields("links")
        )
    )
    pair_counts = count_links(rows)
    n_pairs, n_occurrences = pair_counts.selectExpr(
        "count(*)", "sum(n_documents)"
    ).first()
    is_common = col("n_documents") > (
        0 if n_pairs <= max_broadcast_pairs else n_occurrences / max_broadcast_pairs
    )
    metrics = named_exprs(
        n_best="sum(IF(is_best, n, 0))", count_sum="sum(n * n_documents)"
    )

    links = rows.selectExpr(
        "row_id", "links.counts", "posexplode(links.pairs) AS (place, pair)"
    )
    links = links.selectExpr("row_id", "pair", "counts[place] AS n")
    common_pairs = broadcast(pair_counts.where(is_common).drop("a_id", "b_id"))
    enriched_links = links.join(common_pairs, "pair")
    if n_pairs > max_broadcast_pairs:
        rare_pairs = pair_counts.where(~is_common).drop("a_id", "b_id")
        enriched_links = enriched_links.unionByName(
            links.join(common_pairs, "pair", "left_anti").join(rare_pairs, "pair")
        )
    joined = rows.drop("links").join(
        enriched_links.groupBy("row_id").agg(*metrics), "row_id", "left"
    )
    result = store(
        joined.select(
            "row.*",
            *named_exprs(
                n_best="coalesce(n_best, 0)", count_sum="coalesce(count_sum, 0)"
            ),
        )
    )
    release(rows, pair_counts)
    return result


class Alignment:
    """Token alignment for a batch of texts. Each column computed by ``align_tokens`` is exposed as an attribute."""

    def __init__(
        self,
        a: EncodedTexts,
        b: EncodedTexts,
        text_starts: np.ndarray,
        labels: pa.StringArray,
    ):
        self._a = a
        self._b = b
        self._text_starts = text_starts
        self._labels = labels
        self._a_bounds = counts_to_offsets(a.sizes)
        self._b_bounds = counts_to_offsets(b.sizes)
        self._in_a, self._in_b = _find_overlapping_tokens(
            _build_token_offsets(a, self._a_bounds, "a"),
            _build_token_offsets(b, self._b_bounds, "b"),
        )
        group_ends = np.flatnonzero(
            self._a_bounds[1:][self._in_a] == self._b_bounds[1:][self._in_b]
        )
        # Group boundaries, as token offsets on each side.
        self._a_cuts, self._b_cuts = (
            np.append(0, token_indices[group_ends] + 1)
            for token_indices in (self._in_a, self._in_b)
        )
        self._a_sizes, self._b_sizes = np.diff(self._a_cuts), np.diff(self._b_cuts)
        self.n_a, self.n_b = a.counts, b.counts
        self.n_groups = np.diff(
            np.searchsorted(self._a_cuts, counts_to_offsets(a.counts))
        )
        self.n_links = sum_runs(self._a_sizes * self._b_sizes, self.n_groups)

    @cached_property
    def a_ids(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(counts_to_offsets(self.n_a), self._a.ids)

    @cached_property
    def b_ids(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(counts_to_offsets(self.n_b), self._b.ids)

    @cached_property
    def overlaps(self) -> pa.ListArray:
        offsets = np.searchsorted(self._in_a, counts_to_offsets(self.n_a))
        byte_offsets = np.append(
            np.maximum(self._a_bounds[self._in_a], self._b_bounds[self._in_b]),
            self._a_bounds[-1],
        )
        shifts = np.repeat(
            self._text_starts - byte_offsets[offsets[:-1]], np.diff(offsets)
        )
        fields = [
            byte_offsets[:-1] + shifts,
            byte_offsets[1:] + shifts,
            self._a.ids[self._in_a],
            self._b.ids[self._in_b],
        ]
        spans = pa.StructArray.from_arrays(
            list(map(np.int32, fields)), fields=OUTPUT_TYPES["overlaps"].value_type
        )
        return pa.ListArray.from_arrays(offsets, spans)

    @cached_property
    def groups(self) -> pa.StringArray:
        a_labels = self._a.ids * len(_SEPARATORS)
        b_labels = self._b.ids * len(_SEPARATORS)
        a_labels[self._a_cuts[1:] - 1] += 1
        b_labels[self._b_cuts[1:] - 1] += 2
        b_labels[np.cumsum(self.n_b)[self.n_b > 0] - 1] += 1
        interleaved = np.empty(len(a_labels) + len(b_labels), np.int32)
        interleaved[
            np.arange(len(a_labels)) + np.repeat(self._b_cuts[:-1], self._a_sizes)
        ] = a_labels
        interleaved[
            np.arange(len(b_labels)) + np.repeat(self._a_cuts[1:], self._b_sizes)
        ] = b_labels
        data, offsets = get_string_buffers(self._labels.take(interleaved))
        return pack_arrays(data, offsets[counts_to_offsets(self.n_a + self.n_b)]).view(
            pa.string()
        )

    @cached_property
    def links(self) -> pa.StructArray:
        """Return the distinct linked id pairs of each text and their counts.

        Large groups are pre-aggregated by id: a long run of one character can form a single group with billions of
        links but few distinct ids.
        """
        a_keys = (
            np.repeat(np.arange(len(self.n_a)), self.n_a) << ID_BITS | self._a.ids
        ) << ID_BITS
        is_large = self._a_sizes * self._b_sizes > MAX_LISTED_LINKS
        links_per_token = np.repeat(np.where(is_large, 0, self._b_sizes), self._a_sizes)
        b_indices = np.repeat(
            np.repeat(self._b_cuts[:-1], self._a_sizes), links_per_token
        ) + positions_within_runs(links_per_token)
        partial_counts = [
            np.unique(
                np.repeat(a_keys, links_per_token) | self._b.ids[b_indices],
                return_counts=True,
            )
        ]
        for group in np.flatnonzero(is_large):
            a, a_counts = np.unique(
                a_keys[slice(*self._a_cuts[group : group + 2])], return_counts=True
            )
            b, b_counts = np.unique(
                self._b.ids[slice(*self._b_cuts[group : group + 2])], return_counts=True
            )
            partial_counts.append(
                ((a[:, None] | b).ravel(), np.outer(a_counts, b_counts).ravel())
            )
        keys, counts = (
            _sum_by_key(*map(np.concatenate, zip(*partial_counts)))
            if is_large.any()
            else partial_counts[0]
        )
        offsets = np.searchsorted(keys, np.arange(len(self.n_a) + 1) << 2 * ID_BITS)
        return _build_links_column(offsets, keys & (2 ** (2 * ID_BITS) - 1), counts)


def _build_token_offsets(
    tokens: EncodedTexts, offsets: np.ndarray, side: str
) -> pd.DataFrame:
    """Return each token's document, start offset and index. Offsets are batch-wide, so sorted for ``merge_asof``."""
    doc_indices = np.repeat(np.arange(len(tokens.counts)), tokens.counts)
    return pd.DataFrame(
        {
            "document": doc_indices,
            "start": offsets[:-1],
            side: np.arange(len(doc_indices)),
        },
        copy=False,
    )


def _find_overlapping_tokens(
    a: pd.DataFrame, b: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of each overlap, in order. An overlap starts where one of its tokens starts."""
    merges = (
        pd.merge_asof(left, right, on="start", by="document")
        for left, right in ((a, b), (b, a))
    )
    pairs = np.concatenate(
        [merged["a"].to_numpy() << 32 | merged["b"].to_numpy() for merged in merges]
    )
    pairs.sort()
    unique_pairs = pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]
    return unique_pairs >> 32, unique_pairs & (2**32 - 1)


def _labels(vocab_size: int) -> pa.StringArray:
    if vocab_size > 2**ID_BITS:
        raise ValueError(f"a tokenizer may have {2**ID_BITS} ids at most")
    return pa.array(
        [
            f"{token}{separator}"
            for token in range(vocab_size)
            for separator in _SEPARATORS
        ]
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, run_lengths = np.unique(keys, return_counts=True)
    return unique_keys, sum_runs(counts[np.argsort(keys)], run_lengths)


def _build_links_column(
    offsets: Sequence[int], pairs: np.ndarray, counts: np.ndarray
) -> pa.StructArray:
    lists = [pa.ListArray.from_arrays(offsets, values) for values in (pairs, counts)]
    return pa.StructArray.from_arrays(lists, fields=OUTPUT_TYPES["links"])


def _reassemble_documents(
    chunks: Iterable[pa.Table], align_fn: Callable[[pa.Table], pa.Table]
) -> Iterator[pa.Table]:
    """Apply ``align_fn`` to each chunk of pieces and merge the results into one row per document."""
    pending = []
    for pieces in chunks:
        aligned = align_fn(pieces)
        is_last = pieces["last"].to_numpy()
        is_unsplit = is_last & (pieces["start"].to_numpy() == 0)
        yield aligned if is_unsplit.all() else aligned.filter(is_unsplit)
        for piece_index in np.flatnonzero(~is_unsplit):
            pending.append(aligned.take([piece_index]))
            if is_last[piece_index]:
                yield _merge_pieces(pa.concat_tables(pending))
                pending = []


def _merge_pieces(pieces: pa.Table) -> pa.Table:
    """Merge a document's aligned pieces into one row. If any piece has no tokens, the document has none."""
    if (empty_index := pc.index(pieces["n_a"], 0).as_py()) >= 0:
        return pieces.slice(empty_index, 1)

    def merge_column(name: str) -> pa.Array:
        column = pieces[name].combine_chunks()
        if name in COUNT_COLUMNS:
            return pa.array([pc.sum(column)])
        if name == "groups":
            return pc.binary_join(
                pa.ListArray.from_arrays([0, len(column)], column), ";"
            )
        if name == "links":
            pairs, counts = _sum_by_key(
                *(field.flatten().to_numpy() for field in column.flatten())
            )
            return _build_links_column([0, len(pairs)], pairs, counts)
        return pa.ListArray.from_arrays([0, len(column.flatten())], column.flatten())

    return pa.table(
        [pieces["doc_id"][:1], *map(merge_column, pieces.column_names[1:])],
        schema=pieces.schema,
    )
