"""Arrow and NumPy helpers for code that runs on executors."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. The per-row overhead keeps chunks bounded even when texts are empty.
CHUNK_BYTES = 6 * 2**20
ROW_OVERHEAD_BYTES = 64

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables whose ``text`` exceeds ``max_bytes`` by at most one row. Texts are never split."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], max_bytes
                release_arrow_memory()
    if pending:
        yield pa.Table.from_batches(pending)
        release_arrow_memory()


def split_texts(
    batches: Iterable[pa.RecordBatch], max_bytes: int, boundary: re.Pattern
) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into one row per piece, in order, with a ``start`` byte offset and a ``last`` flag.

    A piece ends at the first ``boundary`` match after ``max_bytes``. Other columns are repeated for each piece, and a
    null text is treated as empty.
    """
    for batch in batches:
        data, offsets = get_string_buffers(
            get_text_array(pa.Table.from_batches([batch]))
        )
        split_points = []
        n_pieces = np.ones(batch.num_rows, np.int64)
        for row in np.flatnonzero(np.diff(offsets) > max_bytes):
            split_point = int(offsets[row])
            while match := boundary.search(
                data, split_point + max_bytes, offsets[row + 1]
            ):
                split_points.append(split_point := match.start())
                n_pieces[row] += 1
        row_indices, piece_offsets = np.repeat(
            np.arange(batch.num_rows), n_pieces
        ), np.sort(np.append(offsets, np.int32(split_points)))
        other_columns = {
            name: batch[name].take(row_indices)
            for name in batch.column_names
            if name != "text"
        }
        position_columns = {
            "start": piece_offsets[:-1] - offsets[row_indices],
            "last": piece_offsets[1:] == offsets[row_indices + 1],
        }
        yield pa.record_batch(
            {
                **other_columns,
                "text": pack_arrays(data, piece_offsets).view(pa.string()),
                **position_columns,
            }
        )


def release_arrow_memory() -> None:
    """Release unused Arrow pool memory, which an idle reused worker would otherwise retain while other tasks run."""
    pa.default_memory_pool().release_unused()


def get_text_array(table: pa.Table) -> pa.StringArray:
    """Return the ``text`` column as a contiguous array, with nulls replaced by empty strings."""
    return table["text"].combine_chunks().cast(pa.string()).fill_null("")


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """Convert strings to an array of ``bytes`` objects, which need not be valid UTF-8."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False)


def get_string_buffers(
    strings: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's data buffer and the offsets of the values within it."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer or bytes(4), np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = get_string_buffers(strings)
    return _hash_spans(data, offsets[:-1], offsets[1:])


def hash_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words in ``text`` and the word count of each row."""
    data, offsets = get_string_buffers(
        pc.ascii_lower(pc.binary_join_element_wise(get_text_array(table), "", " "))
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return _hash_spans(data, starts, stops), np.diff(np.searchsorted(starts, offsets))


def _hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte span. Spans under 16 bytes use a vectorized path that reads them as two 64-bit integers."""
    lengths = stops - starts
    padded = np.append(data, np.zeros(16, np.uint8))
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    low_bytes = uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix_hashes(mix_hashes(low_bytes)) + lengths.astype(np.uint64)
    tail_indices = np.flatnonzero(lengths > 8)
    hashes[tail_indices] += (
        uint64_windows[starts[tail_indices] + 8]
        & _LOW_BYTE_MASKS[np.minimum(lengths[tail_indices] - 8, 7)]
    ) << np.uint64(8)
    hashes = mix_hashes(mix_hashes(hashes))
    long_indices = tail_indices[lengths[tail_indices] >= 16]
    view = memoryview(padded)
    spans = map(
        view.__getitem__,
        map(slice, starts[long_indices].tolist(), stops[long_indices].tolist()),
    )
    hashes[long_indices] = np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64)
    return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to 64-bit values. ``mix_hashes(h) + x`` extends a sequence's hash by one element."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def shard_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each hash to a shard by its high bits, so that sorted hashes give sorted shard ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int32
    )


def lookup_indices(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``value_set``, or -1 if it is not found."""
    return pc.index_in(hashes, pa.array(value_set)).fill_null(-1).to_numpy()


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct unsigned keys and the index of each input key among them.

    Sorting values is several times faster than ``argsort``, so each index is packed below its key's high bits and the
    packed values are sorted. Any keys left out of order are fixed by a stable sort, which is fast on nearly sorted data.
    """
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=1)).bit_length()
    index_mask = np.uint64(2**index_bits - 1)
    high_bits = (keys.astype(np.uint64) << np.uint64(64 - key_bits)) & ~index_mask
    order = (
        np.sort(high_bits | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_keys[is_run_start], inverse


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    return np.arange(counts.sum()) - np.repeat(counts_to_offsets(counts)[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum integer values over consecutive runs of the given lengths. Runs may be empty."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run of numbers into one binary value, which Spark transfers as an opaque blob."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per shard, with its slice of each column packed as binary. ``shards`` must be sorted."""
    starts = np.flatnonzero(run_start_mask(shards))
    packed = {
        name: pack_arrays(values, np.append(starts, len(shards)))
        for name, values in columns.items()
    }
    return pa.table({"shard": shards[starts].astype(np.int32), **packed})


def unpack_arrays(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by ``pack_arrays`` into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
