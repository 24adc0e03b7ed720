"""Read files of any size as raw bytes, using Spark's built-in readers so that every Spark file system is supported.

A small file is loaded as a single row. A large file is streamed line by line to one task, which reassembles it.
"""

import io
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from starsift.llm.arrays import get_string_buffers

MAX_LOADED_BYTES = 128 * 2**20

# Registering this Hadoop codec for a file extension stops the text reader from splitting or decompressing those files.
# The shaded Hadoop client bundled with Spark uses the second option name.
_PASS_THROUGH = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
}
_EXTENSION_OPTIONS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)

_EXTENSION = "regexp_extract(_metadata.file_name, '([.][^.]*)$')"
_FILE = ("_metadata.file_path AS path", "_metadata.file_size AS size")


def read_raw_files(
    spark: SparkSession, path: str, max_loaded_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read all files under ``path`` as rows of ``path``, ``size`` and ``content``.

    All rows of a file go to the same task, in order.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    dfs = [
        files_df.filter(f"length <= {max_loaded_bytes}").selectExpr(*_FILE, "content")
    ]
    for (extension,) in (
        files_df.filter(f"length > {max_loaded_bytes}")
        .selectExpr(_EXTENSION)
        .distinct()
        .collect()
    ):
        if not extension:
            raise ValueError(
                f"files of over {max_loaded_bytes} bytes need an extension, and one in {path} has none"
            )
        reader = spark.read.options(
            **_PASS_THROUGH, **dict.fromkeys(_EXTENSION_OPTIONS, extension)
        )
        lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
        large_files_df = lines_df.filter(
            f"_metadata.file_size > {max_loaded_bytes} AND {_EXTENSION} = {extension!r}"
        )
        dfs.append(large_files_df.selectExpr(*_FILE, "concat(binary(value), X'0A')"))
    return reduce(DataFrame.union, dfs)


def open_raw_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, "RawFile"]]:
    """Yield the path and a binary stream for each file in a task's record batches, one file at a time."""

    def iter_chunks() -> Iterator[tuple[str, int, np.ndarray]]:
        for batch in batches:
            (content, offsets), start = get_string_buffers(batch["content"]), 0
            for stop in pc.run_end_encode(batch["path"]).run_ends.to_pylist():
                yield batch["path"][start].as_py(), batch["size"][
                    start
                ].as_py(), content[offsets[start] : offsets[stop]]
                start = stop

    for (path, size), file_chunks in groupby(iter_chunks(), itemgetter(0, 1)):
        yield path, RawFile(map(itemgetter(2), file_chunks), size)


class RawFile(io.RawIOBase):
    """File-like view of a stream of byte chunks. Backward seeks work until ``forget`` discards the buffered bytes."""

    def __init__(self, chunks: Iterator[np.ndarray], size: int):
        self._portions = chunks
        self._size = size
        self._position = 0
        self._held, self._held_from = bytearray(), 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        start = self._position - self._held_from
        if start < 0:
            raise OSError("these bytes have been forgotten")
        stop = min(self._position + len(buffer), self._size) - self._held_from
        while (
            len(self._held) < stop and (chunk := next(self._portions, None)) is not None
        ):
            self._held.extend(chunk)
        data = self._held[start:stop]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def forget(self, before_offset: int) -> None:
        n_bytes = min(before_offset - self._held_from, len(self._held))
        del self._held[:n_bytes]
        self._held_from += n_bytes
