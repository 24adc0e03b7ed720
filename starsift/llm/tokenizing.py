"""Tokenize documents into chunks of token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32
from tokenizers import AddedToken, Tokenizer

from starsift.llm.arrays import (
    to_bytes_array,
    counts_to_offsets,
    pack_arrays,
    positions_within_runs,
    split_words,
    iter_text_chunks,
    get_text_array,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
ID_TYPE = np.dtype("<u4")

MAX_REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 512
TEXT_BYTES_PER_CALL = 3 * 2**20

# ASCII, Latin-1 and basic Cyrillic letters, which normalize independently of context, and common trailing punctuation.
LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, chain(range(0x80), range(0xC0, 0x100), range(0x410, 0x450))),
    )
)
PUNCTUATION = ".,:;!?)*#$%&"

# Word-by-word encoding is enabled only if it produces the same ids for this text as whole-text encoding.
PROBE_TEXT = f" {LETTERS}{PUNCTUATION} Plain words,  CAPITALS.\tand.. it's\r\n\n(odd) naïve Œuvres, 1.5km 東京 x\x0by\x0c z. "


def tokenize(
    docs: DataFrame,
    max_length: int,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Return one row per document chunk: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` and ``ids_crc32``.

    Each text is encoded in full, without special tokens, and ``end_id`` is appended. Documents longer than
    ``max_length`` are split into chunks of that length plus a remainder. ``ids`` holds packed little-endian uint32s.

    A null or empty text yields a single chunk containing the end id. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored. No shuffle is required.

    Args:
        tokenizer_file: Path read on the driver. Defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in iter_text_chunks(batches, TEXT_BYTES_PER_CALL):
            encoded_docs = to_bytes_array(encoder.encode(get_text_array(batch)))
            doc_lengths = (
                np.fromiter(map(len, encoded_docs), np.int64) // ID_TYPE.itemsize + 1
            )
            n_chunks = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_indices = positions_within_runs(n_chunks)
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * max_length, max_length
            )
            ids = pack_arrays(
                np.frombuffer(end_id_bytes.join([*encoded_docs, b""]), ID_TYPE),
                counts_to_offsets(chunk_lengths),
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                chunk_indices.astype(np.int32),
                chunk_indices * max_length,
                chunk_lengths,
                ids,
            ]
            yield from pa.table(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            ).to_batches()

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(string(text)) AS text"
    )
    chunks = texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


class Encoder:
    """Encodes texts as packed token ids.

    If the tokenizer ignores case and whitespace, a text's ids are the concatenated ids of its words. Each distinct word
    is then encoded once and cached, which is several times faster. Other tokenizers fall back to whole-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer threads by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_tokenizer(tokenizer_json)
        expected = self._encode_whole(pa.array([PROBE_TEXT]))
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._spellings = _spellings(self._tokenizer)
        self._forget()
        self.word_by_word = bool(self._spellings) and self._encode_by_word(
            pa.array([PROBE_TEXT])
        ).equals(expected)
        if not self.word_by_word:
            self._tokenizer = _load_tokenizer(tokenizer_json)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        return (
            self._encode_by_word(texts)
            if self.word_by_word
            else self._encode_whole(texts)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_whole(self, texts: pa.StringArray) -> pa.BinaryArray:
        return pa.array(
            [
                np.array(self._ids(text), ID_TYPE).tobytes()
                for text in texts.to_pylist()
            ],
            pa.binary(),
        )

    def _encode_by_word(self, texts: pa.StringArray) -> pa.BinaryArray:
        words, word_counts = split_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        # Split "Word," into "word" and ",", which leaves far fewer distinct strings to encode.
        remainders = pc.utf8_ltrim(distinct_words, LETTERS)
        is_splittable = pc.equal(pc.ascii_ltrim(remainders, PUNCTUATION), "")
        base_words = pc.if_else(
            is_splittable,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, PUNCTUATION)),
            distinct_words,
        )
        suffixes = pc.if_else(is_splittable, remainders, "")
        part_ids = self._recall(pa.concat_arrays([base_words, suffixes]))
        word_ids = pc.binary_join_element_wise(
            part_ids[: len(distinct_words)], part_ids[len(distinct_words) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                counts_to_offsets(word_counts), word_ids.take(dict_encoded.indices)
            ),
            b"",
        )

    def _recall(self, words: pa.StringArray) -> pa.BinaryArray:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[n_cached:])]
        )
        return self._word_ids.take(dict_encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode ``LETTERS``-only words directly with the model, and others via the full pipeline in newline-delimited batches."""
        is_alpha = pc.equal(pc.utf8_ltrim(words, LETTERS), "").to_numpy(
            zero_copy_only=False
        )
        values = words.to_numpy(zero_copy_only=False)
        tokenize_word = self._tokenizer.model.tokenize
        newline_id = self._tokenizer.token_to_id("\n")
        other_words = values[~is_alpha]
        normalized_words = (
            word if word.isascii() else word.translate(self._spellings)
            for word in values[is_alpha]
        )
        alpha_ids = (
            [token.id for token in tokenize_word(word)] + [newline_id]
            for word in normalized_words
        )
        batches = (
            "\n".join(other_words[i : i + WORDS_PER_CALL]) + "\n"
            for i in range(0, len(other_words), WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(chain(alpha_ids, map(self._ids, batches))), ID_TYPE
        )
        lengths = np.diff(np.flatnonzero(ids == newline_id), prepend=-1) - 1
        input_order = (
            np.where(
                is_alpha, np.cumsum(is_alpha), is_alpha.sum() + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pack_arrays(ids[ids != newline_id], counts_to_offsets(lengths)).take(
            input_order
        )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each of ``LETTERS`` to its normalized, pre-tokenized form. Return an empty dict if either step is missing."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        ord(letter): "".join(part for part, _ in pre_tokenize(normalize(letter)))
        for letter in LETTERS
    }


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
