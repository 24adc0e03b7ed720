"""Encode the same bytes with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import os
import re
from array import array
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm.arrays import counts_to_offsets, get_string_buffers, pack_arrays

MAX_CACHE_BYTES = 32 * 2**20
TEXTS_PER_CALL = 256
WORDS_PER_RUN = 16

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_SPACE_LEAD_BYTES = b"\x80\x81\x9a\xa0\xc2"

# A space, tab or line feed that is neither preceded by whitespace nor the last byte. Both tokenizers split there.
WORD_START = re.compile(
    rb"(?<![\x00-\x20])(?<![" + _SPACE_LEAD_BYTES + rb"][\x80-\xbf])[ \t\n](?=.)",
    re.DOTALL,
)

# Per-word encoding is enabled only if no token spans a word start and it matches whole-text encoding on this text.
PROBE_TEXT = " One of the  plain words, in a text.\n\n it 's 12 34 ( odd ) naïve\xa0  東京 да \t x\ny\tz\n\n7 . . . "


class EncodedTexts(NamedTuple):
    """A batch of encoded texts: concatenated token ``ids``, token ``sizes`` in bytes, and token ``counts`` per text."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


class TokenizerPair:
    """Encodes texts that begin at a ``WORD_START`` with both tokenizers.

    B prepends a dummy space, which replaces the text's leading space if it has one and is dropped otherwise. Each
    distinct word is encoded once and kept in a size-bounded cache.
    """

    def __init__(self, a_definition: str, b_model: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(a_definition)
        self._b = SentencePieceProcessor(model_proto=b_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self.spellings = _get_byte_level_token_bytes(
            self._a
        ), _get_sentencepiece_token_bytes(self._b)
        self._forget()
        probe = pa.array([PROBE_TEXT])
        spans_words = any(map(_spans_word_starts, self.spellings))
        self.word_by_word = not spans_words and self._encode_by_word(
            probe
        ) == self._encode_whole(probe)

    def encode(self, texts: pa.StringArray) -> tuple[EncodedTexts, EncodedTexts]:
        """Return the encodings from A and B. Texts that are empty or fail to round-trip in either get no tokens."""
        encodings = (
            self._encode_by_word(texts)
            if self.word_by_word
            else self._encode_whole(texts)
        )
        is_lossless = pc.and_(*(encoding.is_valid() for encoding in encodings))
        results = []
        for packed, token_bytes in zip(encodings, self.spellings):
            data, offsets = get_string_buffers(pc.if_else(is_lossless, packed, b""))
            ids = data.view(np.int32)
            results.append(
                EncodedTexts(
                    ids,
                    pc.binary_length(token_bytes).to_numpy()[ids],
                    np.diff(offsets) // ids.itemsize,
                )
            )
        return tuple(results)

    def _encode_whole(self, texts: pa.StringArray) -> list[pa.BinaryArray]:
        """Return each text's packed ids from A and B, or null where the ids do not decode back to the text."""
        strings = texts.to_numpy(zero_copy_only=False)
        encoders = zip((self._ids_by_a, self._ids_by_b), self.spellings)
        batches = [
            strings[start : start + TEXTS_PER_CALL].tolist()
            for start in range(0, len(strings), TEXTS_PER_CALL)
        ]
        return [
            _pack_lossless_ids(
                chain.from_iterable(map(encode, batches)), token_bytes, texts
            )
            for encode, token_bytes in encoders
        ]

    def _ids_by_a(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _ids_by_b(self, texts: list[str]) -> list[list[int]]:
        id_lists = self._b.encode(
            [text.removeprefix(" ") for text in texts], num_threads=1
        )
        return [
            ids if text.startswith(" ") else ids[1:]
            for text, ids in zip(texts, id_lists)
        ]

    def _encode_by_word(self, texts: pa.StringArray) -> list[pa.BinaryArray]:
        if (
            self._words.nbytes + sum(ids.nbytes for ids in self._word_ids)
            > MAX_CACHE_BYTES
        ):
            self._forget()
        words, offsets = _split_at_word_starts(texts)
        encoded = words.dictionary_encode()
        indices = self._remember(encoded.dictionary)[encoded.indices.to_numpy()]
        return [
            pc.binary_join(pa.ListArray.from_arrays(offsets, ids.take(indices)), b"")
            for ids in self._word_ids
        ]

    def _remember(self, words: pa.StringArray) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any new ones."""
        indices = np.full(len(words), -1)
        input_positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_positions >= 0)
        indices[input_positions[cache_hits]] = cache_hits
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = list(
            map(pa.concat_arrays, zip(self._word_ids, self._encode_in_runs(new_words)))
        )
        return indices

    def _encode_in_runs(self, words: pa.StringArray) -> list[pa.BinaryArray]:
        """Return the same result as ``_encode_whole``, but encode runs of several words as a single text.

        The per-text overhead exceeds the cost of encoding one word.
        """
        data, offsets = get_string_buffers(words)
        is_boundary = ~_word_start_mask(data)[offsets]
        is_boundary[::WORDS_PER_RUN] = True
        encodings = self._encode_whole(
            pack_arrays(data, offsets[is_boundary]).view(pa.string())
        )
        results = []
        if any(encoding.null_count for encoding in encodings):
            return self._encode_whole(words)
        for packed, token_bytes in zip(encodings, self.spellings):
            ids = get_string_buffers(packed)[0].view(np.int32)
            results.append(
                pack_arrays(
                    ids,
                    np.searchsorted(
                        counts_to_offsets(
                            pc.binary_length(token_bytes).to_numpy()[ids]
                        ),
                        offsets,
                    ),
                )
            )
        return results

    def _forget(self) -> None:
        self._words, self._word_ids = (
            pa.array([], pa.string()),
            [pa.array([], pa.binary())] * 2,
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over each byte and the end position, marking every ``WORD_START`` assuming more text follows."""
    is_start = np.append(
        (data == ord(" ")) | (data == ord("\t")) | (data == ord("\n")), False
    )
    is_start[1:] &= data > ord(" ")
    is_start[2:] &= (data[1:] < 0x80) | ~np.isin(
        data[:-1], np.frombuffer(_SPACE_LEAD_BYTES, np.uint8)
    )
    return is_start


def _split_at_word_starts(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split all texts at each ``WORD_START`` in one vectorized pass. Return the words and per-text offsets into them."""
    data, text_offsets = get_string_buffers(texts)
    is_boundary = _word_start_mask(data)
    is_boundary[text_offsets[1:] - 1], is_boundary[text_offsets] = False, True
    word_offsets = np.flatnonzero(is_boundary)
    return pack_arrays(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


def _spans_word_starts(spellings: pa.BinaryArray) -> bool:
    """Return whether any token would contain an interior word start when followed by a letter."""
    parts, _ = _split_at_word_starts(pc.binary_join_element_wise(spellings, b"", b"x"))
    return len(parts) > len(spellings)


def _pack_lossless_ids(
    id_lists: Iterable[list[int]], spellings: pa.BinaryArray, texts: pa.StringArray
) -> pa.BinaryArray:
    id_buffer = array("i")
    offset_buffer = array("i", [0])
    for text_ids in id_lists:
        id_buffer.fromlist(text_ids)
        offset_buffer.append(len(id_buffer))
    ids = np.asarray(id_buffer)
    offsets = np.asarray(offset_buffer)
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(offsets, spellings.take(ids)), b""
    )
    return pc.if_else(
        pc.equal(decoded, texts.cast(pa.binary())), pack_arrays(ids, offsets), None
    )


def _get_byte_level_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return the raw bytes of each token id.

    The vocabulary represents visible Latin-1 bytes as themselves, and maps the rest in order starting at U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    char_to_byte = dict(enumerate(remapped_bytes, 256))
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocab = enumerate(map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())))
    return pa.array(
        [
            (
                text.encode()
                if i in added_tokens
                else text.translate(char_to_byte).encode("latin-1")
            )
            for i, text in vocab
        ]
    )


def _get_sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    """Return the raw bytes of each token id. Pieces represent a space as U+2581 and a fallback byte as ``<0xHH>``."""
    pieces = enumerate(
        piece.replace("\u2581", " ")
        for piece in model.id_to_piece(list(range(len(model))))
    )
    return pa.array(
        [
            bytes.fromhex(piece[3:5]) if model.is_byte(i) else piece.encode()
            for i, piece in pieces
        ]
    )
