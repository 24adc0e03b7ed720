"""Build a dictionary of variable-length grams and decompose words with it (Li, Wang and Yang, "VGRAM", 2007).

A gram is a substring keyed by its position and the word's length, and its posting list holds the words that contain it.
The dictionary is a frequency-pruned trie: a gram is extended by the next letter only while its posting list is too
long. Grams are therefore short where letters are selective, and long where many words share them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starsift.functions.expressions import named_exprs
from starsift.llm.arrays import lookup_indices, mix_hashes

MAX_GRAM_LETTERS = 8

# A word probes the posting lists of two of its segments, and shortening one list lengthens the other. They balance near
# the square root of the number of words of that length, so a list is too long above this multiple of the square root.
LIST_FACTOR = 2.0

# Maximum number of frequent grams of each size. For very large vocabularies, posting lists get longer instead.
MAX_FREQUENT_GRAMS = 2**18

LETTERS_PER_STEP = 2**18


class Grams(NamedTuple):
    """The gram at each position of a batch of equal-length words, with an empty gram after the last letter.

    ``list_sizes`` is 0 if the posting list is short enough. Nonzero sizes belong to grams that reached the gram length
    limit or the end of the word.
    """

    keys: np.ndarray
    stops: np.ndarray
    list_sizes: np.ndarray

    def affected(self) -> np.ndarray:
        """Return the maximum number of grams per word that one edit can change, i.e. that cover a single position."""
        length = self.stops.shape[1] - 1
        coverage = np.zeros((len(self.stops), length), np.int32)
        for offset in range(min(MAX_GRAM_LETTERS, length)):
            coverage[:, offset:] += self.stops[:, : length - offset] > np.arange(
                offset, length
            )
        return coverage.max(axis=1, initial=0)


@dataclass(frozen=True)
class GramDictionary:
    """Hashes of the ``frequent`` grams, the ``counts`` of words containing each, and ``n_words`` by word length."""

    frequent: np.ndarray
    counts: np.ndarray
    n_words: dict[int, int]

    def decompose(
        self, code_points: np.ndarray, max_letters: int = MAX_GRAM_LETTERS
    ) -> Grams:
        """Decompose words, given as rows of code points, into grams. A gram does not depend on letters outside it."""
        n_rows, length = code_points.shape
        starts = np.tile(np.arange(length + 1), n_rows)
        flat_code_points = np.pad(code_points, ((0, 0), (0, 1))).ravel()
        keys = mix_hashes(mix_hashes((length << 32 | starts).view(np.uint64)))
        stops = starts.copy()
        list_sizes = np.full(len(keys), self.n_words.get(length, 0))
        active = np.flatnonzero(starts < length)
        counts = np.append(self.counts, 0)
        for size in range(max_letters):
            keys[active] = mix_hashes(
                mix_hashes(keys[active] + flat_code_points[active + size])
            )
            stops[active] += 1
            list_sizes[active] = counts[lookup_indices(keys[active], self.frequent)]
            active = active[(list_sizes[active] > 0) & (stops[active] < length)]
        return Grams(
            *(
                values.reshape(n_rows, length + 1)
                for values in (keys, stops, list_sizes)
            )
        )


def build_dictionary(
    words_df: DataFrame, list_factor: float = LIST_FACTOR
) -> GramDictionary:
    """Count grams level by level and keep the frequent ones. Expects a materialized, distinct ``word`` column."""
    n_words = dict(
        words_df.groupBy(*named_exprs(length="char_length(word)")).count().collect()
    )
    min_threshold = (
        sum(length * n for length, n in n_words.items()) / MAX_FREQUENT_GRAMS
    )
    thresholds = {
        length: max(list_factor * math.sqrt(n), min_threshold)
        for length, n in n_words.items()
    }

    def count_grams(
        dictionary: GramDictionary, size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, code_points in batch_by_word_length(batches):
            keys, stops, _ = dictionary.decompose(code_points, size)
            keys, counts = np.unique(
                keys[stops == np.arange(stops.shape[1]) + size], return_counts=True
            )
            max_list_sizes = np.full(len(keys), float(thresholds[code_points.shape[1]]))
            yield pa.record_batch(
                {"key": keys.view(np.int64), "allowed": max_list_sizes, "n": counts}
            )

    dictionary = GramDictionary(np.empty(0, np.uint64), np.empty(0, np.int64), n_words)
    for size in range(1, MAX_GRAM_LETTERS + 1):
        partial_counts_df = words_df.select("word").mapInArrow(
            partial(count_grams, dictionary, size), "key long, allowed double, n long"
        )
        new_grams = (
            partial_counts_df.groupBy("key", "allowed")
            .agg(*named_exprs(n="sum(n)"))
            .filter("n > allowed")
            .toArrow()
        )
        if not new_grams.num_rows:
            break
        frequent = np.append(
            dictionary.frequent, new_grams["key"].to_numpy().view(np.uint64)
        )
        dictionary = GramDictionary(
            frequent, np.append(dictionary.counts, new_grams["n"].to_numpy()), n_words
        )
    return dictionary


def batch_by_word_length(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield rows of equal ``word`` length with their code point matrix, bounded in size unless it is a single word."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths).tolist():
            same_length_rows, batch_size = (
                batch.filter(lengths == length),
                LETTERS_PER_STEP // (length + 1) + 1,
            )
            for rows in (
                same_length_rows.slice(start, batch_size)
                for start in range(0, same_length_rows.num_rows, batch_size)
            ):
                utf32_bytes = "".join(
                    rows["word"].to_numpy(zero_copy_only=False)
                ).encode("utf-32-le")
                yield rows, np.frombuffer(utf32_bytes, "<u4").reshape(
                    rows.num_rows, length
                )
