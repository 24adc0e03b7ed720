"""A sharded, blocked Bloom filter over 64-bit hashes. All bits of a key are stored in a single word."""

from collections.abc import Sequence

import numpy as np

from starsift.llm.arrays import counts_to_offsets, shard_of

BITS_PER_KEY = 4


class BloomFilter:
    """A Bloom filter made of independent shards, each an array of 64-bit words whose length is a power of two."""

    def __init__(self, shards: Sequence[np.ndarray]):
        self.bounds = counts_to_offsets([len(shard) for shard in shards])
        self.words = np.concatenate(shards)

    @classmethod
    def empty(cls, n_bits: int) -> "BloomFilter":
        return cls([np.zeros(2 ** (n_bits // 64).bit_length(), np.uint64)])

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._locate(hashes))

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = self._locate(hashes)
        return (self.words[word_indices] & masks) == masks

    def folded(self, max_fill: float) -> np.ndarray:
        """Return the words of a single-shard filter, folded in half while the fill ratio stays within ``max_fill``.

        Folding introduces no false negatives.
        """
        words = self.words
        while len(words) > 1:
            halved = np.bitwise_or(*np.split(words, 2))
            if np.bitwise_count(halved).mean() > 64 * max_fill:
                break
            words = halved
        return words

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shards = shard_of(hashes, len(self.bounds) - 1)
        masks = np.zeros(len(hashes), np.uint64)
        for _ in range(BITS_PER_KEY):
            masks |= np.uint64(1) << (hashes & np.uint64(63))
            hashes = hashes >> np.uint64(6)
        return (
            self.bounds[shards]
            + hashes.astype(np.int64) % np.diff(self.bounds)[shards],
            masks,
        )
