"""The nodes of a probabilistic suffix tree over words, and their smoothed next-token probabilities.

A token is a 64-bit hash of a word. A single boundary token marks both the start and the end of a text. A window is a
token followed by its preceding tokens, nearest first. A context never extends past a boundary.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from starsift.llm.arrays import (
    counts_to_offsets,
    split_texts,
    lookup_indices,
    hash_words,
    positions_within_runs,
    mix_hashes,
    iter_text_chunks,
)

BOUNDARY_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
ROOT_CONTEXT_HASH = np.uint64(1)

# Additive smoothing at the root: added to the count of every known token and of a single unknown token.
ROOT_PSEUDO_COUNT = 0.5

PIECES_PER_CHUNK = 8

_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


class ContextLevel(NamedTuple):
    """The token positions whose path reaches a given depth, and their nodes at that depth."""

    positions: np.ndarray
    nodes: np.ndarray


class TokenBatch(NamedTuple):
    """A batch of text ``pieces``, their ``lengths`` in tokens, and one row of ``windows`` per token."""

    pieces: pa.Table
    lengths: np.ndarray
    windows: np.ndarray

    def repeated(self, column: str) -> np.ndarray:
        """Repeat each piece's ``column`` value once per token."""
        return np.repeat(self.pieces[column].to_numpy(), self.lengths)

    def salts(self) -> np.ndarray:
        """Return a salt for each token, hashed from its piece's row id and start offset."""
        row_ids, starts = (
            self.pieces[name].to_numpy().astype(np.uint64)
            for name in ("row_id", "start")
        )
        return np.repeat(
            mix_hashes(mix_hashes(mix_hashes(row_ids + ROOT_CONTEXT_HASH) + starts)),
            self.lengths,
        )

    def drawn(self, rate: float) -> np.ndarray:
        """Return a token sampling mask that is deterministic across passes and task retries."""
        return (
            mix_hashes(
                mix_hashes(
                    self.salts() + positions_within_runs(self.lengths).view(np.uint64)
                )
            )
            <= rate * 2.0**64
        )


def read_tokens(
    batches: Iterable[pa.RecordBatch], max_depth: int, chunk_bytes: int
) -> Iterator[TokenBatch]:
    """Tokenize texts in chunks, ending each text with a boundary token. Windows span the pieces of a long text."""
    stream = np.full(max_depth, BOUNDARY_TOKEN_HASH)
    for pieces in iter_text_chunks(
        split_texts(batches, chunk_bytes // PIECES_PER_CHUNK + 1, _WHITE_SPACE),
        chunk_bytes,
    ):
        (words, counts), is_last = hash_words(pieces), pieces["last"].to_numpy()
        stream = np.append(
            stream[len(stream) - max_depth :],
            np.insert(
                words, counts_to_offsets(counts)[1:][is_last], BOUNDARY_TOKEN_HASH
            ),
        )
        if len(stream) > max_depth:
            yield TokenBatch(
                pieces,
                counts + is_last,
                sliding_window_view(stream, max_depth + 1)[:, ::-1],
            )


def iter_contexts(windows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield every non-empty ``context`` of every window, with its ``parent`` and ``depth``."""
    parents = np.full(len(windows), ROOT_CONTEXT_HASH)
    for depth in range(1, windows.shape[1]):
        hashes = mix_hashes(parents) + windows[:, depth]
        is_active = windows[:, depth] != BOUNDARY_TOKEN_HASH
        columns = {"context": hashes.view(np.int64), "parent": parents.view(np.int64)}
        yield pa.record_batch({**columns, "depth": np.full(len(hashes), depth)})
        parents = hashes[is_active]
        windows = windows[is_active]


def split_by_level(counts: np.ndarray, levels: list[ContextLevel]) -> list[np.ndarray]:
    return np.split(
        counts, counts_to_offsets([len(positions) for positions, _ in levels])[1:-1]
    )


def compute_node_totals(
    nodes: np.ndarray, counts: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Count each node's next tokens: total, distinct, seen exactly once, and seen exactly twice."""
    return np.array(
        [
            np.bincount(nodes, weights, n_nodes)
            for weights in (counts, None, counts == 1, counts == 2)
        ],
        np.int64,
    )


@dataclass(frozen=True)
class Contexts:
    """A context tree whose root, node 0, is the empty context. A child prepends one earlier token to its parent."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table) -> "Contexts":
        """Build the tree from ``iter_contexts`` rows, which must start with the root and include every parent."""
        hashes, parents = (
            nodes[name].to_numpy().view(np.uint64) for name in ("context", "parent")
        )
        return cls(hashes, lookup_indices(parents, hashes), nodes["depth"].to_numpy())

    def keys(self, levels: list[ContextLevel], tokens: np.ndarray) -> np.ndarray:
        """Return the count key of each (context, next token) pair, concatenated across levels."""
        salts = mix_hashes(self.hashes)
        return np.concatenate(
            [salts[nodes] + tokens[positions] for positions, nodes in levels]
        )

    def token_of(self, keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return keys - mix_hashes(self.hashes)[nodes]

    def paths(self, windows: np.ndarray) -> list[ContextLevel]:
        """Return, for each depth, the nodes that match a suffix of each token's history."""
        salts = mix_hashes(self.hashes)
        levels = [
            ContextLevel(np.arange(len(windows)), np.zeros(len(windows), np.int32))
        ]
        for depth in range(1, self.depths.max() + 1):
            positions, nodes = levels[-1]
            children = lookup_indices(
                salts[nodes] + windows[:, depth][positions], self.hashes
            )
            in_tree = np.flatnonzero(children >= 0)
            levels.append(ContextLevel(positions[in_tree], children[in_tree]))
        return levels

    def exits(self, windows: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Return the hash of each window's shortest context outside the tree, or ``otherwise`` if there is none."""
        exit_hashes = otherwise.copy()
        positions = np.arange(len(windows))
        hashes = np.array([ROOT_CONTEXT_HASH])
        for depth in range(1, windows.shape[1]):
            words = windows[:, depth][positions]
            exit_hashes[positions] = hashes = mix_hashes(hashes) + words
            in_tree = np.flatnonzero(lookup_indices(hashes, self.hashes) >= 0)
            exit_hashes[positions[in_tree]] = otherwise[positions[in_tree]]
            remaining = in_tree[words[in_tree] != BOUNDARY_TOKEN_HASH]
            positions = positions[remaining]
            hashes = hashes[remaining]
        return exit_hashes

    def ancestors(self, nodes: np.ndarray) -> list[ContextLevel]:
        """Return, for each depth, the ancestors (proper suffixes) of the given nodes."""
        depths, levels = self.depths[nodes], []
        for depth in reversed(range(max(self.depths.max(), 1))):
            nodes = np.where(depths > depth, self.parents[nodes], nodes)
            levels.append(
                ContextLevel(np.flatnonzero(depths > depth), nodes[depths > depth])
            )
        return levels[::-1]


@dataclass(frozen=True)
class Smoothing:
    """Each node's total and distinct token counts, and its absolute discount (Ney, Essen and Kneser, 1994)."""

    totals: np.ndarray
    kinds: np.ndarray
    discounts: np.ndarray

    @classmethod
    def estimate(
        cls,
        totals: np.ndarray,
        n_distinct: np.ndarray,
        n_once: np.ndarray,
        n_twice: np.ndarray,
    ) -> "Smoothing":
        return cls(totals, n_distinct, (n_once + 1) / (n_once + 2 * n_twice + 2))

    def at_root(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        total_mass = self.totals[0] - left_out + ROOT_PSEUDO_COUNT * (self.kinds[0] + 1)
        return (counts - left_out + ROOT_PSEUDO_COUNT) / total_mass

    def below(
        self,
        nodes: np.ndarray,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Return the probabilities of tokens with ``counts`` in ``nodes``, interpolated with ``parent_probs``.

        The discounted mass is redistributed according to the parent's distribution. With ``left_out=1`` these are
        leave-one-out estimates, each excluding one occurrence of that token in that context.
        """
        totals = self.totals[nodes] - left_out
        discounts = self.discounts[nodes]
        backoff_mass = discounts * (self.kinds[nodes] - left_out * (counts == 1))
        mass = (
            np.maximum(counts - left_out - discounts, 0) + backoff_mass * parent_probs
        )
        return np.where(totals > 0, mass / np.maximum(totals, 1), parent_probs)
