"""Grow and score the rare contexts of a suffix tree, which are too numerous to fit on one machine.

A branch is the subtree rooted at a context just outside the trunk. It precedes few tokens, so a single task can load
all of them, count them, evaluate every context in the branch, and then score those same tokens.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import lookup_indices, factorize_keys, mix_hashes
from starsift.llm.contexts import (
    BOUNDARY_TOKEN_HASH,
    ROOT_CONTEXT_HASH,
    Contexts,
    Smoothing,
    split_by_level,
    compute_node_totals,
)
from starsift.llm.trunk import DivergenceTest, estimate_smoothing

# A stored branch has one row per (context, next token) pair.
BRANCH_SCHEMA = pa.schema(
    {
        "depth": pa.int32(),
        "context": pa.int64(),
        "is_state": pa.bool_(),
        "key": pa.int64(),
        "n": pa.int64(),
    }
)


@dataclass(frozen=True)
class Trunk:
    """A task's in-memory view of the frequent contexts."""

    contexts: Contexts
    smoothing: Smoothing
    is_state: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table) -> "Trunk":
        return cls(
            Contexts.from_table(nodes),
            estimate_smoothing(nodes),
            nodes["is_state"].to_numpy(),
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the lookup keys of the next-token counts that a ``BranchBlock`` of these windows needs."""
        return self.contexts.keys(self.contexts.paths(windows), windows[:, 0])


class Layer(NamedTuple):
    """The ``contexts`` at one depth, with the ``keys``, ``counts`` and context indices (``owners``) of next tokens."""

    contexts: np.ndarray
    is_state: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    def smoothing(self) -> Smoothing:
        return Smoothing.estimate(
            *compute_node_totals(self.owners, self.counts, len(self.contexts))
        )

    def only(self, context_mask: np.ndarray) -> "Layer":
        entries = np.flatnonzero(context_mask[self.owners])
        owners = (np.cumsum(context_mask) - 1)[self.owners[entries]]
        return Layer(
            self.contexts[context_mask],
            self.is_state[context_mask],
            self.keys[entries],
            self.counts[entries],
            owners,
        )


def layers_to_rows(layers: list[Layer]) -> pa.Table:
    tables = [BRANCH_SCHEMA.empty_table()]
    for depth, (contexts, is_state, keys, counts, owners) in enumerate(layers, 1):
        depths = np.full(len(keys), depth, np.int32)
        columns = [
            depths,
            contexts[owners].view(np.int64),
            is_state[owners],
            keys.view(np.int64),
            counts,
        ]
        tables.append(pa.table(columns, schema=BRANCH_SCHEMA))
    return pa.concat_tables(tables)


def layers_from_rows(rows: pa.Table, max_depth: int) -> list[Layer]:
    layers = []
    for depth in range(1, max_depth + 1):
        layer_rows = rows.select(BRANCH_SCHEMA.names).filter(
            pc.equal(rows["depth"], depth)
        )
        contexts, owners = factorize_keys(
            layer_rows["context"].to_numpy().view(np.uint64)
        )
        is_state = (
            np.bincount(owners, layer_rows["is_state"].to_numpy(), len(contexts)) > 0
        )
        layers.append(
            Layer(
                contexts,
                is_state,
                layer_rows["key"].to_numpy().view(np.uint64),
                layer_rows["n"].to_numpy(),
                owners,
            )
        )
    return layers


class BranchBlock:
    """The windows of a group of branches, with their tokens' trunk counts fetched through ``lookup_counts``."""

    def __init__(
        self,
        trunk: Trunk,
        windows: np.ndarray,
        lookup_counts: Callable[[np.ndarray], np.ndarray],
    ):
        self._trunk = trunk
        self._windows = windows
        self._tokens = windows[:, 0].copy()
        self._levels = trunk.contexts.paths(windows)
        self._counts = split_by_level(
            lookup_counts(trunk.contexts.keys(self._levels, self._tokens)), self._levels
        )
        self._trunk_depths = np.zeros(len(windows), np.int16)
        for depth, (positions, _) in enumerate(self._levels[1:], 1):
            self._trunk_depths[positions] = depth

    def grow(
        self, train_mask: np.ndarray, divergence_test: DivergenceTest
    ) -> list[Layer]:
        """Learn the states and their suffixes from the windows in ``train_mask``, which must cover whole branches.

        A context seen only once gives its left-out token the same probability as its parent does. It has zero gain, as
        do all its extensions, so these are the only contexts that can be pruned without being evaluated.
        """
        loo_probs, log_probs = self._left_out_in_trunk(train_mask)
        max_state_depths = np.zeros(len(train_mask), np.int16)
        candidate_layers = []

        def evaluate_contexts(
            depth: int, positions: np.ndarray, hashes: np.ndarray
        ) -> np.ndarray:
            contexts, nodes = factorize_keys(hashes)
            is_repeated = np.bincount(nodes) > 1
            selected = np.flatnonzero(is_repeated[nodes])
            positions, nodes, contexts = (
                positions[selected],
                (np.cumsum(is_repeated) - 1)[nodes[selected]],
                contexts[is_repeated],
            )

            keys, entries = factorize_keys(
                mix_hashes(contexts)[nodes] + self._tokens[positions]
            )
            counts = np.bincount(entries)
            owners = np.empty(len(keys), np.int64)
            owners[entries] = nodes
            smoothing = Smoothing.estimate(
                *compute_node_totals(owners, counts, len(contexts))
            )
            loo_probs[positions] = current = smoothing.below(
                nodes, counts[entries], loo_probs[positions], left_out=1
            )
            log_probs[depth][positions] = current = np.log(current)
            gains = np.min(
                [
                    np.bincount(nodes, current - suffix_log_probs[positions])
                    for suffix_log_probs in log_probs[:depth]
                ],
                axis=0,
            )
            is_state = divergence_test(gains, smoothing.totals)
            max_state_depths[positions[is_state[nodes]]] = depth
            candidate_layers.append(
                (Layer(contexts, is_state, keys, counts, owners), positions, nodes)
            )
            return selected

        self._descend(np.flatnonzero(train_mask), evaluate_contexts)
        return [
            layer.only(
                np.bincount(
                    nodes[max_state_depths[positions] >= depth],
                    minlength=len(layer.contexts),
                )
                > 0
            )
            for depth, (layer, positions, nodes) in enumerate(candidate_layers, 1)
        ]

    def score(self, layers: list[Layer]) -> dict[str, np.ndarray]:
        """Return each token's in-vocabulary flag, log10 probabilities at the root and in its state, and state depth.

        The probability in the state is interpolated with those of all its ancestors, whether or not they are states.
        """
        root_probs = self._trunk.smoothing.at_root(self._counts[0])
        running_probs = root_probs.copy()
        state_probs = root_probs.copy()
        depths = np.zeros(len(root_probs), np.int64)

        def update_probs(
            depth: int, positions: np.ndarray, probs: np.ndarray, is_state: np.ndarray
        ) -> None:
            states = np.flatnonzero(is_state)
            (
                running_probs[positions],
                state_probs[positions[states]],
                depths[positions[states]],
            ) = (probs, probs[states], depth)

        def score_layer(
            depth: int, positions: np.ndarray, hashes: np.ndarray
        ) -> np.ndarray:
            layer = layers[depth - 1]
            nodes = lookup_indices(hashes, layer.contexts)
            selected = np.flatnonzero(nodes >= 0)
            positions = positions[selected]
            nodes = nodes[selected].astype(np.int64)
            counts = np.append(layer.counts, 0)[
                lookup_indices(
                    mix_hashes(hashes[selected]) + self._tokens[positions], layer.keys
                )
            ]
            update_probs(
                depth,
                positions,
                layer.smoothing().below(nodes, counts, running_probs[positions]),
                layer.is_state[nodes],
            )
            return selected

        for depth, (positions, nodes) in enumerate(self._levels[1:], 1):
            probs = self._trunk.smoothing.below(
                nodes, self._counts[depth], running_probs[positions]
            )
            update_probs(depth, positions, probs, self._trunk.is_state[nodes])
        self._descend(self._levels[0].positions, score_layer)
        is_known = np.minimum(self._counts[0], 1)
        return {
            "n_known": is_known,
            "base_score": np.log10(root_probs),
            "score": np.log10(state_probs),
            "depth": depths,
        }

    def _left_out_in_trunk(
        self, train_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each training token's leave-one-out probability in its deepest trunk node, and its log per depth."""
        smoothing = self._trunk.smoothing
        loo_probs = np.ones(len(train_mask))
        log_probs = np.zeros(self._windows.shape[::-1])
        for depth, ((positions, nodes), counts) in enumerate(
            zip(self._levels, self._counts)
        ):
            selected = np.flatnonzero(train_mask[positions])
            train_positions = positions[selected]
            nodes = nodes[selected]
            counts = counts[selected]
            probs = (
                smoothing.below(nodes, counts, loo_probs[train_positions], 1)
                if depth
                else smoothing.at_root(counts, 1)
            )
            loo_probs[train_positions], log_probs[depth][train_positions] = (
                probs,
                np.log(probs),
            )
        return loo_probs, log_probs

    def _descend(
        self,
        positions: np.ndarray,
        visit: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    ) -> None:
        """Call ``visit`` at each depth with the positions outside the trunk and their context hashes.

        ``visit`` returns the indices of those that should continue to the next depth.
        """
        hashes = np.array([ROOT_CONTEXT_HASH])
        for depth in range(1, self._windows.shape[1]):
            words = self._windows[:, depth][positions]
            hashes = mix_hashes(hashes) + words
            is_active = self._trunk_depths[positions] >= depth
            outside_trunk = np.flatnonzero(~is_active)
            is_active[
                outside_trunk[
                    visit(depth, positions[outside_trunk], hashes[outside_trunk])
                ]
            ] = True
            remaining = np.flatnonzero(is_active & (words != BOUNDARY_TOKEN_HASH))
            positions = positions[remaining]
            hashes = hashes[remaining]
