"""Executor-side aggregation for an ``Experiment``: compute every run's movie and user effects on one user bucket.

Expressing dozens of runs as Spark columns generates methods too large for the JVM to compile, and requires shuffling a
wide per-user table. With the ratings bucketed by user, each run takes only a few array operations.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVIE_ATTRIBUTE_EFFECTS = ("genres", "release_year")
DOWNSTREAM_EFFECTS = (*MOVIE_ATTRIBUTE_EFFECTS, "rating_year")

SCHEMA = """
    split int, effect string, level string, later_effect string, later_level string,
    n_train bigint, n_test bigint, n_cold bigint, residual array<double>, error array<double>, squares array<double>"""


class RunConfig(NamedTuple):
    """The runs to evaluate: each head, a (movie shrinkage, user shrinkage) pair, on each train/test split."""

    train_slices: Sequence[Sequence[int]]
    train_years: Sequence[Sequence[int | None]]
    test_slices: Sequence[int]
    means: Sequence[float]
    heads: Sequence[tuple[float, float]]
    score_unseen: bool


def aggregate_bucket(
    config: RunConfig, rows: pa.Table, lookup_table: pa.Table
) -> pa.Table:
    """Aggregate a bucket into three kinds of rows per split.

    * One row per ``level`` of each downstream effect: the residual sums after the movie and user effects, for training
      ratings (``residual``) and scored ratings (``error``), as arrays with one value per head.
    * One row with a null effect: the sum of squared errors (``squares``).
    * Rows with null arrays: the number of unscored test ratings per ``level`` and ``later_level``, as a negative
      ``n_test``.

    ``lookup_table`` has one row per movie in the bucket. Its rows with a null ``movie_id`` hold the global training
    totals of skewed users, whose ratings span several buckets.
    """
    is_movie = pc.is_valid(lookup_table["movie_id"])
    skewed_users = lookup_table.filter(pc.invert(is_movie))
    bucket = _GroupedBucket(
        config,
        rows,
        lookup_table.filter(is_movie),
        skewed_users if skewed_users.num_rows else None,
    )
    tables = [
        table for split in range(len(config.means)) for table in bucket.totals(split)
    ]
    # Workers are reused across buckets, and Arrow's memory pool would otherwise retain the freed memory.
    del bucket
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


class _Groups(NamedTuple):
    """A dictionary-encoded grouping of the bucket's rows: the group index of each row and the key of each group."""

    of_row: np.ndarray
    values: pa.Array

    @classmethod
    def by(cls, column: pa.Array) -> "_Groups":
        encoded = column.dictionary_encode(null_encoding="encode")
        return cls(encoded.indices.to_numpy().astype(np.int64), encoded.dictionary)

    def among(self, rows: np.ndarray) -> "_Groups":
        return _Groups(self.of_row[rows], self.values)

    def add_up(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return the sum of ``weights`` per group, or the row count if no weights are given."""
        return np.bincount(self.of_row, weights, len(self.values)).astype(
            np.int64 if weights is None else float
        )


class _GroupedBucket:
    """A bucket's rows with precomputed groupings that are reused across runs."""

    def __init__(
        self,
        config: RunConfig,
        rows: pa.Table,
        movies: pa.Table,
        skewed_users: pa.Table | None,
    ):
        self.runs, self.heavy_users = config, skewed_users
        self.rating = rows["rating"].to_numpy()
        self.slice = rows["slice"].to_numpy()
        self.movie = pc.index_in(rows["movie_id"], movies["movie_id"]).to_numpy()
        self.slice_totals = (
            pc.list_flatten(movies["movie_totals"]).to_numpy().reshape(-1, 3)
        )
        n_slices = pc.list_value_length(movies["movie_totals"]).to_numpy() // 3
        self.slice_movies = _Groups(
            np.arange(len(movies)).repeat(n_slices), movies["movie_id"]
        )
        self.users = _Groups.by(rows["user_id"].combine_chunks())
        self.levels = {
            effect: _Groups.by(movies[effect].combine_chunks()).among(self.movie)
            for effect in MOVIE_ATTRIBUTE_EFFECTS
        }
        self.levels["rating_year"] = _Groups.by(rows["rating_year"].combine_chunks())
        self.names = {
            effect: groups.values.cast(pa.string())
            for effect, groups in self.levels.items()
        }

    def totals(self, split: int) -> Iterator[pa.Table]:
        train_idx = np.flatnonzero(np.isin(self.slice, self.runs.train_slices[split]))
        test_idx = np.flatnonzero(self.slice == self.runs.test_slices[split])
        user_counts = self._completed(
            self.users.among(train_idx).add_up(), "n", split, head=0
        )
        movie_counts, movie_sums = self._movie_totals(split)
        warm_idx = self._with_known_levels(test_idx, split, movie_counts, user_counts)
        scored_idx = test_idx if self.runs.score_unseen else warm_idx
        yield from self._unscored_pairs(
            split, np.setdiff1d(test_idx, scored_idx, assume_unique=True)
        )

        train_groups = {
            effect: groups.among(train_idx) for effect, groups in self.levels.items()
        }
        scored_groups = {
            effect: groups.among(scored_idx) for effect, groups in self.levels.items()
        }
        shapes = {
            effect: (2, len(names), len(self.runs.heads))
            for effect, names in self.names.items()
        }
        sums = {effect: np.empty(shape) for effect, shape in shapes.items()}
        sse_by_head = []
        for head, residuals in enumerate(
            self._unexplained(split, train_idx, movie_counts, movie_sums, user_counts)
        ):
            train_residuals = residuals[train_idx]
            test_errors = residuals[scored_idx]
            sse_by_head.append(test_errors @ test_errors)
            for effect, (residual_sums, error_sums) in sums.items():
                residual_sums[:, head], error_sums[:, head] = train_groups[
                    effect
                ].add_up(train_residuals), scored_groups[effect].add_up(test_errors)

        yield _build_totals_table(
            split,
            n_test=[len(scored_idx)],
            n_cold=[len(scored_idx) - len(warm_idx)],
            squares=_to_list_array(np.array([sse_by_head])),
        )
        for effect, (residual_sums, error_sums) in sums.items():
            counts = {
                "n_train": train_groups[effect].add_up(),
                "n_test": scored_groups[effect].add_up(),
            }
            arrays = {
                "residual": _to_list_array(residual_sums),
                "error": _to_list_array(error_sums),
            }
            yield _build_totals_table(
                split, effect, level=self.names[effect], **counts, **arrays
            ).filter(sum(counts.values()) > 0)

    def _movie_totals(self, split: int) -> list[np.ndarray]:
        """Return the count and sum of each movie's training ratings across all buckets."""
        slices, *totals = self.slice_totals.T
        is_train = np.isin(slices, self.runs.train_slices[split])
        return [self.slice_movies.add_up(values * is_train) for values in totals]

    def _with_known_levels(
        self,
        rows: np.ndarray,
        split: int,
        movie_counts: np.ndarray,
        user_counts: np.ndarray,
    ) -> np.ndarray:
        """Filter to rows whose user, movie and (unless ``score_unseen`` is set) rating year appear in training."""
        years = self.levels["rating_year"]
        is_known_year = np.array(
            [year in self.runs.train_years[split] for year in years.values.to_pylist()]
        )
        is_warm = (movie_counts[self.movie[rows]] > 0) & (
            user_counts[self.users.of_row[rows]] > 0
        )
        return rows[
            is_warm & (is_known_year[years.of_row[rows]] | self.runs.score_unseen)
        ]

    def _unexplained(
        self,
        split: int,
        train_idx: np.ndarray,
        movie_counts: np.ndarray,
        movie_sums: np.ndarray,
        user_counts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each head's residuals: rating minus the mean and the movie and user effects (0 if not in training)."""
        mu = self.runs.means[split]
        train_users = self.users.among(train_idx)
        movie_residual_sums = movie_sums - movie_counts * mu
        centred = self.rating - mu
        movie_counts = np.maximum(movie_counts, 1.0)
        user_counts = np.maximum(user_counts, 1.0)
        for head, (movie_shrinkage, user_shrinkage) in enumerate(self.runs.heads):
            residuals = (
                centred
                - (movie_residual_sums / (movie_counts + movie_shrinkage))[self.movie]
            )
            user_residual_sums = self._completed(
                train_users.add_up(residuals[train_idx]), "total", split, head
            )
            residuals -= (user_residual_sums / (user_counts + user_shrinkage))[
                self.users.of_row
            ]
            yield residuals

    def _completed(
        self, local_totals: np.ndarray, column: str, split: int, head: int
    ) -> np.ndarray:
        """Return this bucket's per-user totals, substituting the global totals for skewed users."""
        if self.heavy_users is None:
            return local_totals
        skewed_users = self.heavy_users.filter(
            (pc.field("split") == split) & (pc.field("head") == head)
        )
        global_totals = skewed_users[column].take(
            pc.index_in(self.users.values, skewed_users["user_id"])
        )
        return pc.coalesce(global_totals, pa.array(local_totals)).to_numpy()

    def _unscored_pairs(
        self, split: int, unscored_idx: np.ndarray
    ) -> Iterator[pa.Table]:
        for (effect, groups), (later_effect, later_groups) in combinations(
            self.levels.items(), 2
        ):
            n_later_levels = len(later_groups.values)
            pair_keys, counts = np.unique(
                groups.of_row[unscored_idx] * n_later_levels
                + later_groups.of_row[unscored_idx],
                return_counts=True,
            )
            level_idx, later_level_idx = np.divmod(pair_keys, n_later_levels)
            levels = {
                "level": self.names[effect].take(level_idx),
                "later_level": self.names[later_effect].take(later_level_idx),
            }
            yield _build_totals_table(
                split, effect, later_effect, n_test=-counts, **levels
            )


def _to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a matrix with one column per head to an Arrow list array."""
    return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _build_totals_table(
    split: int, effect: str | None = None, later_effect: str | None = None, **columns
) -> pa.Table:
    """Build a table from ``columns``, adding the other arguments as constant columns."""
    constants = {
        "split": pa.scalar(split, pa.int32()),
        "effect": pa.scalar(effect, pa.string()),
        "later_effect": pa.scalar(later_effect, pa.string()),
    }
    return pa.table(
        {
            name: pa.repeat(value, len(columns["n_test"]))
            for name, value in constants.items()
        }
        | columns
    )
