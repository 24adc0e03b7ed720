"""The additive rating model: ``mu + b_movie + b_user + b_genres + b_release_year + b_rating_year``.

Each effect is fitted once, in that order, on the residuals of the preceding effects::

    b(level) = sum(rating - mu - preceding effects) / (row count of the level + shrinkage)

Shrinkage regularizes levels with few ratings towards zero. A null value, such as the genres of a movie missing from
the catalogue, is treated as its own level.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, when

from starsift.functions.expressions import double, named_exprs, quoted
from starsift.functions.numbers import snap_to_zero
from starsift.models.base import SavedModel
from starsift.operators.aggregates import rating_stats
from starsift.operators.features import select_movie_features, with_rating_year
from starsift.operators.joins import (
    TieredLookupJoin,
    equi_join,
    repartition_by_key,
    prevent_unsafe_broadcast,
    lookup_join,
    lookup_join_all,
    prefilter_by_keys,
    find_skewed_keys,
)
from starsift.session import get_uncapped_task_count
from starsift.sources.scratch import (
    materialize,
    materialize_bucketed_partitions,
    materialize_partitions,
    release,
)
from starsift.sources.sizes import materialize_for_size_check
from starsift.sources.snapshots import SnapshotDraft, Snapshot
from starsift.sources.tables import RATING_COLUMNS

# Maps each effect to its level column, in fitting order.
LEVEL_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "release_year": "release_year",
    "rating_year": "rating_year",
}
EFFECTS = tuple(LEVEL_COLUMNS)
CELL_KEYS = ("genres", "release_year", "rating_year")

# The shrinkage used without tuning, and the RMSE that a model should stay below.
DEFAULT_SHRINKAGE = 4.8
TARGET_RMSE = 0.8649


class Shrinkage(NamedTuple):
    """Regularization strength per effect. Zero gives unregularized means, and infinity disables the effect."""

    movie: float
    user: float
    genres: float
    release_year: float
    rating_year: float

    @classmethod
    def of(cls, value: "float | Shrinkage") -> "Shrinkage":
        """Validate ``value`` and return it as a ``Shrinkage``. A scalar applies to all five effects."""
        shrinkage = (
            value if isinstance(value, cls) else cls(*[float(value)] * len(EFFECTS))
        )
        if not all(strength >= 0 for strength in shrinkage):
            raise ValueError(f"shrinkage must not be negative: {value}")
        return shrinkage


@dataclass(frozen=True)
class EffectsModel(SavedModel):
    """A fitted model: the mean ``mu`` of ``n`` training ratings, and per effect a table of level, ``n``, ``coef``."""

    mu: float | None
    n: int
    shrinkage: Shrinkage
    effects: Mapping[str, DataFrame]

    def predict(
        self, df: DataFrame, movies: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Score a DataFrame with ``user_id``, ``movie_id`` and ``ts`` columns.

        Adds the level columns, the ``prediction``, and each effect's contribution ``b_<effect>`` and training row count
        ``n_<effect>`` (both null for levels unseen in training). The prediction is not clipped to the rating scale, and
        is null if any contribution is null. See ``lookup_join`` for ``keys_from``.

        User effects are joined first, so genre strings and the other four effects are added after the last shuffle.
        For a large catalogue, the most-rated movies are still broadcast and only the remaining rows are shuffled. This
        materializes a movie table and reads ``df`` twice; with ``keys_from``, all rows are shuffled instead.
        """
        keys_from, count_col = (
            (df, "n_movie") if keys_from is None else (keys_from, None)
        )
        scored_df = lookup_join(
            with_rating_year(df),
            self.contributions("user"),
            "user_id",
            keys_from=keys_from,
        )
        scored_df = lookup_join_all(
            scored_df,
            [select_movie_features(movies), self.contributions("movie")],
            "movie_id",
            keys_from,
            count_col,
        )
        scored_df = self.attach_year_effect(self.attach_attribute_effects(scored_df))
        prediction_sql = " + ".join(
            [double(self.mu), *[f"b_{effect}" for effect in self.effects]]
        )
        other_cols = [
            quoted(name)
            for name in scored_df.columns
            if name not in ("user_id", "n_user", "b_user")
        ]
        return scored_df.select(
            "user_id",
            *other_cols,
            "n_user",
            "b_user",
            *named_exprs(prediction=prediction_sql),
        )

    def residuals(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Materialize the mean ``residual`` per user and movie. ``ratings`` must be the model's training data."""
        movie_effects_df = self.movie_side(movies)
        movie_bias_df = movie_effects_df.select(
            "movie_id",
            *named_exprs(n="n_movie", appeal="b_movie + b_genres + b_release_year"),
        )
        movie_join = TieredLookupJoin(movie_bias_df, "movie_id")
        df = movie_join.attach_rare(
            with_rating_year(ratings.select(*RATING_COLUMNS)).drop("ts")
        )
        df = self.attach_year_effect(
            movie_join.attach_common(
                repartition_by_key(df, "user_id", self.n, keys_from=ratings)
            )
        )
        df = lookup_join(
            df, self.contributions("user"), "user_id", key_counts=self.effects["user"]
        )
        other_effect_cols = [
            f"b_{effect}"
            for effect in ("user", "rating_year")
            if effect in self.effects
        ]
        agg_exprs = named_exprs(
            residual=f"avg(rating - ({' + '.join([double(self.mu), 'appeal', *other_effect_cols])}))"
        )
        residuals_df = materialize(df.groupBy("user_id", "movie_id").agg(*agg_exprs))
        release(movie_effects_df)
        return residuals_df

    def movie_side(self, movies: DataFrame) -> DataFrame:
        """Materialize each fitted movie's ``n_movie``, ``release_year`` and three movie-level contributions."""
        fitted_movies_df = self.contributions("movie").join(
            prevent_unsafe_broadcast(select_movie_features(movies)), "movie_id", "left"
        )
        return materialize(
            self.attach_attribute_effects(fitted_movies_df).drop(
                "genres", "n_genres", "n_release_year"
            )
        )

    def fallback_prediction(self) -> Column:
        """Return a prediction expression over the output of ``predict`` in which unseen levels contribute 0."""
        return expr(
            " + ".join(
                [
                    double(self.mu),
                    *[f"coalesce(b_{effect}, 0)" for effect in self.effects],
                ]
            )
        )

    def attach_attribute_effects(self, df: DataFrame) -> DataFrame:
        """Join the ``genres`` and ``release_year`` contributions onto ``df``."""
        df = lookup_join(df, self.contributions("genres"), "genres", null_safe=True)
        return join_year_table(df, self.contributions("release_year"), "release_year")

    def attach_year_effect(self, df: DataFrame) -> DataFrame:
        """Join the ``rating_year`` contribution onto ``df``, if the model has that effect."""
        if "rating_year" not in self.effects:
            return df
        return join_year_table(df, self.contributions("rating_year"), "rating_year")

    def contributions(self, effect: str) -> DataFrame:
        """Return an effect's table with its columns renamed to match the output of ``predict``."""
        return _rename_effect_columns(self.effects[effect], effect)

    def narrowed_to(self, df: DataFrame) -> Self:
        """Prefilter the model to the keys of a small ``df``, so its large tables are scanned but not shuffled."""
        filtered_effects = {
            name: prefilter_by_keys(self.effects[name], df, LEVEL_COLUMNS[name])
            for name in ("movie", "user")
        }
        return replace(self, effects={**self.effects, **filtered_effects})

    def coefficients(self, *, with_mu: bool = True) -> DataFrame:
        """Return all coefficients as one table of ``effect``, ``level`` (as a string), ``n`` and ``coef``."""
        return self._stacked(self.effects, {"coef": self.mu}, with_mu=with_mu)

    def compared_with(self, old_model: Self) -> DataFrame:
        """Return ``coefficients`` with an ``old_coef`` column from ``old_model``, null for levels that it lacks.

        Each effect is joined separately, so ids are shuffled as numbers and without the effect name.
        """
        joined_dfs = {}
        for effect, effect_df in self.effects.items():
            level_col = LEVEL_COLUMNS[effect]
            old_df = old_model.effects.get(effect, effect_df.limit(0)).select(
                level_col, *named_exprs(old_coef="coef")
            )
            joined_dfs[effect] = equi_join(
                effect_df,
                prevent_unsafe_broadcast(old_df),
                level_col,
                "left",
                null_safe=True,
            )
        return self._stacked(
            joined_dfs, {"coef": self.mu, "old_coef": old_model.mu}, with_mu=True
        )

    def _stacked(
        self,
        effects: Mapping[str, DataFrame],
        mu_by_col: Mapping[str, float | None],
        with_mu: bool,
    ) -> DataFrame:
        """Union the ``effects`` tables. ``mu_by_col`` maps each coefficient column to its model's global mean."""
        dfs = [
            effect_df.selectExpr(
                f"'{effect}' AS effect",
                f"string({LEVEL_COLUMNS[effect]}) AS level",
                "n",
                *mu_by_col,
            )
            for effect, effect_df in effects.items()
        ]
        if with_mu:
            means_sql = ", ".join(map(double, mu_by_col.values()))
            dfs.append(
                dfs[0].sparkSession.sql(
                    f"SELECT 'mu', string(NULL), {self.n}L, {means_sql}"
                )
            )
        return reduce(DataFrame.union, dfs).withColumns(
            {name: snap_to_zero(name) for name in mu_by_col}
        )

    def write_to(self, draft: SnapshotDraft) -> None:
        draft.write(
            **{
                f"{effect}_effect": effect_df
                for effect, effect_df in self.effects.items()
            }
        )
        draft.info.update(
            kind="effects",
            mu=self.mu,
            n=self.n,
            shrinkage=self.shrinkage,
            effects=list(self.effects),
        )

    @classmethod
    def read_from(cls, snapshot: Snapshot) -> Self:
        effects = {
            effect: snapshot.table(f"{effect}_effect")
            for effect in snapshot.info["effects"]
        }
        return cls(
            snapshot.info["mu"],
            snapshot.info["n"],
            Shrinkage(*snapshot.info["shrinkage"]),
            effects,
        )


def fit_effects(
    ratings: DataFrame,
    movies: DataFrame,
    shrinkage: float | Shrinkage = DEFAULT_SHRINKAGE,
    mu: float | None = None,
) -> EffectsModel:
    """Fit the model on valid ``ratings``, centred on ``mu`` if given and on their global mean otherwise.

    All five effects are fitted in two passes. The first aggregates ratings by movie. The second shuffles them by user,
    fits the user effect, and sums the residuals per (genres, release year, rating year) cell. The last three effects
    are computed from those cell aggregates.
    """
    return fit_effects_batch(ratings, movies, [shrinkage], mu)[0]


def fit_effects_batch(
    ratings: DataFrame,
    movies: DataFrame,
    shrinkages: Sequence[float | Shrinkage],
    mu: float | None = None,
) -> list[EffectsModel]:
    """Fit one model for each of a small number of ``shrinkages``, sharing the two passes of ``fit_effects``."""
    shrinkages = [Shrinkage.of(shrinkage) for shrinkage in shrinkages]
    movie_stats_df = aggregate_by_movie(ratings, movies)
    n_ratings, global_mean = compute_global_mean(movie_stats_df)
    mu = global_mean if mu is None else mu
    users_df, cells_df = _run_user_pass(
        ratings, movie_stats_df, n_ratings, mu, shrinkages
    )

    models = []
    for i, shrinkage in enumerate(shrinkages):
        movie_effect_df = movie_stats_df.select(
            "movie_id", "n", movie_effect(mu, shrinkage.movie).alias("coef")
        )
        user_effect_df = users_df.select("user_id", "n", *named_exprs(coef=f"fit_{i}"))
        cell_effect_dfs = _fit_cell_effects(
            cells_df.select(*CELL_KEYS, "n", *named_exprs(total=f"fit_{i}")), shrinkage
        )
        models.append(
            EffectsModel(
                mu,
                n_ratings,
                shrinkage,
                dict(zip(EFFECTS, [movie_effect_df, user_effect_df, *cell_effect_dfs])),
            )
        )
    return models


def aggregate_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Materialize each rated movie's rating count ``n``, rating sum ``total``, genres and release year.

    The mean rating is dropped because it compresses poorly, and the table's size limits how many movies are broadcast.
    """
    totals_df = rating_stats(ratings, "movie_id").drop("avg_rating")
    return materialize(
        totals_df.join(
            prevent_unsafe_broadcast(select_movie_features(movies)), "movie_id", "left"
        )
    )


def compute_global_mean(stats_df: DataFrame) -> tuple[int, float | None]:
    """Return the overall rating count and mean from a ``rating_stats`` table."""
    return tuple(
        stats_df.selectExpr("coalesce(sum(n), 0)", "sum(total) / sum(n)").first()
    )


def movie_effect(mu: float | None, shrinkage: float) -> Column:
    """Return an expression over per-movie ``rating_stats`` for the movie's regularized deviation from ``mu``."""
    return expr(f"(total - n * {double(mu)}) / (n + {double(shrinkage)})")


def join_year_table(df: DataFrame, lookup_df: DataFrame, year_col: str) -> DataFrame:
    """Left-join a lookup table with one row per year. It is always broadcast, since years have at most four digits."""
    return equi_join(df, broadcast(lookup_df), year_col, "left", null_safe=True)


def _run_user_pass(
    ratings: DataFrame,
    movie_stats_df: DataFrame,
    n_ratings: int,
    mu: float | None,
    shrinkages: Sequence[Shrinkage],
) -> list[DataFrame]:
    """Materialize per-user effects and per-cell residual sums, each with ``n`` and one ``fit_<i>`` per shrinkage.

    User effects are computed with a window function. Only skewed users, too large for one task, are aggregated and
    joined back instead. Each task writes its users and its partial cell aggregates without a shuffle. Task and cell
    counts both grow with the data, so the partial aggregates of many tasks are combined before they are shuffled. With
    more tasks than cores, each task's users are written as a bucket, so that scoring can also avoid shuffling them.
    """
    movie_join = TieredLookupJoin(movie_stats_df, "movie_id")
    df = with_rating_year(ratings.select(*RATING_COLUMNS)).drop("ts")
    residual_exprs = {
        f"left_{i}": col("rating") - mu - movie_effect(mu, shrinkage.movie)
        for i, shrinkage in enumerate(shrinkages)
    }
    user_aggs = {
        "n_user": count("*"),
        **{f"user_{name}": F.sum(name) for name in residual_exprs},
    }

    def with_residuals(input_df: DataFrame, *extra_cols: str) -> DataFrame:
        return (
            movie_join.attach_common(input_df)
            .withColumns(residual_exprs)
            .select("user_id", *extra_cols, *CELL_KEYS, *residual_exprs)
        )

    aggregated_dfs = []
    if (skewed_keys := find_skewed_keys(df, "user_id", n_ratings)) is not None:
        skewed_df = with_residuals(
            movie_join.attach_rare(lookup_join(df, skewed_keys, "user_id", "left_semi"))
        )
        skewed_df = lookup_join(
            skewed_df,
            materialize(skewed_df.groupBy("user_id").agg(*_alias_columns(user_aggs))),
            "user_id",
        )
        aggregated_dfs.append(_aggregate_users_and_cells(skewed_df, shrinkages))
        df = lookup_join(df, skewed_keys, "user_id", "left_anti")
    n_tasks = get_uncapped_task_count(ratings.sparkSession, n_ratings)
    with_task_df = movie_join.attach_rare(df).select(
        "*", *named_exprs(task=f"int(pmod(hash(user_id), {n_tasks}))")
    )
    partitioned_df = with_residuals(
        with_task_df.repartitionById(n_tasks, "task"), "task"
    )
    window_aggs = {
        name: agg.over(Window.partitionBy("user_id", "task"))
        for name, agg in user_aggs.items()
    }
    aggregated_dfs.append(
        _aggregate_users_and_cells(
            partitioned_df.withColumns(window_aggs), shrinkages, "task"
        )
    )

    fitted_df = reduce(DataFrame.unionByName, aggregated_dfs)
    if n_tasks > ratings.sparkSession.sparkContext.defaultParallelism:
        users_df, partial_cells_df = materialize_bucketed_partitions(
            fitted_df, "is_cell", [0, 1], "user_id", n_tasks
        )
    else:
        users_df, partial_cells_df = materialize_partitions(
            fitted_df, "is_cell", [0, 1]
        )
    cell_aggs = {
        name: F.sum(name)
        for name in partial_cells_df.columns
        if name not in ("user_id", *CELL_KEYS)
    }
    return [
        users_df,
        materialize(
            partial_cells_df.groupBy(*CELL_KEYS).agg(*_alias_columns(cell_aggs))
        ),
    ]


def _aggregate_users_and_cells(
    df: DataFrame, shrinkages: Sequence[Shrinkage], *partition_cols: str
) -> DataFrame:
    """Aggregate ratings with user totals into one row per user and one row per cell and ``partition_cols`` value.

    Unlike grouping sets, ``explode`` preserves partitioning, so input partitioned by ``partition_cols`` is not shuffled.
    """
    fit_exprs = {}
    for i, shrinkage in enumerate(shrinkages):
        user_effect_sql = f"user_left_{i} / (n_user + {double(shrinkage.user)})"
        fit_exprs[f"fit_{i}"] = (
            f"IF(is_cell = 0, max({user_effect_sql}), sum(left_{i} - {user_effect_sql}) FILTER (WHERE has_user))"
        )
    group_keys = {
        name: when(col("is_cell") == int(name in CELL_KEYS), col(name))
        for name in ("user_id", *CELL_KEYS)
    }
    exploded_df = df.select(
        "*",
        *named_exprs(has_user="user_id IS NOT NULL", is_cell="explode(array(0, 1))"),
    ).withColumns(group_keys)
    return (
        exploded_df.groupBy(*partition_cols, "is_cell", *group_keys)
        .agg(*named_exprs(n="count(*)", **fit_exprs))
        .drop(*partition_cols)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _fit_cell_effects(cells_df: DataFrame, shrinkage: Shrinkage) -> list[DataFrame]:
    """Fit the last three effects from each cell's rating count ``n`` and residual sum ``total``."""
    genres_df = materialize_for_size_check(
        _fit_effect_table(cells_df, "genres", shrinkage.genres)
    )
    cells_df = lookup_join(
        cells_df, _rename_effect_columns(genres_df, "genres"), "genres", null_safe=True
    )
    cells_df = _subtract_effect(cells_df, "genres", "release_year", "rating_year")

    release_year_df = _fit_effect_table(
        cells_df, "release_year", shrinkage.release_year
    )
    cells_df = join_year_table(
        cells_df,
        _rename_effect_columns(release_year_df, "release_year"),
        "release_year",
    )
    rating_year_df = _fit_effect_table(
        _subtract_effect(cells_df, "release_year", "rating_year"),
        "rating_year",
        shrinkage.rating_year,
    )
    return [genres_df, release_year_df, rating_year_df]


def _fit_effect_table(
    residuals_df: DataFrame, level_col: str, shrinkage: float
) -> DataFrame:
    """Fit one effect from pre-aggregated rows with a rating count ``n`` and a residual sum ``total``."""
    return residuals_df.groupBy(level_col).agg(
        *named_exprs(n="sum(n)", coef=f"sum(total) / (sum(n) + {double(shrinkage)})")
    )


def _subtract_effect(
    residuals_df: DataFrame, effect: str, *group_cols: str
) -> DataFrame:
    return residuals_df.groupBy(*group_cols).agg(
        *named_exprs(n="sum(n)", total=f"sum(total - n * b_{effect})")
    )


def _rename_effect_columns(effect_df: DataFrame, effect: str) -> DataFrame:
    return effect_df.withColumnsRenamed({"n": f"n_{effect}", "coef": f"b_{effect}"})
