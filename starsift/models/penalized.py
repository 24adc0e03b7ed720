"""Joint ridge regression fit of the movie, user, genres and release-year effects.

The loss is the sum of squared errors plus ``penalty`` times the sum of squared coefficients. The one-pass fit only
approximates its minimum. This fit alternates between the user effect and the three movie-level effects, with two
passes over the ratings per iteration. The ratings are shuffled at most twice in total, to bucket them by each join key.

The stopping criterion is a bound on the optimality gap rather than the change in loss: the loss is strongly convex, so
it exceeds its minimum by at most ``|gradient / 2|^2 / penalty``.
"""

import logging
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame

from starsift.functions.expressions import double, named_exprs
from starsift.models.base import SavedModel
from starsift.models.effects import (
    DEFAULT_SHRINKAGE,
    EffectsModel,
    Shrinkage,
    join_year_table,
    compute_global_mean,
    aggregate_by_movie,
)
from starsift.operators.joins import IterativeLookupJoin, lookup_join
from starsift.sources.scratch import materialize, release
from starsift.sources.sizes import materialize_for_size_check
from starsift.sources.snapshots import SnapshotDraft, Snapshot

logger = logging.getLogger(__name__)

RELATIVE_TOLERANCE = 1e-3
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class JointFit(SavedModel):
    """The fitted model, its loss, and a guaranteed lower bound on the minimum loss."""

    model: EffectsModel
    loss: float
    lower_bound: float
    iterations: int

    def write_to(self, draft: SnapshotDraft) -> None:
        self.model.write_to(draft)
        draft.info.update(
            kind="joint",
            loss=self.loss,
            lower_bound=self.lower_bound,
            iterations=self.iterations,
        )

    @classmethod
    def read_from(cls, snapshot: Snapshot) -> Self:
        info = snapshot.info
        return cls(
            EffectsModel.read_from(snapshot),
            info["loss"],
            info["lower_bound"],
            info["iterations"],
        )


def fit_jointly(
    ratings: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_SHRINKAGE,
    tolerance: float = RELATIVE_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> JointFit:
    """Fit on valid ``ratings``, mean-centred, until the loss is at most ``1 + tolerance`` times its minimum."""
    if penalty <= 0:
        raise ValueError("the loss has a single minimum only with a positive penalty")
    per_movie = aggregate_by_movie(ratings, movies)
    n, mu = compute_global_mean(per_movie)
    centred_ratings = ratings.select(
        "user_id", "movie_id", *named_exprs(centred=f"rating - {double(mu)}")
    )
    lam = double(penalty)

    initial_cols = named_exprs(total=f"total - n * {double(mu)}", b_release_year="0D")
    movie_totals = per_movie.select(
        "movie_id", "genres", "release_year", "n", *initial_cols
    )
    user_effects = None
    with IterativeLookupJoin(
        centred_ratings, "movie_id"
    ) as movie_join, IterativeLookupJoin(centred_ratings, "user_id") as user_join:
        for iteration in range(1, max_iterations + 1):
            movie_effects = _solve_movie_effects(movie_totals, lam)
            prev_user_effects, user_effects = user_effects, materialize(
                _solve_user_effects(movie_join, movie_effects, user_effects, lam)
            )
            release(
                movie_totals,
                per_movie if prev_user_effects is None else prev_user_effects,
            )
            loss, lower_bound = _compute_loss_bounds(movie_effects, user_effects, lam)
            logger.info(
                "iteration %d: loss %.4f, minimum at least %.4f",
                iteration,
                loss,
                lower_bound,
            )
            if loss <= (1 + tolerance) * lower_bound:
                model = EffectsModel(
                    mu,
                    n,
                    Shrinkage.of(penalty),
                    _build_effect_tables(movie_effects, user_effects),
                )
                return JointFit(model, loss, lower_bound, iteration)
            movie_totals = materialize(
                _compute_movie_residuals(user_join, user_effects, movie_effects)
            )
            release(movie_effects)
    raise RuntimeError(f"the joint fit did not converge in {max_iterations} iterations")


def _compute_movie_residuals(
    user_join: IterativeLookupJoin, user_effects: DataFrame, movie_effects: DataFrame
) -> DataFrame:
    """Return each movie's residual ``total`` after the mean and user effect, with its current release-year effect."""
    joined = user_join.join(
        user_effects.select("user_id", "coef"), key_counts=user_effects
    )
    totals = joined.groupBy("movie_id").agg(*named_exprs(total="sum(centred - coef)"))
    return totals.join(movie_effects.drop("b_movie", "b_genres"), "movie_id")


def _solve_movie_effects(movie_totals: DataFrame, lam: str) -> DataFrame:
    """Update the genres and then the release-year effect, each jointly with the nested movie effect, and materialize.

    Solving for a movie's own effect leaves the fraction ``lam / (n + lam)`` of its residual. Moving a constant between
    the genres and release-year effects barely changes the loss, so plain alternation would converge very slowly.
    That ``shift`` is therefore solved for as well.
    """
    weighted = movie_totals.select("*", *named_exprs(share=f"{lam} / (n + {lam})"))
    genres = weighted.groupBy("genres").agg(
        *named_exprs(
            coef=f"sum(share * (total - n * b_release_year)) / (sum(share * n) + {lam})",
            slope=f"sum(share * n) / (sum(share * n) + {lam})",
        )
    )
    unshifted = materialize_for_size_check(genres)
    years = movie_totals.groupBy("release_year").agg(
        *named_exprs(coef="-max(b_release_year)", slope="1D")
    )
    shift = (
        unshifted.drop("genres")
        .union(years.drop("release_year"))
        .selectExpr("sum(coef) / sum(slope)")
        .first()[0]
    )

    genres = unshifted.select(
        "genres", *named_exprs(b_genres=f"coef - slope * {double(shift)}")
    )
    weighted = lookup_join(
        weighted.drop("b_release_year"), genres, "genres", null_safe=True
    )
    years = weighted.groupBy("release_year").agg(
        *named_exprs(
            b_release_year=f"sum(share * (total - n * b_genres)) / (sum(share * n) + {lam})"
        )
    )
    b_movie = named_exprs(
        b_movie=f"(total - n * (b_genres + b_release_year)) / (n + {lam})"
    )
    weighted = join_year_table(weighted, years, "release_year")
    movie_effects = materialize(weighted.select("*", *b_movie).drop("total", "share"))
    release(unshifted)
    return movie_effects


def _solve_user_effects(
    movie_join: IterativeLookupJoin,
    movie_effects: DataFrame,
    prev_user_effects: DataFrame | None,
    lam: str,
) -> DataFrame:
    """Return each user's optimal ``coef`` given the movie-level effects, its ``loss`` term and its update ``step``."""
    offsets = movie_effects.select(
        "movie_id", *named_exprs(offset="b_movie + b_genres + b_release_year")
    )
    joined = movie_join.join(offsets, key_counts=movie_effects)
    residuals = joined.select("user_id", *named_exprs(residual="centred - offset"))
    user_effects = residuals.groupBy("user_id").agg(
        *named_exprs(
            n="count(*)",
            coef=f"sum(residual) / (count(*) + {lam})",
            loss=f"sum(residual * residual) - pow(sum(residual), 2) / (count(*) + {lam})",
        )
    )
    if prev_user_effects is None:
        return user_effects.select("*", *named_exprs(step="coef"))
    prev_coefs = prev_user_effects.select("user_id", *named_exprs(before="coef"))
    return user_effects.join(prev_coefs, "user_id").select(
        *user_effects.columns, *named_exprs(step="coef - before")
    )


def _compute_loss_bounds(
    movie_effects: DataFrame, user_effects: DataFrame, lam: str
) -> tuple[float, float]:
    """Return the current loss and a lower bound on its minimum.

    The bound is evaluated just before the user update. At that point the loss was higher by ``(n + lam) * step^2`` per
    user, and only the user and genres coefficients had a non-zero gradient.
    """
    loss_terms = [
        user_effects.select(
            "loss", *named_exprs(slack=f"(n + {lam}) * step * step * n / {lam}")
        ),
        movie_effects.groupBy("genres").agg(
            *named_exprs(
                loss=f"{lam} * (sum(b_movie * b_movie) + pow(max(b_genres), 2))",
                slack=f"{lam} * pow(sum(b_movie) - max(b_genres), 2)",
            )
        ),
        movie_effects.groupBy("release_year").agg(
            *named_exprs(loss=f"{lam} * pow(max(b_release_year), 2)", slack="0D")
        ),
    ]
    all_terms = reduce(
        DataFrame.union, [term.select("loss", "slack") for term in loss_terms]
    )
    loss, slack = all_terms.selectExpr(
        "coalesce(sum(loss), 0)", "coalesce(sum(slack), 0)"
    ).first()
    return loss, max(loss - slack, 0.0)


def _build_effect_tables(
    movie_effects: DataFrame, user_effects: DataFrame
) -> dict[str, DataFrame]:
    tables = {
        "movie": movie_effects.select("movie_id", "n", *named_exprs(coef="b_movie")),
        "user": user_effects.select("user_id", "n", "coef"),
    }
    for effect in ("genres", "release_year"):
        tables[effect] = movie_effects.groupBy(effect).agg(
            *named_exprs(n="sum(n)", coef=f"max(b_{effect})")
        )
    return tables
