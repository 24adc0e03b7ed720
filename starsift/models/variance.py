"""Variance-based estimates of the shrinkage and the RMSE noise floor, computed before any model is fitted."""

from pyspark.sql import DataFrame

from starsift.functions.expressions import named_exprs
from starsift.models.effects import movie_effect, compute_global_mean
from starsift.operators.joins import TieredLookupJoin, repartition_by_key
from starsift.sources.scratch import materialize
from starsift.sources.tables import RATING_COLUMNS

POOLED_VARIANCE = "try_divide(sum(squares), sum(n - 1))"


def estimate_shrinkage(ratings: DataFrame) -> DataFrame:
    """Estimate a shrinkage ``lam`` for the movie and user ``effect``, from one aggregation each, to centre a sweep on.

    Under a random-effects model, the optimal shrinkage is the within-level variance of ratings divided by the
    between-level variance of true means. The latter is the variance of the observed means minus sampling noise. If it
    is not positive, the levels are indistinguishable and ``lam`` is null.

    As in the model, the user estimate uses the residuals after the movie effect, fitted at its estimated shrinkage.
    """
    movie_stats = materialize(
        _spread(ratings, "movie_id").select("*", *named_exprs(total="n * mean"))
    )
    movie_components = _variance_components(movie_stats, "movie")
    shrinkage = movie_components.first().lam
    n, mu = compute_global_mean(movie_stats)
    if shrinkage is None:
        user_residuals = repartition_by_key(
            ratings.select("user_id", "rating"), "user_id", n
        )
    else:
        movie_join = TieredLookupJoin(
            movie_stats.select(
                "movie_id", "n", movie_effect(mu, shrinkage).alias("coef")
            ),
            "movie_id",
        )
        partially_joined = movie_join.attach_rare(
            ratings.select("user_id", "movie_id", "rating")
        )
        joined = movie_join.attach_common(
            repartition_by_key(partially_joined, "user_id", n, keys_from=ratings)
        )
        user_residuals = joined.select("user_id", *named_exprs(rating="rating - coef"))
    return movie_components.union(
        _variance_components(_spread(user_residuals, "user_id"), "user")
    )


def estimate_noise_floor(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of rating variability in re-rated user-movie pairs, after dropping exact duplicates.

    ``rmse_floor`` is the pooled standard deviation within those pairs. It is a lower bound on the expected RMSE, on
    those pairs, of any model that makes one prediction per pair.
    """
    rerated_pairs = _spread(
        ratings.select(*RATING_COLUMNS).distinct(), "user_id", "movie_id"
    ).filter("n > 1")
    return rerated_pairs.agg(
        *named_exprs(
            n_pairs="count(*)",
            n_ratings="coalesce(sum(n), 0)",
            n_changed="count_if(changed)",
            rmse_floor=f"sqrt({POOLED_VARIANCE})",
        )
    )


def _variance_components(level_stats: DataFrame, effect: str) -> DataFrame:
    components = named_exprs(
        effect=f"'{effect}'",
        n_levels="count(*)",
        within_variance=POOLED_VARIANCE,
        between_variance=f"var_samp(mean) - {POOLED_VARIANCE} * avg(1 / n)",
    )
    lam = named_exprs(
        lam="IF(between_variance > 0, within_variance / between_variance, NULL)"
    )
    return level_stats.agg(*components).select("*", *lam)


def _spread(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return each key's rating count, mean, sum of squared deviations (``squares``) and whether any ratings differ."""
    moments = named_exprs(
        n="count(*)", mean="avg(rating)", squares="var_pop(rating) * count(*)"
    )
    return ratings.groupBy(*keys).agg(
        *moments, *named_exprs(changed="min(rating) < max(rating)")
    )
