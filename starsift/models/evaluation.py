"""Evaluation metrics for the additive model. ``scored_df`` is ``EffectsModel.predict`` applied to valid ratings."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from starsift.functions.expressions import double, named_exprs, string_array_sql
from starsift.functions.numbers import clip_to_scale, rmse
from starsift.models.effects import EffectsModel
from starsift.operators.splits import coverage_label

# Labels for the six nested models, from the mean-only baseline to all five effects.
NESTED_MODEL_LABELS = (
    "Mean",
    "Movie Effect",
    "Movie and User Effect",
    "Movie, User and Genre Effect",
    "Movie, User, Genre and Release year Effect",
    "Movie, User, Genre, Release year and Rating year Effect",
)

SEGMENTS = ("genres", "release_year", "rating_year")


def overall_error(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the count ``n`` of non-null predictions and their ``rmse``."""
    return scored_df.agg(*named_exprs(n="count(prediction)"), rmse().alias("rmse"))


def nested_model_errors(scored_df: DataFrame, model: EffectsModel) -> DataFrame:
    """Compute the RMSE of each nested model on the same rows. ``step`` k uses the mean and the first k - 1 effects."""
    prediction_sqls = accumulate(
        model.effects,
        lambda acc, effect: f"{acc} + b_{effect}",
        initial=double(model.mu),
    )
    rmse_array = array(
        *[rmse(expr(prediction_sql)) for prediction_sql in prediction_sqls]
    )
    return (
        scored_df.filter("prediction IS NOT NULL")
        .agg(*named_exprs(n="count(*)"), rmse_array.alias("errors"))
        .selectExpr("n", "posexplode(errors) AS (n_effects, rmse)")
        .select(
            *named_exprs(
                step="n_effects + 1",
                model=f"{string_array_sql(NESTED_MODEL_LABELS)}[n_effects]",
            ),
            "n",
            "rmse",
        )
    )


def warm_start_error(scored_df: DataFrame) -> DataFrame:
    """Compute the RMSE on rows with a known user and movie, and count those that still have a null prediction.

    ``rmse_scored`` excludes these ``n_missing`` rows; ``rmse`` is null if there are any.
    """
    return (
        scored_df.filter("b_user IS NOT NULL AND b_movie IS NOT NULL")
        .agg(
            *named_exprs(n="count(*)", n_missing="count_if(prediction IS NULL)"),
            rmse().alias("rmse_scored"),
        )
        .select(
            "n",
            "n_missing",
            *named_exprs(rmse="IF(n_missing = 0, rmse_scored, NULL)"),
            "rmse_scored",
        )
    )


def error_by_coverage(scored_df: DataFrame, model: EffectsModel) -> DataFrame:
    """Compare model and mean-only RMSE for known and cold-start users and movies. Unseen levels contribute 0."""
    return scored_df.groupBy(
        *named_exprs(coverage=coverage_label("b_user IS NULL", "b_movie IS NULL"))
    ).agg(
        *named_exprs(n="count(*)"),
        rmse(expr(double(model.mu))).alias("rmse_mean"),
        rmse(model.fallback_prediction()).alias("rmse"),
    )


def error_by_segment(
    scored_df: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute bias (prediction minus rating), MAE and RMSE for each ``level`` of each ``segment``."""
    level_exprs = named_exprs(**{segment: f"string({segment})" for segment in segments})
    return (
        scored_df.filter("prediction IS NOT NULL")
        .select(*named_exprs(error="prediction - rating"), *level_exprs)
        .unpivot("error", list(segments), "segment", "level")
        .groupBy("segment", "level")
        .agg(
            *named_exprs(
                n="count(*)",
                bias="avg(error)",
                mae="avg(abs(error))",
                rmse="sqrt(avg(error * error))",
            )
        )
    )


def error_by_support(
    df: DataFrame,
    movies: DataFrame,
    unregularized_model: EffectsModel,
    regularized_model: EffectsModel,
) -> DataFrame:
    """Compare the RMSE of two models fitted on the same ratings, by the movie's or user's (``side``) training count.

    ``support`` is that count rounded down to a power of two.
    """
    baseline_df = unregularized_model.predict(df, movies).select(
        *df.columns, *named_exprs(by_plain="prediction")
    )
    support_exprs = {
        side: f"shiftleft(1L, length(bin(n_{side})) - 1)" for side in ("movie", "user")
    }
    return (
        regularized_model.predict(baseline_df, movies, keys_from=df)
        .filter("prediction IS NOT NULL")
        .select("rating", "by_plain", "prediction", *named_exprs(**support_exprs))
        .unpivot(
            ["rating", "by_plain", "prediction"], list(support_exprs), "side", "support"
        )
        .groupBy("side", "support")
        .agg(
            *named_exprs(n="count(*)"),
            rmse("by_plain").alias("rmse_plain"),
            rmse().alias("rmse_shrunk"),
        )
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compute mean prediction, mean rating, and unclipped and clipped RMSE per prediction rounded to ``half_stars``."""
    return (
        scored_df.filter("prediction IS NOT NULL")
        .groupBy(*named_exprs(half_stars="int(floor(2 * prediction + 0.5D))"))
        .agg(
            *named_exprs(
                n="count(*)", avg_prediction="avg(prediction)", avg_rating="avg(rating)"
            ),
            rmse().alias("rmse"),
            rmse(clip_to_scale("prediction")).alias("rmse_clipped"),
        )
    )


def effect_gains(scored_df: DataFrame, model: EffectsModel) -> DataFrame:
    """Estimate each effect's reduction in squared error over the preceding effects, using paired per-row differences.

    ``mse_gain`` is the mean reduction and ``std_error`` its standard error; both are null for fewer than two rows.
    """
    gain_aggs = {}
    residual_sql = f"rating - {double(model.mu)}"
    for effect in model.effects:
        gain_sql = f"b_{effect} * (2 * ({residual_sql}) - b_{effect})"
        gain_aggs[effect] = (
            f"struct(avg({gain_sql}) AS mean, stddev_samp({gain_sql}) AS deviation)"
        )
        residual_sql += f" - b_{effect}"
    estimate_exprs = named_exprs(
        mse_gain="IF(n > 1, gain.mean, NULL)",
        std_error="try_divide(gain.deviation, sqrt(n))",
    )
    return (
        scored_df.filter("prediction IS NOT NULL")
        .agg(*named_exprs(n="count(*)", **gain_aggs))
        .unpivot("n", list(gain_aggs), "effect", "gain")
        .select("effect", "n", *estimate_exprs)
    )
