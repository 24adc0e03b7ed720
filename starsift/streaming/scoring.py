"""Streaming jobs that use a frozen model to score events, monitor prediction error, and update user effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starsift.functions.expressions import double, named_exprs
from starsift.functions.numbers import on_scale, snap_to_zero
from starsift.models.effects import (
    DEFAULT_SHRINKAGE,
    TARGET_RMSE,
    EffectsModel,
    movie_effect,
    compute_global_mean,
)
from starsift.operators.aggregates import rating_stats
from starsift.operators.joins import lookup_join, prefilter_by_keys
from starsift.sources.incremental import IncrementalTable
from starsift.sources.snapshots import SnapshotDraft, run_stage
from starsift.streaming.feed import FeedJob, received_day
from starsift.streaming.statistics import RUNNING_TOTAL_AGGS


def score_batch(model: EffectsModel, movies: DataFrame, batch: DataFrame) -> DataFrame:
    """Score one micro-batch without shuffling or persisting the model tables or the movies table."""
    return model.narrowed_to(batch).predict(
        batch, prefilter_by_keys(movies, batch, "movie_id"), keys_from=batch
    )


class ScoredEvents(FeedJob):
    """Score every event, including invalid ones, with the model saved at ``model_path``."""

    def __init__(
        self, spark: SparkSession, output: str, model_path: str, movies: DataFrame
    ):
        super().__init__(spark, output)
        self._model = EffectsModel.load(spark, model_path)
        self._movies = movies
        schema = "event_id bigint, user_id bigint, movie_id bigint, rating double, prediction double"
        self._scored = IncrementalTable(spark, f"{output}/scored_events", schema)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_batch(self._model, self._movies, batch)
        self._scored.add(
            scored.select("event_id", "user_id", "movie_id", "rating", "prediction"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._scored.read()


class ErrorMonitor(FeedJob):
    """Track the saved model's RMSE on valid events per UTC arrival day, and flag whether it meets the target."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_path: str,
        movies: DataFrame,
        target_rmse: float = TARGET_RMSE,
    ):
        super().__init__(spark, output)
        self._model = EffectsModel.load(spark, model_path)
        self._movies = movies
        self._target = target_rmse
        self._days = IncrementalTable(
            spark,
            f"{output}/daily_error",
            "received_day date, n bigint, n_missing bigint, squares double",
            ["received_day"],
            {"n": "sum(n)", "n_missing": "sum(n_missing)", "squares": "sum(squares)"},
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(on_scale()).select("*", received_day())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        aggs = named_exprs(
            n="count(*)",
            n_missing="count_if(prediction IS NULL)",
            squares="sum(pow(prediction - rating, 2))",
        )
        self._days.add(
            score_batch(self._model, self._movies, batch)
            .groupBy("received_day")
            .agg(*aggs),
            batch_id,
        )

    def result(self) -> DataFrame:
        daily_rmse = (
            self._days.read()
            .select("*", *named_exprs(rmse="sqrt(try_divide(squares, n - n_missing))"))
            .drop("squares")
        )
        return daily_rmse.select(
            "*", *named_exprs(meets_target=f"rmse < {double(self._target)}")
        )


class UserEffects(FeedJob):
    """Update user effects incrementally, so new users get personalized predictions before the next full fit.

    The global mean and movie effects are fitted on the valid ratings in ``history`` on the first run, and then
    stay frozen. A movie with no history has an effect of zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        shrinkage: float = DEFAULT_SHRINKAGE,
    ):
        super().__init__(spark, output)
        history = history.filter(on_scale())

        def fit_baseline(draft: SnapshotDraft) -> None:
            draft.write(movie_stats=rating_stats(history, "movie_id"))
            draft.info.update(
                mu=compute_global_mean(draft.table("movie_stats"))[1],
                shrinkage=shrinkage,
            )

        baseline = run_stage(spark, f"{output}/frozen", "first start", fit_baseline)
        self._mu = baseline.info["mu"]
        self._shrinkage = baseline.info["shrinkage"]
        b_movie = movie_effect(self._mu, self._shrinkage).alias("b_movie")
        self._movie_effect = baseline.table("movie_stats").select("movie_id", b_movie)

        schema = "user_id bigint, n bigint, n_new bigint, total double"
        self._totals = IncrementalTable(
            spark, f"{output}/user_effects", schema, ["user_id"], RUNNING_TOTAL_AGGS
        )
        if not self._totals.has_base():
            self._totals.seed(self._contribution(history, n_new="0L"))

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(on_scale())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._totals.add(self._contribution(batch, n_new="count(*)"), batch_id)

    def result(self) -> DataFrame:
        b_user = snap_to_zero(expr(f"total / (n + {double(self._shrinkage)})")).alias(
            "b_user"
        )
        return (
            self._totals.read()
            .filter("n_new > 0")
            .select("user_id", "n", "n_new", b_user)
        )

    def _contribution(self, ratings: DataFrame, n_new: str) -> DataFrame:
        projected = ratings.select("user_id", "movie_id", "rating")
        joined = lookup_join(
            projected,
            prefilter_by_keys(self._movie_effect, projected, "movie_id"),
            "movie_id",
        )
        residual_sum = f"sum(rating - {double(self._mu)} - coalesce(b_movie, 0))"
        return joined.groupBy("user_id").agg(
            *named_exprs(n="count(*)", n_new=n_new, total=residual_sum)
        )
