"""Streaming jobs that incrementally maintain rating counts, means, weekly rankings and latest ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, unix_seconds, when

from starsift.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds_to_utc_date,
    week_start,
)
from starsift.functions.expressions import named_exprs
from starsift.functions.numbers import on_scale
from starsift.operators.aggregates import STAT_COLUMNS, rating_stats
from starsift.operators.joins import prefilter_by_keys
from starsift.operators.ranking import TOP_K, top_k_per_group
from starsift.operators.upserts import CLAIM, CLAIM_TYPE, PAIR
from starsift.session import run_concurrently
from starsift.sources.incremental import IncrementalTable
from starsift.sources.snapshots import find_snapshot, publish
from starsift.sources.tables import FEED_SCHEMA, empty_table
from starsift.streaming.feed import FeedJob

ALLOWED_LATENESS_SECONDS = 7 * SECONDS_PER_DAY

WEEK_MOVIE_KEYS = ["week_start", "movie_id"]

# Totals are partitioned by these expressions, so a batch reads only the days or weeks that it updates.
RATING_DAY_NUMBER = "unix_date(rating_day)"
WEEK_NUMBER = "unix_date(week_start)"

# Events whose event and arrival times differ by more than the threshold are outliers, and go in coarser partitions.
OUTLIER_THRESHOLD_SECONDS = 28 * SECONDS_PER_DAY
PARTITION_SPAN_DAYS = 7 * 256

RUNNING_TOTAL_AGGS = {"n": "sum(n)", "n_new": "sum(n_new)", "total": "sum(total)"}


class MovieStats(FeedJob):
    """Maintain each movie's count and mean of valid ratings across ``history`` and the feed (counted in ``n_new``)."""

    def __init__(self, spark: SparkSession, output: str, history: DataFrame):
        super().__init__(spark, output)
        schema = "movie_id bigint, n bigint, n_new bigint, total double"
        self._totals = IncrementalTable(
            spark, f"{output}/movie_stats", schema, ["movie_id"], RUNNING_TOTAL_AGGS
        )
        self._totals.seed(self._contribution(history.filter(on_scale()), n_new="0L"))

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(on_scale())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._totals.add(self._contribution(batch, n_new="n"), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read().select(
            "movie_id", "n", "n_new", *named_exprs(avg_rating="total / n")
        )

    @staticmethod
    def _contribution(ratings: DataFrame, n_new: str) -> DataFrame:
        return rating_stats(ratings, "movie_id").select(
            "movie_id", "n", *named_exprs(n_new=n_new), "total"
        )


class DailyRatings(FeedJob):
    """Maintain the rating count, distinct user count and mean rating per UTC day of event time.

    An event is accepted if it is valid and arrived 0 to ``allowed_lateness`` seconds after its event time. Lateness is
    checked per event instead of with a watermark, so one future timestamp cannot cause other events to be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        allowed_lateness: int = ALLOWED_LATENESS_SECONDS,
    ):
        super().__init__(spark, output)
        self._allowed_delay = allowed_lateness
        self._rejected = IncrementalTable(
            spark, f"{output}/rejected_events", f"{FEED_SCHEMA}, reason string"
        )
        self._raters = IncrementalTable(
            spark,
            f"{output}/daily_raters",
            "rating_day date, user_id bigint, n bigint, total double",
            ["rating_day", "user_id"],
            {"n": "sum(n)", "total": "sum(total)"},
            partition_by=RATING_DAY_NUMBER,
        )
        # A day's count increases with every update, so the row with the highest count is the latest.
        self._days = IncrementalTable(
            spark,
            f"{output}/daily_ratings",
            "rating_day date, n bigint, n_users bigint, avg_rating double",
            ["rating_day"],
            {
                "n": "max(n)",
                "n_users": "max(n_users)",
                "avg_rating": "max_by(avg_rating, n)",
            },
        )

    def transform(self, events: DataFrame) -> DataFrame:
        delay = unix_seconds("received_at") - col("ts")
        rejection_reason = (
            when(~coalesce(on_scale(), lit(False)), "bad_rating")
            .when(delay.isNull(), "no_time")
            .when(delay < 0, "future_time")
            .when(delay > self._allowed_delay, "too_late")
        )
        return events.withColumn("reason", rejection_reason)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        accepted = batch.filter("reason IS NULL").withColumn(
            "rating_day", epoch_seconds_to_utc_date("ts")
        )
        days, _, _ = run_concurrently(
            self.spark,
            [
                lambda: _collect_distinct_periods(accepted, RATING_DAY_NUMBER),
                lambda: self._raters.add(
                    rating_stats(accepted, "rating_day", "user_id").drop("avg_rating"),
                    batch_id,
                ),
                lambda: self._rejected.add(
                    batch.filter("reason IS NOT NULL"), batch_id
                ),
            ],
        )
        if days:
            user_totals = self._raters.read(partitions=days).filter(
                expr(RATING_DAY_NUMBER).isin(days)
            )
            aggs = named_exprs(
                n="sum(n)", n_users="count(*)", avg_rating="sum(total) / sum(n)"
            )
            self._days.add(user_totals.groupBy("rating_day").agg(*aggs), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()

    def rejected(self) -> DataFrame:
        """Return the rejected events with their rejection ``reason``."""
        return self._rejected.read()


class WeeklyTopMovies(FeedJob):
    """Maintain each week's ``k`` most-rated movies, with no cutoff for late events.

    Weeks are never finalized, so totals are stored per week and movie. Counts only increase, so the new ranking
    depends only on the previous ranking and the totals that the batch updated.

    Clock skew spreads a few events over hundreds of weeks. Totals for these outliers go in a separate, coarsely
    partitioned table to avoid writing a small file per week in each batch. A week's total is the sum of both tables.
    """

    def __init__(
        self, spark: SparkSession, output: str, movies: DataFrame, k: int = TOP_K
    ):
        super().__init__(spark, output)
        self._titles = movies.select("movie_id", "title")
        self._k = k
        self._charts_path = f"{output}/weekly_charts"
        make_table = partial(
            IncrementalTable,
            schema="week_start date, movie_id bigint, n bigint, total double",
            keys=WEEK_MOVIE_KEYS,
            merge={"n": "sum(n)", "total": "sum(total)"},
        )
        self._totals = make_table(
            spark, f"{output}/weekly_totals", partition_by=WEEK_NUMBER
        )
        self._strays = make_table(
            spark,
            f"{output}/stray_totals",
            partition_by=f"floor({WEEK_NUMBER} / {PARTITION_SPAN_DAYS})",
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return (
            events.filter(on_scale())
            .filter("ts IS NOT NULL")
            .withColumn("week_start", week_start("ts"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def add_totals(table: IncrementalTable, events: DataFrame) -> None:
            table.add(
                rating_stats(events, *WEEK_MOVIE_KEYS).drop("avg_rating"), batch_id
            )

        is_outlier = (
            F.abs(unix_seconds("received_at") - col("ts")) > OUTLIER_THRESHOLD_SECONDS
        )
        weeks, _, _ = run_concurrently(
            self.spark,
            [
                lambda: _collect_distinct_periods(batch, WEEK_NUMBER),
                lambda: add_totals(
                    self._totals, batch.filter(~is_outlier.eqNullSafe(True))
                ),
                lambda: add_totals(self._strays, batch.filter(is_outlier)),
            ],
        )
        outlier_totals = self._strays.read(
            partitions={week // PARTITION_SPAN_DAYS for week in weeks}
        )
        totals = self._totals.read(partitions=weeks).unionByName(outlier_totals)
        updated = totals.join(
            batch.select(*WEEK_MOVIE_KEYS).distinct(), WEEK_MOVIE_KEYS, "left_semi"
        )
        updated = updated.groupBy(*WEEK_MOVIE_KEYS).agg(
            *named_exprs(n="sum(n)", avg_rating="sum(total) / sum(n)")
        )
        candidates = updated.unionByName(self._charts().drop("place")).groupBy(
            *WEEK_MOVIE_KEYS
        )
        latest_stats = candidates.agg(
            *named_exprs(n="max(n)", avg_rating="max_by(avg_rating, n)")
        )
        rankings = top_k_per_group(
            latest_stats, "week_start", [desc("n"), "movie_id"], self._k
        )
        publish(self.spark, self._charts_path, charts=rankings)

    def result(self) -> DataFrame:
        rankings = self._charts()
        titles = prefilter_by_keys(self._titles, rankings, "movie_id")
        return rankings.join(titles, "movie_id", "left").select(
            "week_start", "place", "movie_id", "title", *STAT_COLUMNS
        )

    def _charts(self) -> DataFrame:
        snapshot = find_snapshot(self.spark, self._charts_path)
        schema = (
            "week_start date, movie_id bigint, n bigint, avg_rating double, place int"
        )
        return (
            empty_table(self.spark, schema)
            if snapshot is None
            else snapshot.table("charts")
        )


class LatestRatings(FeedJob):
    """Maintain the latest and first rating per user and movie, ordered by event time rather than arrival time."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._pairs = IncrementalTable(
            spark,
            f"{output}/current_ratings",
            f"user_id bigint, movie_id bigint, earliest {CLAIM_TYPE}, latest {CLAIM_TYPE}, n_events bigint",
            PAIR,
            {
                "earliest": "min(earliest)",
                "latest": "max(latest)",
                "n_events": "sum(n_events)",
            },
        )

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(on_scale())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        aggs = named_exprs(
            earliest=f"min({CLAIM})", latest=f"max({CLAIM})", n_events="count(*)"
        )
        self._pairs.add(batch.groupBy(*PAIR).agg(*aggs), batch_id)

    def result(self) -> DataFrame:
        latest_cols = ["latest.event_id", "latest.rating", "latest.ts"]
        return self._pairs.read().select(
            *PAIR,
            *latest_cols,
            *named_exprs(first_rating="earliest.rating"),
            "n_events",
        )


def _collect_distinct_periods(batch: DataFrame, period_expr: str) -> set[int]:
    """Collect a batch's distinct days or weeks to the driver. Timestamps are 32-bit, so there are under 50,000."""
    return set(batch.selectExpr(f"collect_set({period_expr})").first()[0])
