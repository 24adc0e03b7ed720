"""Evaluate the test error of many additive models at roughly the cost of a single fit.

A trial is one shrinkage setting, and a run is a trial on one split of an experiment. Trials with the same (movie, user)
shrinkage parameter pair, called a ``head``, share all rating-level work. Ratings are never duplicated per run:

1. They are aggregated by movie, slice and year. That gives the movie effect of every run, and the co-occurrence counts
   of genres strings, release years and rating years.
2. They are shuffled once into buckets by user, and each bucket receives the totals of its own movies once. A task
   fits the user effect of every run on its bucket, and sums the residuals per level (see ``bucket_totals``).
3. The last three effects, and the error reduction from each, are derived from these small aggregates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import explode, expr, lit

from starsift.functions.expressions import double, double_array_sql, named_exprs
from starsift.models import bucket_totals
from starsift.models.bucket_totals import DOWNSTREAM_EFFECTS, MOVIE_ATTRIBUTE_EFFECTS
from starsift.models.effects import Shrinkage
from starsift.operators.features import select_movie_features, with_rating_year
from starsift.operators.joins import (
    TieredLookupJoin,
    equi_join,
    prevent_unsafe_broadcast,
    heavy_keys,
    lookup_join,
)
from starsift.session import get_shuffle_parallelism, run_concurrently
from starsift.sources.scratch import materialize

# Target number of values per bucket. A user with more ratings than the shard limit is salted across several buckets.
VALUES_PER_BUCKET = 4_000_000
RATINGS_PER_USER_SHARD = 20_000

# Maximum values in a bucket's movie totals, assuming the worst case: one movie per rating, each rated in every slice.
MAX_TOTALS_PER_BUCKET = 48_000_000

# Maximum parameter pairs packed into one shuffle row. Wider rows make generated methods too large to compile.
PARAM_PAIRS_PER_ROW = 14

TOTALS_KEY = ("split", "effect", "level", "later_effect", "later_level")
COUNT_COLUMNS = ("n_train", "n_test")
PER_PARAM_PAIR_COLUMNS = ("residual", "error", "squares")
MEASURE_COLUMNS = (*COUNT_COLUMNS, "n_cold", *PER_PARAM_PAIR_COLUMNS)


@dataclass(frozen=True)
class Split:
    """Train on the rows whose ``slice`` is in ``train``, and test on those whose slice is ``test``."""

    train: tuple[int, ...]
    test: int

    @property
    def trains(self) -> str:
        return f"slice IN ({', '.join(map(str, self.train))})"


class Experiment:
    """Valid ratings with an integer ``slice`` column, prepared once for any number of calls to ``errors``."""

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame,
        splits: Sequence[Split],
        ratings_per_user_shard: int = RATINGS_PER_USER_SHARD,
    ):
        if not splits or len({split.test for split in splits}) < len(splits):
            raise ValueError(
                "an experiment needs at least one split, and each must test on a slice of its own"
            )
        self.spark = ratings.sparkSession
        self._splits = list(splits)
        rows = with_rating_year(ratings).select(
            "user_id", "movie_id", "rating", "rating_year", "slice"
        )

        cells = rows.groupBy("movie_id", "slice", "rating_year").agg(
            *named_exprs(n="count(*)", total="sum(rating)")
        )
        self._cells, self._heavy_users = run_concurrently(
            self.spark,
            [
                lambda: materialize(
                    cells.join(
                        prevent_unsafe_broadcast(select_movie_features(movies)),
                        "movie_id",
                        "left",
                    )
                ),
                partial(heavy_keys, rows, "user_id", ratings_per_user_shard),
            ],
        )
        # Pack the id, count and total of each training slice in which the movie was rated into one flat array.
        train_slices = sorted(
            {slice_id for split in splits for slice_id in split.train}
        )
        format_slice_sql = "array({0}D, sum(IF(slice = {0}, n, 0)), sum(IF(slice = {0}, total, 0)))".format
        totals_sql = f"flatten(filter(array({', '.join(map(format_slice_sql, train_slices))}), totals -> totals[1] > 0))"
        per_movie = self._cells.groupBy("movie_id", *MOVIE_ATTRIBUTE_EFFECTS).agg(
            *named_exprs(n_movie="sum(n)", movie_totals=totals_sql)
        )
        per_year = self._cells.groupBy("slice", "rating_year").agg(
            *_sum_columns(["n", "total"])
        )
        count_genres = self._cells.select("genres").distinct().count
        self._movies, self._years, self._n_genres = run_concurrently(
            self.spark,
            [partial(materialize, per_movie), per_year.collect, count_genres],
        )

        buckets_per_rating = max(
            (len(rows.columns) + 1) / VALUES_PER_BUCKET,
            3 * len(train_slices) / MAX_TOTALS_PER_BUCKET,
        )
        n_ratings = sum(year.n for year in self._years)
        self._n_buckets = max(
            math.ceil(n_ratings * buckets_per_rating),
            self.spark.sparkContext.defaultParallelism,
        )
        if self._heavy_users is None:
            self._rows = self._with_bucket(rows, shard="0")
        else:
            shard = (
                "pmod(xxhash64(spark_partition_id(), movie_id), coalesce(n_shards, 1))"
            )
            self._rows = materialize(
                self._with_bucket(
                    lookup_join(rows, self._heavy_users, "user_id"), shard
                )
            )
        self._by_movie = TieredLookupJoin(self._movies, "movie_id", "n_movie")
        self._bucket_movies = self._by_movie.attach_rare(
            _distinct_bucket_movies(self._rows)
        )

    @classmethod
    def holdout(
        cls, train: DataFrame, test: DataFrame, movies: DataFrame, **options: int
    ) -> "Experiment":
        """Create a single-split experiment from separate training and test DataFrames."""
        rows = train.withColumn("slice", lit(0)).unionByName(
            test.withColumn("slice", lit(1))
        )
        return cls(rows, movies, [Split(train=(0,), test=1)], **options)

    @property
    def sizes(self) -> list[int]:
        """The number of training ratings of each split."""
        return [
            sum(year.n for year in self._training_years(split))
            for split in self._splits
        ]

    @property
    def means(self) -> list[float | None]:
        """The mean training rating of each split."""
        years_per_split = [self._training_years(split) for split in self._splits]
        return [
            (
                sum(year.total for year in years) / sum(year.n for year in years)
                if years
                else None
            )
            for years in years_per_split
        ]

    def errors(
        self, shrinkages: Sequence[float | Shrinkage], *, score_unseen: bool = False
    ) -> DataFrame:
        """Return the scored row count ``n`` and sum of squared errors ``squares`` per 0-based ``trial`` and ``split``.

        By default, only test rows whose five levels all occur in training are scored. With ``score_unseen``, all test
        rows are scored, unseen levels contribute zero, and ``n_cold`` counts rows with an unseen user or movie.
        """
        trials = [Shrinkage.of(shrinkage) for shrinkage in shrinkages]
        heads = sorted({(trial.movie, trial.user) for trial in trials})
        totals = self._total_heads(heads, score_unseen).unionByName(
            self._level_pairs(), allowMissingColumns=True
        )
        totals = materialize(_merge_bucket_totals(totals, len(heads)))
        overlaps = totals.filter("head IS NULL").select(*TOTALS_KEY, *COUNT_COLUMNS)

        trial_col = _explode_trial_ids(trials, heads).alias("trial")
        runs = totals.filter("head IS NOT NULL").select(
            trial_col, "split", "effect", "level", *MEASURE_COLUMNS
        )
        for effect in DOWNSTREAM_EFFECTS:
            runs = _fit_effect(
                runs, overlaps, effect, [getattr(trial, effect) for trial in trials]
            )
            if effect != DOWNSTREAM_EFFECTS[-1]:
                runs = materialize(
                    runs.groupBy("trial", "split", "effect", "level").agg(
                        *_sum_columns(MEASURE_COLUMNS)
                    )
                )

        n_splits = len(self._splits)
        all_runs = self.spark.range(len(trials) * n_splits, numPartitions=1)
        all_runs = all_runs.select(
            *named_exprs(trial=f"int(id DIV {n_splits})", split=f"int(id % {n_splits})")
        )
        metric_cols = named_exprs(
            n="coalesce(sum(n_test), 0)",
            n_cold="coalesce(sum(n_cold), 0)",
            squares="abs(sum(squares))",
        )
        combined = runs.filter("effect IS NULL").unionByName(
            all_runs, allowMissingColumns=True
        )
        return combined.groupBy("trial", "split").agg(*metric_cols)

    def _total_heads(
        self, heads: Sequence[tuple[float, float]], score_unseen: bool
    ) -> DataFrame:
        """Run ``_total_buckets`` on batches of parameter pairs, recording each batch's offset in ``first_head``.

        A task holds two sums per genres string and parameter pair. Distinct genres strings grow with the catalogue, so
        the batch size shrinks to bound memory use.
        """
        batch_size = max(VALUES_PER_BUCKET // (2 * max(self._n_genres, 1)), 1)
        batches = []
        for offset in range(0, len(heads), batch_size):
            batch = self._total_buckets(
                heads[offset : offset + batch_size], score_unseen
            ).withColumn("first_head", lit(offset))
            # Rows without arrays are identical in every batch, so keep them only from the first.
            batches.append(
                batch.filter("coalesce(residual, squares) IS NOT NULL")
                if offset
                else batch
            )
        return reduce(DataFrame.union, batches)

    def _total_buckets(
        self, heads: Sequence[tuple[float, float]], score_unseen: bool
    ) -> DataFrame:
        """Compute ``bucket_totals`` for every split and parameter pair."""
        run_config = bucket_totals.RunConfig(
            train_slices=[split.train for split in self._splits],
            train_years=[
                list({year.rating_year for year in self._training_years(split)})
                for split in self._splits
            ],
            test_slices=[split.test for split in self._splits],
            means=[mean or 0.0 for mean in self.means],
            heads=heads,
            score_unseen=score_unseen,
        )
        side_inputs = self._bucket_movies
        if self._heavy_users is not None:
            replicated_totals = self._total_heavy_users(heads).select(
                "*", *named_exprs(shard="explode(sequence(0L, n_shards - 1))")
            )
            side_inputs = side_inputs.unionByName(
                self._with_bucket(replicated_totals, "shard"), allowMissingColumns=True
            )
        side_inputs = self._by_movie.attach_common(self._by_bucket(side_inputs))
        return (
            self._by_bucket(self._rows)
            .groupBy("bucket")
            .cogroup(side_inputs.groupBy("bucket"))
            .applyInArrow(
                lambda rows, side_input: bucket_totals.aggregate_bucket(
                    run_config, rows, side_input
                ),
                bucket_totals.SCHEMA,
            )
        )

    def _with_bucket(self, rows: DataFrame, shard: str) -> DataFrame:
        n_buckets = self._n_buckets
        return rows.select(
            "*",
            *named_exprs(
                bucket=f"int((pmod(xxhash64(user_id), {n_buckets}) + {shard}) % {n_buckets})"
            ),
        )

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(
            min(self._n_buckets, 4 * get_shuffle_parallelism(self.spark)), "bucket"
        )

    def _level_pairs(self) -> DataFrame:
        """Count, per split, the training and test ratings that each level shares with each level of a later effect."""
        pair_exprs = [
            f"'{a}', string({a}), '{b}', string({b})"
            for a, b in combinations(DOWNSTREAM_EFFECTS, 2)
        ]
        stack_pairs_sql = f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS ({', '.join(TOTALS_KEY[1:])})"
        stacked = self._cells.selectExpr("slice", "n", stack_pairs_sql)
        per_slice = stacked.groupBy("slice", *TOTALS_KEY[1:]).agg(*_sum_columns(["n"]))
        split_exprs = [
            f"{i}, IF({s.trains}, n, 0), IF(slice = {s.test}, n, 0)"
            for i, s in enumerate(self._splits)
        ]
        stack_splits_sql = f"stack({len(split_exprs)}, {', '.join(split_exprs)}) AS (split, n_train, n_test)"
        return per_slice.selectExpr(*TOTALS_KEY[1:], stack_splits_sql).filter(
            "n_train + n_test > 0"
        )

    def _total_heavy_users(self, heads: Sequence[tuple[float, float]]) -> DataFrame:
        """Compute training totals per split and parameter pair for users salted across several buckets."""
        splits_sql = ", ".join(
            f"{i}, {split.trains}, movie_totals[{2 * i}], movie_totals[{2 * i + 1}], {double(mean)}"
            for i, (split, mean) in enumerate(zip(self._splits, self.means))
        )
        stack_splits_sql = f"stack({len(self._splits)}, {splits_sql}) AS (split, trains, movie_n, movie_total, mu)"
        b_movie = "(movie_total - movie_n * mu) / (movie_n + shrinkage)"
        heavy_user_ratings = self._rows.filter("n_shards IS NOT NULL")
        return (
            lookup_join(heavy_user_ratings, self._totals_per_split, "movie_id")
            .selectExpr("user_id", "n_shards", "rating", stack_splits_sql)
            .filter("trains")
            .selectExpr(
                "*",
                f"posexplode({double_array_sql(movie_shrinkage for movie_shrinkage, _ in heads)}) AS (head, shrinkage)",
            )
            .groupBy("user_id", "n_shards", "split", "head")
            .agg(*named_exprs(n="count(*)", total=f"sum(rating - mu - {b_movie})"))
        )

    @cached_property
    def _totals_per_split(self) -> DataFrame:
        """A materialized table with one array per movie: its training count and total for each split, in order."""
        sums_sql = ", ".join(
            f"sum(IF({split.trains}, {name}, 0))"
            for split in self._splits
            for name in ("n", "total")
        )
        return materialize(
            self._cells.groupBy("movie_id").agg(
                *named_exprs(movie_totals=f"array({sums_sql})")
            )
        )

    def _training_years(self, split: Split) -> list[Row]:
        return [year for year in self._years if year.slice in split.train]


def _distinct_bucket_movies(rows: DataFrame) -> DataFrame:
    """Return the distinct (``bucket``, ``movie_id``) pairs.

    With many buckets, nearly every rating that a task scans is a new pair, so map-side deduplication barely helps.
    Each movie's buckets are therefore shuffled as bitmasks, 64 buckets per row.
    """
    grouped = rows.filter("movie_id IS NOT NULL").groupBy(
        "movie_id", *named_exprs(lowest="bucket - bucket % 64")
    )
    bitmasks = grouped.agg(*named_exprs(bits="bit_or(shiftleft(1L, bucket % 64))"))
    pairs = bitmasks.select("*", *named_exprs(place="explode(sequence(0, 63))")).filter(
        "getbit(bits, place) = 1"
    )
    return pairs.select(*named_exprs(bucket="lowest + place", movie_id="movie_id"))


def _merge_bucket_totals(totals: DataFrame, n_param_pairs: int) -> DataFrame:
    """Sum ``bucket_totals`` across buckets into one row per key and ``head``, with map-side partial aggregation.

    The numbers of tasks and levels both grow with the ratings. To limit shuffle size, each row packs a level's sums
    for several parameter pairs, which share its key and counts. They are exploded only after the final aggregation.
    """
    chunk_size = math.ceil(
        n_param_pairs / math.ceil(n_param_pairs / PARAM_PAIRS_PER_ROW)
    )
    array_sql = "coalesce(residual, squares)"
    chunks = totals.select(
        "*",
        *named_exprs(
            start=f"explode_outer(sequence(0, array_size({array_sql}) - 1, {chunk_size}))"
        ),
    )
    chunk_keys = named_exprs(
        lowest="first_head + start",
        length=f"array_size(slice({array_sql}, start + 1, {chunk_size}))",
    )
    sum_exprs = {
        name: f"array({', '.join(f'sum(get({name}, start + {i}))' for i in range(chunk_size))})"
        for name in PER_PARAM_PAIR_COLUMNS
    }
    aggregated = chunks.groupBy(*TOTALS_KEY, *chunk_keys).agg(
        *_sum_columns([*COUNT_COLUMNS, "n_cold"]), *named_exprs(**sum_exprs)
    )
    exploded = aggregated.select(
        "*", *named_exprs(place="explode_outer(sequence(0, length - 1))")
    )
    value_cols = named_exprs(
        **{name: f"{name}[place]" for name in PER_PARAM_PAIR_COLUMNS}
    )
    return exploded.select(
        *TOTALS_KEY,
        *named_exprs(head="lowest + place"),
        *COUNT_COLUMNS,
        "n_cold",
        *value_cols,
    )


def _explode_trial_ids(
    trials: Sequence[Shrinkage], heads: Sequence[tuple[float, float]]
) -> Column:
    """Return a column that explodes to the ids of all trials that share the row's parameter pair (``head``)."""
    ids_per_pair = [
        ", ".join(
            str(trial_id) for trial_id, trial in enumerate(trials) if trial[:2] == pair
        )
        for pair in heads
    ]
    arrays_sql = ", ".join(f"array({trial_ids})" for trial_ids in ids_per_pair)
    return explode(expr(f"array({arrays_sql})[head]"))


def _fit_effect(
    runs: DataFrame, overlaps: DataFrame, effect: str, shrinkages: Sequence[float]
) -> DataFrame:
    """Fit ``effect`` in every run, and replace its per-level rows with adjustments to the remaining rows.

    A level's coefficient changes the run's sum of squared errors (``squares``). It is also subtracted from the totals
    of a later effect's level, once for every rating that the two levels share.
    """
    coef = named_exprs(
        coef=f"residual / (greatest(n_train, 1) + {double_array_sql(shrinkages)}[trial])"
    )
    fitted = runs.filter(f"effect = '{effect}'").select("*", *coef)
    parts = [
        runs.filter(f"effect IS DISTINCT FROM '{effect}'"),
        fitted.select(
            "trial", "split", *named_exprs(squares="coef * (n_test * coef - 2 * error)")
        ),
    ]
    if effect != DOWNSTREAM_EFFECTS[-1]:
        coefs = fitted.select("trial", "split", "level", "coef")
        joined = equi_join(
            coefs,
            overlaps.filter(f"effect = '{effect}'"),
            ["split", "level"],
            "inner",
            null_safe=True,
        )
        adjustment_cols = named_exprs(
            effect="later_effect",
            level="later_level",
            residual="-n_train * coef",
            error="-n_test * coef",
        )
        parts.append(joined.select("trial", "split", *adjustment_cols))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return named_exprs(**{name: f"sum({name})" for name in names})
