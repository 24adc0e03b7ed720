"""Rating count and mean aggregations.

Statistics that depend only on the movie are computed from per-movie totals. Ratings are thus aggregated before any
join, and the join to the catalogue is one-to-one regardless of movie popularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from starsift.functions.expressions import ColumnOrName, named_exprs
from starsift.functions.movies import genre_names
from starsift.operators.features import with_release_year, with_rating_year
from starsift.operators.joins import (
    TieredLookupJoin,
    repartition_by_key,
    prevent_unsafe_broadcast,
)
from starsift.sources.scratch import materialize

STAT_COLUMNS = ("n", "avg_rating")


def rating_stats(ratings: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return the rating count ``n``, sum ``total`` and mean ``avg_rating`` per key."""
    return ratings.groupBy(*keys).agg(
        *named_exprs(
            n="count(*)", total="sum(rating)", avg_rating="sum(rating) / count(*)"
        )
    )


def roll_up_stats(stats: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Roll ``rating_stats`` up to a coarser grain, weighting every rating equally."""
    return stats.groupBy(*keys).agg(
        *named_exprs(n="sum(n)", total="sum(total)", avg_rating="sum(total) / sum(n)")
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``rating_stats`` per rated movie, with its title, genres and release year if it is in the catalogue."""
    return rating_stats(ratings, "movie_id").join(
        prevent_unsafe_broadcast(with_release_year(movies)), "movie_id", "left"
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's rating count, distinct users and mean rating, per rating year and overall (``grain``).

    A rating counts once for each genre of its movie. Distinct users are counted by grouping by user first, which
    spreads a skewed genre over all tasks. Ratings are repartitioned by user to bound task size before exploding genres.
    """
    counts = ratings.groupBy("movie_id").agg(*named_exprs(n="count(*)"))
    movie_genres = prevent_unsafe_broadcast(
        movies.select("movie_id", genre_names().alias("names"))
    )
    per_movie = materialize(counts.join(movie_genres, "movie_id", "left"))
    n_ratings = per_movie.selectExpr("coalesce(sum(n), 0)").first()[0]
    movie_join = TieredLookupJoin(per_movie, "movie_id")
    partially_joined = movie_join.attach_rare(
        with_rating_year(ratings).select("user_id", "movie_id", "rating", "rating_year")
    )
    joined = movie_join.attach_common(
        repartition_by_key(partially_joined, "user_id", n_ratings, keys_from=ratings)
    )
    user_year_stats = rating_stats(
        joined.withColumn("genre", explode("names")), "genre", "user_id", "rating_year"
    )
    agg_cols = named_exprs(
        n="sum(n)", n_users="count(*)", avg_rating="sum(total) / sum(n)"
    )

    yearly = user_year_stats.groupBy(
        *named_exprs(grain="'year'"), "genre", "rating_year"
    ).agg(*agg_cols)
    overall = (
        roll_up_stats(user_year_stats, "genre", "user_id")
        .groupBy(*named_exprs(grain="'total'"), "genre")
        .agg(*agg_cols)
    )
    return yearly.unionByName(overall, allowMissingColumns=True)
