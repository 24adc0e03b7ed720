"""DuckDB SQL that defines the expected results of the exact exploration queries."""

from starsift.queries.shared_sql import (
    PRIMARY_GENRE,
    VALID_RATING_FILTER,
    enriched_ratings_sql,
    rating_facts_sql,
)

_STATS = "count(*) AS n, sum(rating) / count(*) AS avg_rating"


def _stats_by(keys: str) -> str:
    return f"SELECT {keys}, {_STATS} FROM {rating_facts_sql()} GROUP BY ALL"


def _top_ten(subquery: str, order_by: str) -> str:
    return f"SELECT CAST(row_number() OVER (ORDER BY {order_by}) AS INTEGER) AS place, * FROM ({subquery}) QUALIFY place <= 10"


def _finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def _column_summary(name: str, data_type: str) -> str:
    value_expr = "NULL::DOUBLE" if data_type == "string" else _finite(name)
    null_check_col = name if data_type == "string" else "value"
    return f"""
        SELECT '{name}' AS column_name, '{data_type}' AS dtype, count(*) AS n, count(*) - count({null_check_col}) AS n_null,
               min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
        FROM (SELECT *, {value_expr} AS value FROM {enriched_ratings_sql("ratings")})"""


def _histogram(subquery: str, value_col: str, n_bins: int) -> str:
    return f"""
        WITH observed AS (SELECT {value_col}::DOUBLE AS x FROM ({subquery})),
        axis AS (SELECT min(x) AS origin, (max(x) - min(x)) / {n_bins - 1} AS width FROM observed HAVING count(*) > 0),
        counted AS (
            SELECT CASE WHEN width = 0 THEN 0 ELSE CAST(ceil((x - origin) / width - 0.5 - 1e-8) AS INTEGER) END AS bin,
                   count(*) AS n
            FROM observed, axis GROUP BY ALL),
        bins AS (SELECT *, CAST(unnest(range(CASE WHEN width = 0 THEN 1 ELSE {n_bins} END)) AS INTEGER) AS bin FROM axis)
        SELECT bin, origin + (bin - 0.5) * width AS lo, origin + (bin + 0.5) * width AS hi, coalesce(n, 0) AS n
        FROM bins LEFT JOIN counted USING (bin)"""


def _flag_outliers(subquery: str, group_col: str, value_col: str) -> str:
    return f"""
        SELECT *, CASE WHEN x < q1 - (1.5 * (q3 - q1) + 1e-9) THEN 'low'
                       WHEN x > q3 + (1.5 * (q3 - q1) + 1e-9) THEN 'high' END AS side
        FROM (SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.5) OVER box AS median,
                     quantile_cont(x, 0.75) OVER box AS q3
              FROM (SELECT *, {value_col}::DOUBLE AS x FROM ({subquery}))
              WINDOW box AS (PARTITION BY {group_col}))"""


def _box_plot_stats(subquery: str, group_col: str, value_col: str) -> str:
    return f"""
        SELECT {group_col}, count(*) AS n, min(x) FILTER (side IS NULL) AS whisker_lo, q1, median, q3,
               max(x) FILTER (side IS NULL) AS whisker_hi, count(side) AS n_outliers
        FROM ({_flag_outliers(subquery, group_col, value_col)}) GROUP BY ALL"""


ENRICHED_RATINGS = f"SELECT * FROM {enriched_ratings_sql('ratings')}"

PRIMARY_GENRE_RATINGS = f"""
    SELECT user_id, movie_id, rating, ts, genres, {PRIMARY_GENRE} AS genre, genres = genre AS is_single
    FROM ratings JOIN movies USING (movie_id) WHERE genre IS NOT NULL"""

_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "title": "string",
    "genres": "string",
}
COLUMN_SUMMARIES = " UNION ALL ".join(
    _column_summary(*column) for column in _COLUMN_TYPES.items()
)

COLUMN_RANGES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, min({_finite(name)}) AS min_value, max({_finite(name)}) AS max_value
        FROM {enriched_ratings_sql("ratings")}"""
    for name in ("rating", "release_year", "rating_year")
)

TABLE_SHAPE = f"""
    SELECT count(*) AS n_rows, 6 AS n_cols, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT genres) AS n_genre_combos
    FROM {enriched_ratings_sql("ratings")}"""

QUALITY_AUDIT = f"""
    WITH totals AS (
        SELECT count(*) AS n_rows,
               count(*) FILTER (rating IS NULL) AS null_rating,
               count(*) FILTER (NOT ({VALID_RATING_FILTER})) AS off_scale,
               count(*) FILTER ({VALID_RATING_FILTER} AND rating * 2 != floor(rating * 2)) AS off_step,
               count(*) FILTER (ts IS NULL) AS null_ts,
               count(*) FILTER (NOT listed) AS unlisted_movie,
               count(*) FILTER (listed AND release_year IS NULL) AS no_release_year,
               count(*) FILTER (rating_year < release_year) AS before_release,
               count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS repeated_row,
               count(*) - count(DISTINCT (user_id, movie_id)) AS repeated_pair
        FROM (SELECT *, movie_id IN (SELECT movie_id FROM movies) AS listed FROM {enriched_ratings_sql("ratings")}))
    SELECT check_name, n_failed, n_failed / nullif(n_rows, 0) AS share
    FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)"""

_SECTION_LABELS = {
    "all": "'all'",
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "release_year": "release_year",
    "rating_year": "rating_year",
    "primary_genre": PRIMARY_GENRE,
}
GROUP_STATISTICS = " UNION ALL ".join(
    f"""SELECT '{section}' AS section, label, {_STATS}
        FROM (SELECT CAST({label} AS VARCHAR) AS label, rating FROM {rating_facts_sql()}) GROUP BY label"""
    for section, label in _SECTION_LABELS.items()
)

RATED_MOVIES = _stats_by(
    "movie_id, title, release_year, CAST(release_year AS VARCHAR) AS year_label"
)

RATING_YEAR_STATS = _stats_by("rating_year")

GENRE_COMBINATION_STATS = _stats_by("genres")

PRIMARY_GENRE_MOVIES = f"SELECT * FROM ({_stats_by(f'movie_id, {PRIMARY_GENRE} AS genre')}) WHERE genre IS NOT NULL"

SINGLE_GENRE_MOVIES = f"""
    SELECT * FROM ({_stats_by("movie_id, genres AS genre")})
    WHERE genre IN ('Drama', 'Comedy', 'Thriller', 'Romance')"""

RELEASE_EXTREMES = f"""
    WITH dated AS (SELECT movie_id, release_year, title FROM ({RATED_MOVIES}) WHERE release_year IS NOT NULL)
    SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY release_year, movie_id) AS INTEGER) AS place,
           movie_id, release_year, title
    FROM ((SELECT 'earliest' AS side, * FROM dated ORDER BY release_year, movie_id LIMIT 10)
          UNION ALL
          (SELECT 'latest', * FROM dated ORDER BY release_year DESC, movie_id DESC LIMIT 10))"""

MOST_RATED_MOVIES = _top_ten(_stats_by("movie_id, title"), "n DESC, movie_id")

MOST_RATED_GENRE_COMBINATIONS = _top_ten(
    GENRE_COMBINATION_STATS, "n DESC, genres NULLS LAST"
)

MOVIES_BY_MEAN = f"""
    SELECT *, row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS place FROM ({_stats_by("movie_id")})"""

USERS_BY_ACTIVITY = f"SELECT *, row_number() OVER (ORDER BY n DESC, user_id) AS place FROM ({_stats_by('user_id')})"

RELEASE_YEARS_BY_MEAN = f"""
    SELECT *, CAST(row_number() OVER (ORDER BY avg_rating DESC, release_year NULLS LAST) AS INTEGER) AS place
    FROM ({_stats_by("release_year")})"""

GENRE_RATING_STATS = f"""
    WITH named AS (
        SELECT *, unnest(list_distinct([trim(part, ' ') FOR part IN string_split(genres, '|')])) AS genre
        FROM {rating_facts_sql()})
    SELECT CASE WHEN grouping(rating_year) = 1 THEN 'total' ELSE 'year' END AS grain, genre, rating_year,
           count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
    FROM named WHERE genre != '' GROUP BY GROUPING SETS ((genre, rating_year), (genre))"""

RATING_HISTOGRAM = _histogram(rating_facts_sql(), "rating", 10)

MOVIE_COUNT_HISTOGRAM = _histogram(_stats_by("movie_id"), "n", 100)

USER_COUNT_HISTOGRAM = _histogram(_stats_by("user_id"), "n", 100)

RATING_BOX_BY_RELEASE_YEAR = _box_plot_stats(RATED_MOVIES, "release_year", "avg_rating")

RATING_BOX_BY_GENRE = _box_plot_stats(PRIMARY_GENRE_MOVIES, "genre", "avg_rating")

COUNT_BOX_BY_GENRE = _box_plot_stats(PRIMARY_GENRE_MOVIES, "genre", "n")

RATING_BOX_BY_SINGLE_GENRE = _box_plot_stats(SINGLE_GENRE_MOVIES, "genre", "avg_rating")

OUTLIER_MOVIES = f"""
    SELECT movie_id, genre, n, avg_rating, side
    FROM ({_flag_outliers(PRIMARY_GENRE_MOVIES, "genre", "avg_rating")}) WHERE side IS NOT NULL"""
