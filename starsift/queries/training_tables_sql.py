"""DuckDB reference SQL for the expected contents of the point-in-time feature table."""

from starsift.queries.shared_sql import VALID_RATING_FILTER

_PRECEDING_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

POINT_IN_TIME_MEANS = f"""
    WITH past AS (
        SELECT *, avg(rating) OVER ({_PRECEDING_WINDOW}) AS mu,
               count(*) OVER of_movie AS n_movie, coalesce(sum(rating) OVER of_movie, 0) AS movie_total,
               count(*) OVER of_user AS n_user, coalesce(sum(rating) OVER of_user, 0) AS user_total
        FROM ratings WHERE {VALID_RATING_FILTER} AND ts IS NOT NULL
        WINDOW of_movie AS (PARTITION BY movie_id {_PRECEDING_WINDOW}), of_user AS (PARTITION BY user_id {_PRECEDING_WINDOW}))
    SELECT user_id, movie_id, rating, ts, mu, n_movie, (movie_total + 4.8 * mu) / (n_movie + 4.8) AS movie_mean,
           n_user, (user_total + 4.8 * mu) / (n_user + 4.8) AS user_mean
    FROM past
    UNION ALL
    SELECT user_id, movie_id, rating, ts, NULL, 0, NULL, 0, NULL FROM ratings WHERE {VALID_RATING_FILTER} AND ts IS NULL"""
