"""DuckDB reference SQL for the expected output of the streaming jobs after the entire feed is processed."""

from starsift.queries.loading_sql import INGESTED_RATINGS
from starsift.queries.shared_sql import (
    RATING_DAY,
    RATING_YEAR,
    VALID_RATING_FILTER,
    enriched_ratings_sql,
    rating_facts_sql,
    rmse,
    single_fit_ctes,
    single_score_sql,
    snap_to_zero_sql,
)

_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"

_HISTORY_AND_EVENTS = f"""(
    SELECT user_id, movie_id, rating, NULL AS event_id FROM ratings WHERE {VALID_RATING_FILTER}
    UNION ALL
    SELECT user_id, movie_id, rating, event_id FROM {_EVENTS} WHERE {VALID_RATING_FILTER})"""

LOADED_RATINGS = f"SELECT *, {RATING_YEAR} AS rating_year FROM ({INGESTED_RATINGS})"

MOVIE_STATS = f"""
    SELECT movie_id, count(*) AS n, count(event_id) AS n_new, avg(rating) AS avg_rating
    FROM {_HISTORY_AND_EVENTS} GROUP BY ALL"""

DAILY_RATINGS = f"""
    SELECT {RATING_DAY} AS rating_day, count(*) AS n, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
    FROM {_EVENTS} WHERE {VALID_RATING_FILTER} AND floor(epoch_us(received_at) / 1000000) - ts BETWEEN 0 AND 604800 GROUP BY ALL"""

WEEKLY_CHARTS = f"""
    WITH weekly AS (
        SELECT CAST(date_trunc('week', {RATING_DAY}) AS DATE) AS week_start, movie_id, title,
               count(*) AS n, avg(rating) AS avg_rating
        FROM {rating_facts_sql(_EVENTS)} WHERE ts IS NOT NULL GROUP BY ALL)
    SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY n DESC, movie_id) AS INTEGER) AS place,
           movie_id, title, n, avg_rating
    FROM weekly QUALIFY place <= 10"""

CURRENT_RATINGS = f"""
    SELECT user_id, movie_id, event_id, rating, ts, first_value(rating) OVER in_order AS first_rating,
           count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
    FROM {_EVENTS} WHERE {VALID_RATING_FILTER}
    WINDOW in_order AS (PARTITION BY user_id, movie_id ORDER BY ts NULLS FIRST, event_id)
    QUALIFY row_number() OVER in_order = n_events"""

USER_EFFECTS = f"""
    WITH {single_fit_ctes("frozen", 4.8)},
    residuals AS (
        SELECT user_id, event_id, rating - (SELECT mu FROM frozen_mean) - coalesce(coef, 0) AS residual
        FROM {_HISTORY_AND_EVENTS} LEFT JOIN frozen_movie ON level = movie_id)
    SELECT user_id, count(*) AS n, count(event_id) AS n_new, {snap_to_zero_sql("sum(residual) / (count(*) + 4.8)")} AS b_user
    FROM residuals GROUP BY user_id HAVING count(event_id) > 0"""

SCORED_EVENTS = f"""
    WITH {single_fit_ctes("frozen", 4.8)}
    SELECT event_id, user_id, movie_id, rating, prediction FROM {single_score_sql("frozen", enriched_ratings_sql(_EVENTS))}"""

DAILY_ERRORS = f"""
    WITH {single_fit_ctes("frozen", 4.8)}
    SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day, count(*) AS n,
           count(*) - count(prediction) AS n_missing, {rmse()} AS rmse, {rmse()} < 0.8649 AS meets_target
    FROM {single_score_sql("frozen", rating_facts_sql(_EVENTS))} GROUP BY ALL"""

DAILY_RECONCILIATION = f"""
    SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_day, count(*) AS n_delivered,
           count(DISTINCT event_id) FILTER ({VALID_RATING_FILTER}) AS n_stored,
           count(DISTINCT event_id) FILTER (({VALID_RATING_FILTER}) IS NOT TRUE) AS n_quarantined,
           count(*) - count(DISTINCT event_id) AS n_copies
    FROM rating_feed GROUP BY ALL"""
