"""DuckDB reference SQL for the expected results of the recommendation queries."""

from starsift.queries.shared_sql import (
    PRIMARY_GENRE,
    VALID_RATING_FILTER,
    rating_facts_sql,
    single_fit_ctes,
    single_score_sql,
)

BEST_MOVIES_PER_GENRE = f"""
    WITH scores AS (
        SELECT {PRIMARY_GENRE} AS genre, movie_id, title, count(*) AS n, avg(rating) AS avg_rating,
               max(mu) + sum(rating - mu) / (count(*) + 4.8) AS score
        FROM (SELECT *, avg(rating) OVER () AS mu FROM {rating_facts_sql()}) GROUP BY ALL)
    SELECT genre,
           CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS INTEGER) AS place,
           movie_id, title, n, avg_rating, score
    FROM scores WHERE genre IS NOT NULL QUALIFY place <= 10"""

_USERS_AND_CANDIDATES = f"""
    {single_fit_ctes("shrunk", 4.8)},
    training AS {single_score_sql("shrunk", rating_facts_sql())},
    users AS (SELECT DISTINCT user_id, n_user, mu + b_user AS base FROM training),
    candidates AS (
        SELECT DISTINCT movie_id, n_movie, b_movie + b_genres + b_release_year AS appeal
        FROM training SEMI JOIN movies USING (movie_id))"""


def _top_recommendations(sort_expr: str) -> str:
    """Build a query for each user's top ten unrated movies, ranked by ``sort_expr`` descending.

    A user with n ratings can exclude at most n candidates, so only the first n + 10 need to be considered.
    """
    return f"""
        SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY position) AS INTEGER) AS place,
               movie_id, base + appeal AS score
        FROM (SELECT *, unnest(generate_series(1, n_user + 10)) AS position FROM users)
        JOIN (SELECT *, row_number() OVER (ORDER BY {sort_expr} DESC, movie_id) AS position FROM candidates)
            USING (position)
        ANTI JOIN training USING (user_id, movie_id)
        QUALIFY place <= 10"""


def _ranking_metrics(method: str, sort_expr: str) -> str:
    return f"""
        SELECT '{method}' AS method, count(*) AS n_users, avg((hits > 0)::DOUBLE) AS hit_rate,
               avg(hits / 10) AS precision_at_10, avg(hits / n_liked) AS recall_at_10,
               avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(n_liked, 10))])) AS ndcg_at_10
        FROM (SELECT count(*) AS n_liked, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
              FROM liked LEFT JOIN ({_top_recommendations(sort_expr)}) USING (user_id, movie_id) GROUP BY user_id)"""


RECOMMENDATIONS = (
    f"WITH {_USERS_AND_CANDIDATES} {_top_recommendations('round(appeal, 9)')}"
)

RECOMMENDATION_QUALITY = f"""
    WITH {_USERS_AND_CANDIDATES},
    liked AS (
        SELECT DISTINCT user_id, movie_id FROM exam_ratings ANTI JOIN training USING (user_id, movie_id)
        WHERE rating BETWEEN 4 AND 5 AND user_id IN (SELECT user_id FROM training))
    {_ranking_metrics("model", "round(appeal, 9)")}
    UNION ALL
    {_ranking_metrics("popularity", "n_movie")}"""

SIMILAR_MOVIES = f"""
    WITH opinions AS (SELECT user_id, movie_id, avg(rating) AS value FROM ratings WHERE {VALID_RATING_FILTER} GROUP BY ALL),
    normed AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY movie_id)) AS norm FROM opinions),
    neighbors AS (
        SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
               sum(a.value * b.value) / max(a.norm * b.norm) AS similarity
        FROM normed AS a JOIN normed AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
        GROUP BY ALL HAVING count(*) >= 2)
    SELECT movie_id,
           CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id) AS INTEGER)
               AS place,
           neighbor_id, n_common, similarity
    FROM neighbors QUALIFY place <= 10"""
