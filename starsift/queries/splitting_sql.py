"""DuckDB reference SQL for the expected results of the splitting queries that don't use random sampling."""

from starsift.queries.shared_sql import VALID_RATING_FILTER

_FLAGGED_PROBE_RATINGS = f"""(
    SELECT *, user_id IN (SELECT user_id FROM ratings WHERE {VALID_RATING_FILTER}) AS known_user,
              movie_id IN (SELECT movie_id FROM ratings WHERE {VALID_RATING_FILTER}) AS known_movie
    FROM probe_ratings WHERE {VALID_RATING_FILTER})"""

RATING_STRATA = f"""
    WITH cuts AS (
        SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cut
        FROM ratings WHERE {VALID_RATING_FILTER} HAVING count(*) > 0),
    strata AS (
        SELECT CAST(i AS INTEGER) AS stratum, cut[i] AS lo, coalesce(cut[i + 1], cut[i]) AS hi
        FROM (SELECT cut, unnest(range(1, greatest(len(cut), 2))) AS i FROM cuts))
    SELECT stratum, lo, hi, count(rating) AS n
    FROM strata LEFT JOIN ratings ON rating <= hi AND (rating > lo OR stratum = 1 AND rating = lo)
    GROUP BY ALL"""

KNOWN_PROBE_RATINGS = f"SELECT user_id, movie_id, rating, ts FROM {_FLAGGED_PROBE_RATINGS} WHERE known_user AND known_movie"

COLD_PROBE_RATINGS = f"""
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN known_movie THEN 'new_user' WHEN known_user THEN 'new_movie' ELSE 'both_new' END AS reason
    FROM {_FLAGGED_PROBE_RATINGS} WHERE NOT (known_user AND known_movie)"""

HISTORY_WITH_COLD_ROWS = f"""
    SELECT user_id, movie_id, rating, ts, false AS returned FROM ratings WHERE {VALID_RATING_FILTER}
    UNION ALL
    SELECT user_id, movie_id, rating, ts, true FROM ({COLD_PROBE_RATINGS})"""

LATEST_RATING_SPLIT = f"""
    WITH marked AS (
        SELECT *,
               rank() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id DESC, rating DESC) = 1 AS drawn
        FROM ratings WHERE {VALID_RATING_FILTER}),
    undrawn AS (FROM marked WHERE NOT drawn)
    SELECT *, CASE WHEN drawn AND user_id IN (SELECT user_id FROM undrawn)
                              AND movie_id IN (SELECT movie_id FROM undrawn)
                   THEN 'holdout' ELSE 'dev' END AS part
    FROM marked"""
