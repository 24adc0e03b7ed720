"""DuckDB reference SQL for the expected results of the ingestion and merge queries."""

from starsift.queries.shared_sql import VALID_RATING_FILTER, enriched_ratings_sql


def _parse_field(position: int, pattern: str, data_type: str) -> str:
    field_expr = f"trim(fields[{position}], ' ')"
    return f"CASE WHEN regexp_full_match({field_expr}, '{pattern}') THEN TRY_CAST({field_expr} AS {data_type}) END"


_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"

VALIDATED_RATING_LINES = f"""
    SELECT {_parse_field(1, _INTEGER, "BIGINT")} AS user_id,
           {_parse_field(2, _INTEGER, "BIGINT")} AS movie_id,
           {_parse_field(3, _DECIMAL, "DOUBLE")} AS rating,
           CAST({_parse_field(4, _INTEGER, "INTEGER")} AS BIGINT) AS ts,
           CASE WHEN len(fields) != 4 THEN 'bad_shape'
                WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                WHEN rating IS NULL OR NOT ({VALID_RATING_FILTER}) THEN 'bad_rating'
                WHEN ts IS NULL THEN 'bad_time'
                ELSE 'ok' END AS status
    FROM (SELECT string_split(line, '::') AS fields FROM rating_lines)"""

INGESTED_RATINGS = (
    f"SELECT * EXCLUDE (status) FROM ({VALIDATED_RATING_LINES}) WHERE status = 'ok'"
)

INGESTED_MOVIES = f"""
    SELECT movie_id, nullif(fields[2], '') AS title, nullif(fields[3], '') AS genres,
           count(*) OVER (PARTITION BY movie_id) AS n_lines
    FROM (SELECT line_no, string_split(line, '::') AS fields, {_parse_field(1, _INTEGER, "BIGINT")} AS movie_id
          FROM movie_lines)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1"""

INGESTED_FACTS = f"SELECT * FROM {enriched_ratings_sql(f'({INGESTED_RATINGS})', f'({INGESTED_MOVIES})')}"

MERGED_CATALOG = f"""
    WITH delivered AS ({INGESTED_MOVIES})
    SELECT d.movie_id, d.title, d.genres,
           CASE WHEN m.movie_id IS NULL THEN 'inserted'
                WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM delivered AS d LEFT JOIN movies AS m ON m.movie_id = d.movie_id
    UNION ALL
    SELECT movie_id, title, genres, 'unchanged' FROM movies ANTI JOIN delivered USING (movie_id)"""

MERGED_RATINGS = f"""
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN NOT from_feed THEN 'kept'
                WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
                ELSE 'updated' END AS action
    FROM (SELECT user_id, movie_id, rating, ts, false AS from_feed, NULL AS event_id FROM ratings
          UNION ALL
          SELECT user_id, movie_id, rating, ts, true, event_id FROM rating_feed)
    WHERE {VALID_RATING_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, from_feed DESC, event_id DESC, rating DESC) = 1"""
