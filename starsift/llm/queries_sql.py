"""DuckDB reference SQL for the corpus queries, limited to the result columns that do not depend on a model."""


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_TEXT = "coalesce(text, '')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_LINE_KEY = _ascii_lower_sql(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (SELECT *, {_LINE_KEY} AS key FROM lines),
verdicts AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM keyed JOIN verdicts USING (key) GROUP BY doc_id
"""

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower_sql(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM split),
places AS (
    SELECT doc_id, start, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_ascii_lower_sql(_TEXT)}, {_WORD}) AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.size + y.size - n)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

SOURCE_SIZES = f"""
WITH sized AS (SELECT doc_id, source, len(regexp_extract_all({_TEXT}, {_WORD})) AS size FROM documents)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

QUALITY_SIGNALS = f"""
WITH split AS (
    SELECT doc_id, {_TEXT} AS whole, regexp_extract_all(whole, {_WORD}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
