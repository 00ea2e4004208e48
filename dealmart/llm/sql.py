"""DuckDB reference queries for the exactly specified columns of the corpus reports. Not intended to run at scale."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LICENSE_PHRASES = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents
), triples AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c FROM worded
), places AS (
    SELECT doc_id, place, CASE
        WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
        WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved' END AS label
    FROM triples WHERE label IS NOT NULL
)
SELECT doc_id, len(w) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id, len(w)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents
), windows AS (
    SELECT doc_id, len(w) AS n, unnest(range(len(w))) AS place,
        concat_ws(' ', unnest(w), unnest(w[2:]), unnest(w[3:]), unnest(w[4:])) AS shingle
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM windows WHERE place = 0 OR place + 4 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS one, y.doc_id AS other, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

SHARD_ASSIGNMENTS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""

QUALITY_COUNTS = r"""
WITH pieces AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c FROM pieces
), repeats AS (
    SELECT doc_id, place FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM pieces LEFT JOIN covered USING (doc_id)
"""
