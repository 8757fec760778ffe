"""The results of the exact corpus queries in plain SQL, for DuckDB. The tests compare the queries with them."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT DISTINCT vec_id, embedding FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM vectors
),
products AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.weight * c.weight) AS score
    FROM components q JOIN components c USING (place)
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, coalesce(p.score, 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    LEFT JOIN products p ON p.query_id = q.vec_id AND p.vec_id = c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

DEDUPLICATED_LINES = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM split),
keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN common USING (line_key))
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (SELECT *, sha1(payload) AS digits, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(digits, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) % 32
    ]), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM grouped
"""
