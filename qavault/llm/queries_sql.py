"""DuckDB SQL reference implementations of selected queries."""

EXACT_SEARCH = """
WITH points AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS point
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.point, c.point)::BIGINT AS score
    FROM points q JOIN points c ON q.vec_id <> c.vec_id AND len(q.point) = len(c.point)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH pages AS (SELECT DISTINCT source, coalesce(text, '') AS page FROM documents),
totals AS (SELECT source, count(*) AS total FROM pages GROUP BY source),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT source, md5(page) AS page, unnest(string_split(page, chr(10))) AS line,
               generate_subscripts(string_split(page, chr(10)), 1) AS place
        FROM pages
    )
),
judged AS (
    SELECT l.*, count(DISTINCT page) OVER (PARTITION BY l.source, bare) AS holders,
           bare <> '' AND holders >= 4 AND holders / total > 0.02 AS goes
    FROM lines l JOIN totals t ON l.source IS NOT DISTINCT FROM t.source
),
cleaned AS (
    SELECT source, page, count(*) FILTER (goes) AS lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS kept
    FROM judged GROUP BY source, page
)
SELECT doc_id, d.source, CASE WHEN d.text IS NOT NULL THEN kept END AS text, lines_removed
FROM documents d
JOIN cleaned c ON d.source IS NOT DISTINCT FROM c.source AND md5(coalesce(d.text, '')) = c.page
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
           coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '')
               AS learned
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars,
       sha256(learned) AS loss_sha256
FROM joined
"""
