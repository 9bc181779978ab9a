"""Recursive DuckDB SQL equivalents of the analyses in ``queries`` that have exact results."""


def _edges_cte(link_filter: str = "true") -> str:
    return f"""edges AS MATERIALIZED (
    SELECT DISTINCT coalesce(postid, 0) AS a, coalesce(relatedpostid, 0) AS b FROM qa_post_links
    WHERE {link_filter} AND a <> b
      AND a IN (SELECT id FROM qa_posts) AND b IN (SELECT id FROM qa_posts))"""


POST_LINK_COMPONENTS = f"""
WITH RECURSIVE {_edges_cte()},
undirected AS MATERIALIZED (SELECT a, b FROM edges UNION ALL SELECT b, a FROM edges),
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM undirected
    UNION ALL
    SELECT u.b, min(changed.label)
    FROM labels changed JOIN undirected u ON u.a = changed.node
    JOIN recurring.labels held ON held.node = u.b
    WHERE changed.label < held.label GROUP BY u.b)
SELECT node AS post_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
"""

DUPLICATE_ROOTS = f"""
WITH RECURSIVE {_edges_cte("linktypeid = 3")},
parents AS MATERIALIZED (SELECT a AS post_id, min(b) AS duplicate_of FROM edges GROUP BY 1),
rooted(post_id, root_id, hops) AS (
    SELECT post_id, duplicate_of, 1::BIGINT FROM parents
    WHERE duplicate_of NOT IN (SELECT post_id FROM parents)
    UNION ALL
    SELECT p.post_id, root_id, hops + 1 FROM rooted r JOIN parents p ON p.duplicate_of = r.post_id)
SELECT post_id, duplicate_of, root_id, hops FROM parents LEFT JOIN rooted USING (post_id)
"""

NEAREST_SOLVED_POSTS = f"""
WITH RECURSIVE {_edges_cte()},
reached(post_id, hops, solved_post_id) USING KEY (post_id) AS (
    SELECT id, 0::BIGINT, id FROM qa_posts WHERE acceptedanswerid <> 0
    UNION ALL
    SELECT a, min(hops) + 1, min(solved_post_id) FROM reached JOIN edges ON b = post_id
    WHERE a NOT IN (SELECT post_id FROM recurring.reached) GROUP BY a)
SELECT * FROM reached WHERE hops > 0
"""
