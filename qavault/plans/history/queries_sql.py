"""DuckDB SQL equivalents of the history jobs in ``queries``, run over all deliveries at once."""

from qavault.functions.duckdb_sql import (
    DISPLAY_NAME,
    EXPORT_DATE,
    clean_text,
    hash_hex,
    versions_subquery,
)

_USER_VERSIONS = versions_subquery("qa_users", "qa_user_updates")
_POST_VERSIONS = versions_subquery("qa_posts", "qa_post_updates")
_VERSION_WINDOW = "(PARTITION BY id ORDER BY version_date)"


def _changes(state_expr: str, source: str) -> str:
    return f"""(
    SELECT * FROM (SELECT id, version_date, {state_expr} AS state FROM {source})
    QUALIFY state IS DISTINCT FROM lag(state) OVER {_VERSION_WINDOW})"""


INCREMENTAL_HUBS = " UNION ALL ".join(f"""
SELECT 'hub_{entity}' AS table_name, id AS business_key, {hash_hex("id")} AS hash_key,
       load_date, source
FROM (SELECT id, {EXPORT_DATE} AS load_date, '{entity}s.csv' AS source FROM qa_{entity}s
      UNION ALL
      SELECT id, min(exported_at), 'updates' FROM qa_{entity}_updates
      WHERE id NOT IN (SELECT id FROM qa_{entity}s) GROUP BY id)
""" for entity in ("user", "post", "comment"))

INCREMENTAL_LINKS = f"""
SELECT p.id AS post_business_key, c.id AS comment_business_key,
       {hash_hex("p.id", "c.id")} AS post_comment_hk,
       greatest(p.seen, c.seen) AS load_date, p.seen > c.seen AS waited
FROM (SELECT id, postid, min(seen) AS seen
      FROM (SELECT id, postid, {EXPORT_DATE} AS seen FROM qa_comments
            UNION ALL SELECT id, postid, exported_at FROM qa_comment_updates) GROUP BY 1, 2) c
JOIN (SELECT id, min(seen) AS seen
      FROM (SELECT id, {EXPORT_DATE} AS seen FROM qa_posts
            UNION ALL SELECT id, exported_at FROM qa_post_updates) GROUP BY 1) p
  ON p.id = c.postid AND p.id <> 0
"""

_TRACKED_STRUCT = f"""struct_pack(reputation := coalesce(reputation, 0), displayname := {DISPLAY_NAME},
                           location := {clean_text("location", 100, "0")})"""

USER_HISTORY = f"""
SELECT id AS user_business_key, version_date AS load_date,
       lead(version_date) OVER {_VERSION_WINDOW} AS end_date, state.*
FROM {_changes(_TRACKED_STRUCT, _USER_VERSIONS)}
"""

CURRENT_POSTS = f"""
SELECT id AS post_business_key, version_date AS load_date,
       CASE WHEN update_id IS NULL THEN 'export'
            WHEN id IN (SELECT id FROM qa_posts) THEN 'updated' ELSE 'inserted' END AS origin,
       coalesce(score, 0) AS score, coalesce(viewcount, 0) AS viewcount,
       coalesce(answercount, 0) AS answercount, coalesce(owneruserid, 0) AS owneruserid,
       {clean_text("title", 250)} AS title, {clean_text("tags", 250)} AS tags
FROM {_POST_VERSIONS}
QUALIFY version_date = max(version_date) OVER (PARTITION BY id)
"""

OWNER_PERIODS = f"""
SELECT id AS post_business_key, version_date AS valid_from,
       lead(version_date) OVER {_VERSION_WINDOW} AS valid_to, state AS user_business_key
FROM {_changes("coalesce(owneruserid, 0)", _POST_VERSIONS)}
QUALIFY state <> 0
"""

_CONTENT = (
    f"[{clean_text('title', 250)}, {clean_text('tags', 250)}, {clean_text('body')}]"
)

MOST_REVISED_POSTS = f"""
SELECT id AS post_business_key, count(*) - 1 AS edit_count, max(version_date) AS last_edited_at
FROM {_changes(_CONTENT, _POST_VERSIONS)}
GROUP BY id HAVING edit_count > 0 ORDER BY edit_count DESC, id LIMIT 10
"""

USER_POINT_IN_TIME = f"""
SELECT id AS user_business_key, snapshot_at, max(version_date) AS version_date,
       arg_max(coalesce(reputation, 0), version_date) AS reputation
FROM {_USER_VERSIONS}
JOIN (SELECT {EXPORT_DATE} + to_months(range::INT) AS snapshot_at FROM range(7))
  ON version_date <= snapshot_at
GROUP BY 1, 2
"""

COMMENT_REPUTATIONS = f"""
SELECT c.id AS comment_business_key, c.userid, c.creationdate, max(version_date) AS version_date,
       arg_max(coalesce(u.reputation, 0), version_date) AS reputation
FROM (SELECT * FROM qa_comment_updates
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, update_id DESC) = 1) c
LEFT JOIN {_USER_VERSIONS} u ON u.id = nullif(c.userid, 0) AND u.version_date <= c.creationdate
GROUP BY 1, 2, 3
"""
