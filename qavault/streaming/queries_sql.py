"""DuckDB reference SQL for the final results of the streaming jobs in ``queries``."""

from qavault.functions.duckdb_sql import (
    DISPLAY_NAME,
    TAG_NAMES,
    clean_text,
    hash_hex,
    known,
    micros_between,
    versions_subquery,
)

COMMENT_VERSIONS = f"""
SELECT id AS comment_business_key, exported_at AS load_date, {hash_hex("id")} AS comment_hk,
       if({known("postid", "qa_posts")}, {hash_hex("postid", "id")}, NULL) AS post_comment_hk,
       coalesce(score, 0) AS score, {clean_text("text", 600)} AS text
FROM qa_comment_updates
QUALIFY row_number() OVER (PARTITION BY id, exported_at ORDER BY update_id DESC) = 1
"""

CURRENT_USERS = f"""
SELECT id AS user_business_key, exported_at AS load_date, update_id,
       coalesce(reputation, 0) AS reputation, lastaccessdate, {DISPLAY_NAME} AS displayname,
       {clean_text("location", 100, "0")} AS location
FROM qa_user_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, update_id DESC) = 1
"""

POST_KPIS = f"""
SELECT count(*) AS post_count, sum(coalesce(score, 0))::BIGINT AS total_upvotes,
       avg(coalesce(viewcount, 0)) FILTER (answercount > 0) AS average_views_per_question,
       avg(coalesce(viewcount, 0) / nullif(answercount, 0)) AS view_to_answer_ratio
FROM (SELECT * FROM {versions_subquery("qa_posts", "qa_post_updates")}
      QUALIFY version_date = max(version_date) OVER (PARTITION BY id))
"""

DAILY_VOTES = """
SELECT creationdate::DATE AS vote_date, coalesce(votetypeid, 0) AS votetypeid,
       count(*) AS vote_count, sum(coalesce(bountyamount, 0))::BIGINT AS bounty_total
FROM qa_votes WHERE creationdate IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_TAG_COMMENTS = f"""
SELECT tag_name, date_trunc('week', creationdate)::DATE AS week_start, count(*) AS comment_count,
       sum(coalesce(score, 0))::BIGINT AS total_score
FROM qa_comments JOIN {TAG_NAMES} ON post_id = postid
WHERE postid <> 0 AND creationdate IS NOT NULL GROUP BY 1, 2
"""

QUICK_COMMENTS = f"""
SELECT c.id AS comment_id, p.id AS post_id, c.userid,
       {micros_between("p.creaiondate", "c.creationdate")} / 1e6 AS response_seconds
FROM qa_comments c JOIN qa_posts p ON p.id = c.postid
WHERE p.id <> 0 AND response_seconds > 0 AND response_seconds <= 3600
"""

COMMENT_SESSIONS = """
WITH moments AS (
    SELECT userid, creationdate, count(*) AS comments,
           creationdate > lag(creationdate) OVER (PARTITION BY userid ORDER BY creationdate)
               + INTERVAL 30 MINUTE AS opens
    FROM qa_comments WHERE userid <> 0 AND creationdate IS NOT NULL GROUP BY 1, 2)
SELECT userid, min(creationdate) AS session_start, max(creationdate) AS session_end,
       sum(comments)::BIGINT AS comment_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY creationdate) AS number
      FROM moments)
GROUP BY userid, number
"""
