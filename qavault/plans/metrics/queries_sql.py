"""DuckDB SQL equivalents of the metrics in ``queries``."""

from qavault.functions.duckdb_sql import TAG_NAMES, clean_text

USER_ENGAGEMENT_METRICS = """
WITH acts AS (SELECT owneruserid AS userid, creaiondate AS acted_at FROM qa_posts
              UNION ALL SELECT userid, creationdate FROM qa_comments)
SELECT user_id,
    (SELECT count(*) FROM qa_posts WHERE owneruserid = u.ref AND posttypeid = 1) AS question_count,
    (SELECT count(*) FROM qa_posts WHERE owneruserid = u.ref AND posttypeid = 2) AS answer_count,
    coalesce((SELECT sum(score) FROM qa_posts WHERE owneruserid = u.ref), 0)::BIGINT AS post_score,
    (SELECT count(*) FROM qa_comments WHERE userid = u.ref) AS comment_count,
    (SELECT count(*) FROM qa_votes WHERE userid = u.ref) AS vote_count,
    (SELECT count(*) FROM qa_badges WHERE userid = u.ref) AS badge_count,
    (SELECT count(DISTINCT acted_at::DATE) FROM acts WHERE userid = u.ref) AS active_days,
    (SELECT max(acted_at) FROM acts WHERE userid = u.ref) AS last_active_at
FROM (SELECT id AS user_id, nullif(id, 0) AS ref FROM qa_users) u
"""

POST_METRICS = """
SELECT post_id,
    (SELECT count(*) FROM qa_posts WHERE parentid = p.ref AND posttypeid = 2) AS answer_count,
    (SELECT count(*) FROM qa_comments WHERE postid = p.ref) AS comment_count,
    (SELECT count(DISTINCT nullif(userid, 0)) FROM qa_comments WHERE postid = p.ref)
        AS commenter_count,
    (SELECT min(creationdate) FROM qa_comments WHERE postid = p.ref) AS first_comment_at,
    (SELECT count(*) FROM qa_votes WHERE postid = p.ref AND votetypeid = 2) AS up_votes,
    (SELECT count(*) FROM qa_votes WHERE postid = p.ref AND votetypeid = 3) AS down_votes,
    (SELECT count(*) FROM qa_votes WHERE postid = p.ref AND votetypeid = 5) AS favorites,
    (SELECT count(DISTINCT l.postid) FROM qa_post_links l JOIN qa_posts s ON s.id = l.postid
     WHERE l.relatedpostid = p.ref AND l.postid NOT IN (0, l.relatedpostid)) AS linked_from
FROM (SELECT id AS post_id, nullif(id, 0) AS ref FROM qa_posts) p
"""

TAG_METRICS = f"""
SELECT tag_name, count(*) AS question_count, count(DISTINCT nullif(owneruserid, 0)) AS asker_count,
       sum(coalesce(viewcount, 0))::BIGINT AS total_views, avg(coalesce(score, 0)) AS avg_score,
       avg((q.id IN (SELECT parentid FROM qa_posts WHERE posttypeid = 2 AND parentid <> 0))::INT)
           AS answered_share
FROM {TAG_NAMES} JOIN qa_posts q ON q.id = post_id
WHERE posttypeid = 1 GROUP BY 1
"""

BADGE_METRICS = f"""
WITH awards AS (SELECT {clean_text("name", 50)} AS badge_name, userid, date FROM qa_badges),
holders AS (SELECT DISTINCT badge_name, id, coalesce(reputation, 0) AS reputation
            FROM awards JOIN qa_users ON id = userid AND id <> 0)
SELECT a.*, (SELECT count(*) FROM holders h WHERE h.badge_name = a.badge_name) AS holder_count,
       (SELECT count(*) FROM holders h WHERE h.badge_name = a.badge_name)
           / (SELECT nullif(count(*), 0) FROM qa_users) AS holder_share,
       (SELECT avg(reputation) FROM holders h WHERE h.badge_name = a.badge_name)
           AS avg_holder_reputation
FROM (SELECT badge_name, count(*) AS award_count, min(date) AS first_awarded_at
      FROM awards GROUP BY 1) a
"""

COMMENT_METRICS = f"""
SELECT date_trunc('month', creationdate)::DATE AS month_start, count(*) AS comment_count,
       count(DISTINCT nullif(userid, 0)) AS commenter_count, avg(size) AS avg_length,
       quantile_cont(size, 0.5) AS median_length, avg(coalesce(score, 0)) AS avg_score
FROM (SELECT *, length({clean_text("text", 600)}) AS size FROM qa_comments)
WHERE creationdate IS NOT NULL GROUP BY 1
"""

VOTE_METRICS = """
SELECT *, (sum(vote_count) OVER (PARTITION BY votetypeid ORDER BY month_start))::BIGINT
              AS running_vote_count
FROM (SELECT date_trunc('month', creationdate)::DATE AS month_start,
             coalesce(votetypeid, 0) AS votetypeid, count(*) AS vote_count,
             count(DISTINCT nullif(postid, 0)) AS post_count,
             sum(coalesce(bountyamount, 0))::BIGINT AS bounty_total
      FROM qa_votes WHERE creationdate IS NOT NULL GROUP BY 1, 2)
"""
