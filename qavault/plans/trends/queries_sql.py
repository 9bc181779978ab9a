"""DuckDB SQL equivalents of the analyses in ``queries``."""

from qavault.functions.duckdb_sql import TAG_NAMES, known, micros_between

TAG_MONTHLY_TRENDS = f"""
WITH uses AS (SELECT post_id, tag_name, date_trunc('month', creaiondate)::DATE AS month_start
              FROM {TAG_NAMES} JOIN qa_posts ON id = post_id WHERE creaiondate IS NOT NULL),
counts AS (SELECT tag_name, month_start, count(*) AS post_count FROM uses GROUP BY 1, 2),
months AS (SELECT month_start, count(DISTINCT post_id) AS posts FROM uses GROUP BY 1)
SELECT c.*, c.post_count / posts AS share,
       rank() OVER (PARTITION BY c.month_start ORDER BY c.post_count DESC) AS month_rank,
       c.post_count - coalesce(b.post_count, 0) AS post_change
FROM counts c JOIN months m ON m.month_start = c.month_start
LEFT JOIN counts b ON b.tag_name = c.tag_name AND b.month_start = c.month_start - INTERVAL 1 MONTH
"""

TAG_PAIRS = f"""
WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag_name) AS posts FROM {TAG_NAMES})
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS post_count,
       count(*) * (SELECT count(DISTINCT post_id) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a JOIN uses b ON a.post_id = b.post_id AND a.tag_name < b.tag_name
GROUP BY 1, 2, a.posts, b.posts
"""

TAG_TOP_ANSWERERS = f"""
SELECT tag_name,
       (row_number() OVER (PARTITION BY tag_name
                           ORDER BY total_score DESC, answer_count DESC, user_id))::INT AS place,
       user_id, answer_count, total_score
FROM (SELECT tag_name, a.owneruserid AS user_id, count(*) AS answer_count,
             sum(coalesce(a.score, 0))::BIGINT AS total_score
      FROM qa_posts a JOIN qa_posts q ON q.id = a.parentid JOIN {TAG_NAMES} ON post_id = q.id
      WHERE a.posttypeid = 2 AND q.posttypeid = 1 AND q.id <> 0
        AND {known("a.owneruserid", "qa_users")}
      GROUP BY 1, 2)
QUALIFY place <= 3
"""

ANSWER_RESPONSE_TIMES = f"""
SELECT month_start, count(*) AS question_count, count(wait) AS answered_count,
       count(*) FILTER (wait <= 86400) AS within_day_count,
       quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds
FROM (SELECT q.id, date_trunc('month', q.creaiondate)::DATE AS month_start,
             min({micros_between("q.creaiondate", "a.creaiondate")}) / 1e6 AS wait
      FROM qa_posts q LEFT JOIN qa_posts a
        ON nullif(a.parentid, 0) = q.id AND a.posttypeid = 2 AND a.creaiondate > q.creaiondate
      WHERE q.posttypeid = 1 AND q.creaiondate IS NOT NULL GROUP BY 1, 2)
GROUP BY 1
"""

COHORT_RETENTION = """
WITH members AS (SELECT id, date_trunc('month', creationdate)::DATE AS cohort_month,
                        count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM qa_users),
acts AS (SELECT owneruserid AS id, creaiondate AS acted_at FROM qa_posts
         UNION ALL SELECT userid, creationdate FROM qa_comments)
SELECT cohort_month, date_diff('month', cohort_month, acted_at)::INT AS months_since, cohort_size,
       count(DISTINCT id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN acts USING (id)
WHERE id <> 0 AND acted_at >= cohort_month GROUP BY 1, 2, 3
"""
