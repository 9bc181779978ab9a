"""DuckDB SQL equivalents of ``queries``, run against the raw tables."""

from qavault.functions.duckdb_sql import DISPLAY_NAME, EXPORT_DATE, hash_hex, known

HIGH_SCORING_ANSWERS = f"""
SELECT u.id AS user_business_key, {DISPLAY_NAME} AS displayname, count(*) AS post_count,
       sum(p.score)::BIGINT AS total_score
FROM qa_users u JOIN qa_posts p ON p.owneruserid = u.id
WHERE u.id <> 0 AND p.posttypeid = 2 AND p.score >= 5
GROUP BY 1, 2
"""

POSTS_OF_VOTES = f"""
SELECT v.id AS vote_id, {hash_hex("v.postid")} AS post_hk, p.id AS post_business_key
FROM qa_votes v LEFT JOIN qa_posts p ON p.id = v.postid
"""

PUBLISHED_AWARDS = f"""
SELECT id AS badge_business_key, userid AS user_business_key,
       {hash_hex("userid", "id")} AS user_badge_hk, {EXPORT_DATE} AS load_date
FROM qa_badges WHERE {known("userid", "qa_users")}
"""
