"""DuckDB SQL equivalents of the reports in ``queries``."""

from qavault.functions.duckdb_sql import (
    DISPLAY_NAME,
    TAG_MENTIONS,
    TAG_NAMES,
    clean_text,
    known,
    micros_between,
    rounded_mean,
)

_POST_JOIN = "JOIN qa_posts p ON c.postid = p.id AND p.id <> 0"
_COMMENTS_BY_OWNER = (
    f"qa_comments c {_POST_JOIN} JOIN qa_users u ON p.owneruserid = u.id AND u.id <> 0"
)
_COMMENTS_BY_AUTHOR = "qa_comments c JOIN qa_users u ON c.userid = u.id AND u.id <> 0"
_DELAY_MICROS = micros_between("p.creaiondate", "c.creationdate")
_TOTAL_SCORE = "(SELECT sum(coalesce(score, 0))::BIGINT FROM qa_posts)"
_OWNED_POSTS = (
    f"(SELECT count(*) FROM qa_posts WHERE {known('owneruserid', 'qa_users')})"
)
_LINKED_COMMENTS = (
    f"(SELECT count(*) FROM qa_comments WHERE {known('postid', 'qa_posts')})"
)


def _longest_comments_sql(from_clause: str) -> str:
    return f"""
SELECT user_business_key, displayname, count(*) AS total_comments,
       {rounded_mean("size")} AS avg_comment_length, max(size) AS longest_comment,
       min(size) AS shortest_comment, sum(size)::BIGINT AS total_characters
FROM (SELECT u.id AS user_business_key, {DISPLAY_NAME} AS displayname,
             length({clean_text("c.text", 600)}) AS size
      FROM {from_clause})
WHERE size > 0
GROUP BY 1, 2 HAVING count(*) >= 5
ORDER BY avg_comment_length DESC, user_business_key LIMIT 10
"""


def _fastest_commenters_sql(from_clause: str) -> str:
    return f"""
SELECT user_business_key, displayname, count(*) AS total_comments,
       {rounded_mean("delay", 1_000_000)} AS avg_response_time_seconds,
       min(delay) / 1e6 AS fastest_response_seconds, max(delay) / 1e6 AS slowest_response_seconds,
       avg_response_time_seconds / 60 AS avg_response_time_minutes
FROM (SELECT u.id AS user_business_key, {DISPLAY_NAME} AS displayname, {_DELAY_MICROS} AS delay
      FROM {from_clause})
WHERE delay > 0
GROUP BY 1, 2
ORDER BY avg_response_time_seconds, user_business_key LIMIT 10
"""


def _user_activity_sql(comment_users_sql: str) -> str:
    return f"""
SELECT user_business_key, displayname, post_count, comment_count,
       if(post_count > avg(post_count) OVER () OR comment_count > avg(comment_count) OVER (),
          'Active', 'Non-Active') AS activity_status,
       avg(post_count) OVER () AS average_posts, avg(comment_count) OVER () AS average_comments
FROM (SELECT id AS user_business_key, {DISPLAY_NAME} AS displayname,
             (SELECT count(*) FROM qa_posts WHERE owneruserid = nullif(u.id, 0)) AS post_count,
             (SELECT count(*) FROM ({comment_users_sql}) WHERE credited = u.id) AS comment_count
      FROM qa_users u)
ORDER BY post_count + comment_count DESC, user_business_key
"""


POPULAR_TAGS = f"""
SELECT tag_name, count(*) AS usage_count FROM {TAG_MENTIONS} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

INACTIVE_TAG_RATIO = f"""
SELECT count(*) FILTER (NOT used) AS inactive_tag_count, count(*) AS total_tag_count,
       inactive_tag_count / nullif(total_tag_count, 0) AS ratio
FROM (SELECT {clean_text("tagname", 35)} IN (SELECT tag_name FROM {TAG_NAMES}) AS used FROM qa_tags)
"""

TAG_ENGAGEMENT = f"""
SELECT tag_name, count(DISTINCT p.id) AS post_count, count(DISTINCT c.id) AS comment_count,
       comment_count / post_count AS comments_per_post,
       {rounded_mean(_DELAY_MICROS, 1_000_000)} / 60 AS avg_response_time_minutes
FROM {TAG_MENTIONS} m
JOIN qa_posts p ON p.id = m.post_id
LEFT JOIN qa_comments c ON nullif(c.postid, 0) = p.id
GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10
"""

LONGEST_COMMENTS = _longest_comments_sql(_COMMENTS_BY_OWNER)
LONGEST_COMMENTS_BY_AUTHOR = _longest_comments_sql(_COMMENTS_BY_AUTHOR)
FASTEST_COMMENTERS = _fastest_commenters_sql(_COMMENTS_BY_OWNER)
FASTEST_COMMENTERS_BY_AUTHOR = _fastest_commenters_sql(
    f"{_COMMENTS_BY_AUTHOR} {_POST_JOIN}"
)

USER_ACTIVITY = _user_activity_sql(
    f"SELECT id AS credited FROM qa_comments WHERE {known('postid', 'qa_posts')}"
)
USER_ACTIVITY_BY_AUTHOR = _user_activity_sql(
    "SELECT nullif(userid, 0) AS credited FROM qa_comments"
)

ACTIVITY_DISTRIBUTION = f"""
SELECT activity_status, count(*) AS user_count FROM ({USER_ACTIVITY}) GROUP BY 1
"""

ACTIVITY_POST_QUARTILES = f"""
SELECT activity_status, count(*) AS user_count, min(post_count) AS min,
       quantile_cont(post_count, 0.25) AS q1, quantile_cont(post_count, 0.5) AS median,
       quantile_cont(post_count, 0.75) AS q3, max(post_count) AS max
FROM ({USER_ACTIVITY}) GROUP BY 1
"""

MOST_EDITED_POSTS = f"""
SELECT id AS post_business_key, 1::BIGINT AS edit_count
FROM qa_posts WHERE {known("owneruserid", "qa_users")} ORDER BY id LIMIT 10
"""

SCORE_PER_COMMENT = f"""
SELECT *, if(comment_count = 0, 0, total_upvotes / comment_count) AS ratio
FROM (SELECT (SELECT count(*) FROM qa_comments) AS comment_count, {_TOTAL_SCORE} AS total_upvotes)
"""

SCORE_PER_EDIT = f"""
SELECT *, if(total_edits = 0, 0, total_upvotes / total_edits) AS ratio
FROM (SELECT {_TOTAL_SCORE} AS total_upvotes, {_OWNED_POSTS} AS total_edits)
"""

VIEWS_PER_QUESTION = """
SELECT avg(coalesce(viewcount, 0)) AS average_views_per_question FROM qa_posts WHERE answercount > 0
"""

VIEW_TO_ANSWER_RATIO = """
SELECT avg(coalesce(viewcount, 0) / answercount) AS average FROM qa_posts WHERE answercount <> 0
"""

KPI_SUMMARY = f"""
SELECT (SELECT ratio FROM ({SCORE_PER_COMMENT})) AS score_per_comment,
       (SELECT ratio FROM ({SCORE_PER_EDIT})) AS score_per_edit,
       ({VIEWS_PER_QUESTION}) AS views_per_question
"""

RELATIONSHIP_COUNTS = f"""
SELECT (SELECT count(*) FROM qa_users) AS user_count,
       (SELECT count(*) FROM qa_comments) AS comment_count,
       (SELECT count(*) FROM qa_posts) AS post_count,
       {_LINKED_COMMENTS} AS post_comment_links,
       (SELECT count(*) FROM qa_comments WHERE {clean_text("text")} <> '') AS comments_with_text,
       {_LINKED_COMMENTS} AS users_with_comments,
       {_OWNED_POSTS} AS post_user_links,
       {_LINKED_COMMENTS} AS actual_comments_with_links
"""

_STANDARD_REPORTS = {
    "popular_tags": POPULAR_TAGS,
    "tag_engagement": TAG_ENGAGEMENT,
    "inactive_tag_ratio": INACTIVE_TAG_RATIO,
    "longest_comments": LONGEST_COMMENTS,
    "fastest_commenters": FASTEST_COMMENTERS,
    "user_activity": USER_ACTIVITY,
    "activity_distribution": ACTIVITY_DISTRIBUTION,
    "activity_post_quartiles": ACTIVITY_POST_QUARTILES,
    "most_edited_posts": MOST_EDITED_POSTS,
    "relationship_counts": RELATIONSHIP_COUNTS,
    "score_per_comment": SCORE_PER_COMMENT,
    "score_per_edit": SCORE_PER_EDIT,
    "views_per_question": VIEWS_PER_QUESTION,
    "view_to_answer_ratio": VIEW_TO_ANSWER_RATIO,
}

REPORT_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in _STANDARD_REPORTS.items()
)
