"""DuckDB SQL equivalents of the audits in ``queries``."""

from qavault.functions.duckdb_sql import (
    TAG_NAMES,
    clean_text,
    micros_between,
    present,
    strip_whitespace,
)

DUPLICATE_KEYS = """
SELECT target, business_key, count(*) AS row_count
FROM (SELECT 'hub_user' AS target, id::VARCHAR AS business_key FROM qa_users
      UNION ALL SELECT 'hub_user', id::VARCHAR FROM qa_user_updates
      UNION ALL SELECT 'hub_post', id::VARCHAR FROM qa_posts
      UNION ALL SELECT 'hub_post', id::VARCHAR FROM qa_post_updates
      UNION ALL SELECT 'hub_comment', id::VARCHAR FROM qa_comments
      UNION ALL SELECT 'hub_comment', id::VARCHAR FROM qa_comment_updates
      UNION ALL SELECT 'link_post_post', coalesce(postid, 0) || '_' || coalesce(relatedpostid, 0)
                FROM qa_post_links)
GROUP BY 1, 2 HAVING count(*) > 1
"""

MISSING_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table}.{column}' AS reference, {column} AS missing_key, count(*) AS row_count
FROM {table} WHERE {column} <> 0 AND {column} NOT IN (SELECT id FROM {parent}) GROUP BY 1, 2
"""
    for table, column, parent in (
        ("qa_posts", "owneruserid", "qa_users"),
        ("qa_badges", "userid", "qa_users"),
        ("qa_votes", "userid", "qa_users"),
        ("qa_comments", "postid", "qa_posts"),
        ("qa_votes", "postid", "qa_posts"),
        ("qa_post_links", "postid", "qa_posts"),
        ("qa_post_links", "relatedpostid", "qa_posts"),
    )
)

LINK_COVERAGE = " UNION ALL ".join(
    f"""
SELECT '{link}' AS link_name, count(*) AS source_rows, count(*) FILTER (linked) AS linked_rows,
       count(*) FILTER (NOT linked AND k = 0) AS no_key_rows,
       count(*) FILTER (NOT linked AND k <> 0) AS dangling_rows,
       coalesce(array_to_string(
           list_sort(list(DISTINCT k) FILTER (NOT linked AND k <> 0))[1:5], ','), '')
           AS dangling_sample
FROM (SELECT k, k IN (SELECT id FROM {parent}) AND (k <> 0 OR '{link}' = 'link_post_vote') AS linked
      FROM (SELECT coalesce({column}, 0) AS k FROM {table}))
"""
    for link, table, column, parent in (
        ("link_post_user", "qa_posts", "owneruserid", "qa_users"),
        ("link_post_comment", "qa_comments", "postid", "qa_posts"),
        ("link_user_badge", "qa_badges", "userid", "qa_users"),
        ("link_user_vote", "qa_votes", "userid", "qa_users"),
        ("link_post_vote", "qa_votes", "postid", "qa_posts"),
    )
)

TEXT_LENGTHS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {max_length}::BIGINT AS max_allowed,
       count(*) AS row_count, count(*) - count(size) AS missing_count,
       count(*) FILTER (size > {max_length}) AS too_long_count, max(size) AS longest
FROM (SELECT length({strip_whitespace(present(column))}) AS size FROM {table})
"""
    for table, column, max_length in (
        ("qa_users", "displayname", 40),
        ("qa_users", "websiteurl", 200),
        ("qa_users", "location", 100),
        ("qa_users", "aboutme", 800),
        ("qa_users", "profileimageurl", 200),
        ("qa_users", "emailhash", 32),
        ("qa_posts", "title", 250),
        ("qa_posts", "tags", 250),
        ("qa_comments", "text", 600),
        ("qa_comments", "userdisplayname", 30),
        ("qa_badges", "name", 50),
        ("qa_tags", "tagname", 35),
    )
)

COUNTER_MISMATCHES = """
SELECT * FROM (
    SELECT id AS post_id,
           unnest(['answercount', 'commentcount', 'favoritecount', 'score']) AS counter,
           unnest([coalesce(answercount, 0), coalesce(commentcount, 0),
                   coalesce(favoritecount, 0), coalesce(score, 0)]) AS exported_value,
           unnest([answers, comments, favorites, up - down]) AS counted_value
    FROM (SELECT *,
        (SELECT count(*) FROM qa_posts a WHERE a.parentid = p.ref AND a.posttypeid = 2) AS answers,
        (SELECT count(*) FROM qa_comments WHERE postid = p.ref) AS comments,
        (SELECT count(*) FROM qa_votes WHERE postid = p.ref AND votetypeid = 5) AS favorites,
        (SELECT count(*) FROM qa_votes WHERE postid = p.ref AND votetypeid = 2) AS up,
        (SELECT count(*) FROM qa_votes WHERE postid = p.ref AND votetypeid = 3) AS down
        FROM (SELECT *, nullif(id, 0) AS ref FROM qa_posts) p))
WHERE exported_value <> counted_value
"""

EARLY_RESPONSES = f"""
SELECT kind, r.id, p.id AS post_id, {micros_between("r.created", "p.creaiondate")} / 1e6 AS seconds_early
FROM (SELECT 'comment' AS kind, id, postid, creationdate AS created FROM qa_comments
      UNION ALL SELECT 'answer', id, parentid, creaiondate FROM qa_posts WHERE posttypeid = 2) r
JOIN qa_posts p ON p.id = nullif(r.postid, 0)
WHERE seconds_early > 0
"""

RESENT_COMMENTS = f"""
SELECT postid AS post_id, userid AS user_id, min(id) AS first_comment_id, count(*) AS copy_count
FROM (SELECT *, {clean_text("text")} AS bare FROM qa_comments)
WHERE postid <> 0 AND userid <> 0 AND bare <> ''
GROUP BY postid, userid, bare HAVING count(*) > 1
"""

UNMATCHED_TAG_NAMES = f"""
WITH names AS (SELECT {clean_text("tagname", 35)} AS tag_name, count(*) AS tags FROM qa_tags GROUP BY 1)
SELECT tag_name, coalesce(tags, 0) AS tag_count, count(*) AS post_count,
       min(post_id) AS first_post_id
FROM {TAG_NAMES} LEFT JOIN names USING (tag_name)
WHERE tag_count <> 1 GROUP BY 1, 2
"""
