"""DuckDB SQL for the expected results of the load jobs in ``queries``."""

from qavault.functions.duckdb_sql import (
    EXPORT_DATE,
    TAG_NAMES,
    clean_text,
    hash_hex,
    known,
    strip_whitespace,
)

VAULT_CREATE_AND_RESET = f"""
SELECT table_name, split_part(table_name, '_', 1) AS kind,
       CASE WHEN table_name IN ('hub_user', 'sat_user') THEN (SELECT count(*) FROM qa_users)
            WHEN table_name IN ('hub_badge', 'sat_badge') THEN (SELECT count(*) FROM qa_badges)
            WHEN table_name = 'link_user_badge'
            THEN (SELECT count(*) FROM qa_badges WHERE {known("userid", "qa_users")})
            ELSE 0 END AS rows_loaded,
       0::BIGINT AS rows_after_reset
FROM (SELECT unnest([
    'hub_user', 'hub_post', 'hub_comment', 'hub_vote', 'hub_badge', 'hub_tag',
    'sat_user', 'sat_post', 'sat_comment', 'sat_vote', 'sat_badge', 'sat_tag',
    'link_post_user', 'link_post_post', 'link_post_comment', 'link_post_tag', 'link_user_vote',
    'link_post_vote', 'link_user_badge']) AS table_name)
"""

POST_TAG_LINKS = f"""
SELECT n.post_id AS post_business_key, t.id AS tag_business_key,
       {hash_hex("n.post_id", "t.id")} AS post_tag_hk,
       {hash_hex("n.post_id")} AS post_hk, {hash_hex("t.id")} AS tag_hk
FROM {TAG_NAMES} n JOIN qa_tags t ON n.tag_name = {clean_text("t.tagname", 35)}
"""

COMMENT_AUTHOR_LINKS = f"""
SELECT {hash_hex("userid", "id")} AS user_comment_hk, {hash_hex("userid")} AS user_hk,
       {hash_hex("id")} AS comment_hk, {EXPORT_DATE} AS load_date, 'comments.csv' AS source
FROM qa_comments WHERE {known("userid", "qa_users")}
"""

DECLARED_ORDERS = f"""
SELECT o_orderkey AS order_business_key, {hash_hex("o_orderkey")} AS order_hk,
       CASE WHEN o_custkey IN (SELECT c_custkey FROM customer)
            THEN {hash_hex("o_orderkey", "o_custkey")} END AS order_customer_hk,
       coalesce(o_custkey, 0) AS o_custkey, {strip_whitespace("o_orderstatus")} AS o_orderstatus,
       CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice) THEN 0
            ELSE try_cast(trunc(o_totalprice) AS BIGINT) END AS o_totalprice,
       o_orderdate, {strip_whitespace("o_orderpriority")} AS o_orderpriority
FROM orders
"""
