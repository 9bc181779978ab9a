"""Test stored vault audits and loading with quarantine, using deliberately invalid rows."""

import re

from pyspark.sql.functions import lit, xxhash64

from qavault.model.site import VOTE_FEED
from qavault.operators import constraints
from qavault.plans.audits import queries
from qavault.plans.audits.consistency import audit_resent_comments
from qavault.plans.audits.stored import audit_vault
from tests.support.compare import rows_of, sha256


def violations(vault):
    return rows_of(audit_vault(vault).filter("violating_rows > 0"))


def test_audit_detects_each_constraint_violation_type(vault_copy):
    with vault_copy.transaction() as txn:
        txn.append("hub_tag", txn.read("hub_tag").filter("tag_business_key = 1"))
        txn.replace("hub_user", txn.read("hub_user").filter("user_business_key != 1"))
        txn.replace(
            "sat_badge", txn.read("sat_badge").withColumn("name", lit("x" * 51))
        )
        txn.append("link_post_vote", txn.read("link_post_vote").drop("source").limit(1))
    assert violations(vault_copy.snapshot()) == [
        ("hub_tag", "unique", "tag_hk", 2),
        ("link_post_user", "in_hub", "user_hk", 2),
        ("link_post_vote", "not_null", "source", 1),
        ("link_user_badge", "in_hub", "user_hk", 1),
        ("link_user_vote", "in_hub", "user_hk", 1),
        ("sat_badge", "max_length", "name", 3),
        ("sat_user", "in_hub", "user_hk", 1),
    ]


def test_audit_shuffles_each_valid_hash_key_once(small_vault, configure, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})
    tables = [VOTE_FEED.hub, VOTE_FEED.satellite, *VOTE_FEED.links]
    audit_vault(small_vault, tables).explain()
    assert re.search(r"BroadcastHashJoin .*LeftSemi", capsys.readouterr().out)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    audit_vault(small_vault, tables).explain()
    shuffles = re.findall(
        r"- Exchange hashpartitioning\([^)]*\bkey#", capsys.readouterr().out
    )
    hubs = [hub for table in tables for hub in table.foreign_keys.values()]
    assert len(shuffles) == len(hubs) + len(set(hubs))


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    keys = [(1, None), (None, 1), (2, 3), (2, 3), (None, None), (None, None), (4, 5)]
    df = spark.createDataFrame(keys, "a bigint, b bigint")
    assert df.select(xxhash64("a", "b")).distinct().count() < len(set(keys))
    duplicates = constraints.find_duplicate_wide_keys(df, ["a", "b"]).collect()
    assert set(duplicates) == {(2, 3, 2), (None, None, 2)}


def test_resent_comments_are_compared_by_full_text(spark):
    prefix = "x" * 600
    rows = [
        (1, 5, 7, f"{prefix}a"),
        (2, 5, 7, f"{prefix}b"),
        (3, 5, 7, f" {prefix}b\n"),
    ]
    comments = spark.createDataFrame(
        rows, "id bigint, postid bigint, userid bigint, text string"
    )
    assert rows_of(audit_resent_comments(comments)) == [(5, 7, 2, 2)]
