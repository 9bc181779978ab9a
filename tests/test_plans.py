"""Physical plan checks for performance problems that appear on a cluster but not in local runs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from qavault.cli import discover_queries
from qavault.functions.keys import hash_key
from qavault.model.site import LINK_POST_VOTE, VOTE_FEED
from qavault.operators.graph import communities
from qavault.operators.relational import aggregate_isolated
from qavault.operators.skew import join_parent
from qavault.operators.timeline import build_validity_periods
from qavault.operators.vault import find_linkable_pairs
from qavault.plans.access import sql
from qavault.plans.access.queries import POSTS_OF_RAW_VOTES
from qavault.plans.learning.tag_recommendations import find_related_tags
from qavault.plans.learning.tag_suggestions import match_rules
from qavault.plans.network import users
from qavault.plans.reports.batch import standard_reports
from qavault.plans.reports.mart import VaultMart
from qavault.runtime import checkpoint, materialize

# Queries that return a single lazy plan over their source tables.
LAZY_QUERY_NAMES = [
    *standard_reports(),
    "audit_unique",
    "audit_references",
    "audit_link_coverage",
    "audit_columns",
    "audit_post_counters",
    "csv_check_strict_dates",
    "csv_coerce_post_values",
    "tag_pairs",
    "tag_monthly_trends",
    "tag_top_answerers",
    "cohort_retention",
    "comment_reputation_as_of",
    "approx_rolling_active_users",
    "approx_response_percentiles",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize("name", LAZY_QUERY_NAMES)
def test_plans_stay_distributed_and_in_the_jvm(
    spark, tiny_dir, configure, plan_of, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(discover_queries()[name](spark, tiny_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|ExistingRDD", plan)
    assert "BroadcastExchange" not in plan
    unpartitioned_window = (
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
    )
    assert not re.search(unpartitioned_window, plan)
    assert "body" not in get_scanned_columns(plan)


def test_vault_reports_prune_unused_columns(small_vault, plan_of):
    mart = VaultMart(small_vault)
    scanned_columns = {
        name: get_scanned_columns(plan_of(build(mart)))
        for name, build in standard_reports().items()
    }
    assert scanned_columns["popular_tags"] == {"tags"}
    assert scanned_columns["views_per_question"] == {"viewcount", "answercount"}
    assert not {"body", "aboutme", "source"} & set().union(*scanned_columns.values())


def test_wide_record_cast_codegen_stays_under_jit_limit(spark, tiny_dir, plan_of):
    code = plan_of(
        discover_queries()["csv_coerce_post_values"](spark, tiny_dir), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


@pytest.mark.parametrize(
    "name", ["user_activity", "activity_distribution", "audit_link_coverage"]
)
def test_reused_dataframe_is_materialized_once(spark, tiny_dir, plan_of, name):
    locations = re.findall(
        r"Location: (.*)", plan_of(discover_queries()[name](spark, tiny_dir))
    )
    assert len(set(locations)) == 1 and "qa_" not in locations[0]


def test_top_n_limits_are_applied_before_shuffle(spark, tiny_dir, plan_of):
    queries = discover_queries()
    assert "TakeOrderedAndProject" in plan_of(
        queries["tag_engagement"](spark, tiny_dir)
    )
    per_tag_plan = plan_of(queries["tag_top_answerers"](spark, tiny_dir), "simple")
    assert re.search("WindowGroupLimit.*Partial", per_tag_plan)


def test_community_detection_avoids_broadcasts_and_edge_shuffles(
    spark, plan_of, monkeypatch
):
    plans = []

    def explain_and_materialize(df, *args):
        plans.append(plan_of(df, "simple"))
        return materialize(df, *args)

    for module in (communities, users):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    monkeypatch.setattr(communities, "_EDGES_PER_TASK", 10, raising=False)
    users_df = spark.range(2, 10, numPartitions=1)
    posts_df = users_df.selectExpr(
        "id", "id AS owneruserid", "1L AS posttypeid", "0L AS parentid"
    )
    comments_df = users_df.selectExpr("id AS postid", "id ^ 1 AS userid")
    result_df = users.user_communities(users_df, posts_df, comments_df)
    assert not any(
        "Broadcast" in plan for plan in [*plans, plan_of(result_df, "simple")]
    )
    iteration_plan = next(plan for plan in plans if "InMemoryTableScan" in plan)
    _, join, join_input_plan = iteration_plan.partition("InMemoryTableScan")[
        0
    ].rpartition("SortMergeJoin")
    assert join and "Exchange" not in join_input_plan
    assert (
        result_df.where("community_id = user_id & -2 AND community_size = 2").count()
        == 8
    )


@pytest.fixture
def hot_votes(spark, configure):
    """Return votes with a third of the rows on one post, and lower the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    ids = spark.range(90_000, numPartitions=24)
    return ids.selectExpr("xxhash64(id) AS id", "if(id % 3 = 0, 1, id) AS postid")


def test_link_load_spreads_skewed_key_across_partitions(spark, hot_votes, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    hub = spark.range(90_000).toDF("post_business_key")
    pairs = find_linkable_pairs(VOTE_FEED, LINK_POST_VOTE, hot_votes, lambda name: hub)
    sizes = get_partition_sizes(pairs)
    assert sum(sizes) == 90_000
    assert max(sizes) < 9_000


def looked_up_in_sql(spark, votes, warehouse):
    hub = (
        spark.range(90_000)
        .select(hash_key("id"), "id")
        .toDF("post_hk", "post_business_key")
    )
    warehouse.replace("hub_post", hub)
    votes.createOrReplaceTempView("raw_votes")
    return sql.select(warehouse.snapshot(), POSTS_OF_RAW_VOTES, {"partitions": 64})


def matched_with_rules(spark, votes, warehouse):
    questions = votes.selectExpr("id", "string(postid) AS title", "'' AS body")
    return match_rules(questions, spark.range(90_000).selectExpr("string(id) AS word"))


def related_to_tags(spark, votes, warehouse):
    history = votes.selectExpr("id AS user_id", "postid AS tag_name", "1 AS answers")
    columns = ("id AS source", "-id AS tag_name", "1 AS answerers", "1 AS affinity")
    return find_related_tags(history, spark.range(90_000).selectExpr(*columns))


@pytest.mark.parametrize(
    "join", [looked_up_in_sql, matched_with_rules, related_to_tags]
)
def test_join_spreads_skewed_key_across_partitions(
    spark, hot_votes, warehouse, configure, join
):
    configure({"spark.sql.adaptive.enabled": "false"})
    sizes = get_partition_sizes(checkpoint(join(spark, hot_votes, warehouse)))
    assert sum(sizes) == 90_000
    assert max(sizes) < 9_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_votes, how):
    null_or_orphan_key = (
        "CASE pmod(id, 9) WHEN 0 THEN NULL WHEN 1 THEN -5 ELSE postid END"
    )
    votes = hot_votes.withColumn("postid", expr(null_or_orphan_key))
    posts = spark.range(50_000).selectExpr("id AS postid", "-id AS score")
    salted = join_parent(votes, posts, "postid", how)
    unsalted = votes.join(posts, "postid", how)
    assert salted.columns == unsalted.columns
    assert Counter(salted.collect()) == Counter(unsalted.collect())


def test_validity_periods_spread_skewed_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    )
    versions = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL '2' MINUTE AS time",
        "id AS value",
    )
    sizes = get_partition_sizes(
        build_validity_periods(versions, "key", "time", ["value"])
    )
    assert sum(sizes) == 90_000
    assert max(sizes) < 4_500


def test_isolated_aggregate_allows_aqe_skew_join(hot_votes, plan_of):
    totals = aggregate_isolated(hot_votes, ["postid"], count("*").alias("votes"))
    result_df = aggregate_isolated(
        hot_votes.join(totals, "postid"), ["postid"], F.max("id").alias("id")
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)
