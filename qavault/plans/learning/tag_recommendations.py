"""Recommend new tags to answerers based on co-occurrence with the tags they have answered in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from qavault.operators.graph.edges import symmetrize_edges
from qavault.operators.relational import (
    aggregate_isolated,
    union_by_name,
    top_per_group,
)
from qavault.operators.skew import join_parent
from qavault.plans.selections import answers_by_tag
from qavault.plans.trends.tags import co_occurrences
from qavault.runtime import materialize, run_in_parallel

# Number of tags per page when distributing the popularity ranking to the tasks that process users.
PAGE_SIZE = 4096


def count_answers_by_user_tag(answers: DataFrame, posts: DataFrame) -> DataFrame:
    """Count ``answers`` per user and tag, using the tags of the parent questions in ``posts``."""
    grouped = answers_by_tag(answers, posts).groupBy("user_id", "tag_name")
    return grouped.agg(count("*").alias("answers"))


def recommend_tags(
    history: DataFrame, posts: DataFrame, places: int = 5, min_affinity: float = 0.01
) -> DataFrame:
    """Recommend to each user the top ``places`` tags that only other users have answered in.

    ``history`` is the output of :func:`count_answers_by_user_tag`.

    Co-occurrence is computed on ``posts`` because their tag lists are short. Computing it per user
    would generate every pair of the most active users' tags. A tag is related to another if it
    accounts for at least ``min_affinity`` of that tag's co-occurrences. Popular tags are the
    fallback when there are too few related ones.
    """
    history, tag_pairs = run_in_parallel(
        history.sparkSession,
        lambda: materialize(history),
        lambda: materialize(co_occurrences(posts).toDF("source", "target", "posts")),
    )
    popularity = materialize(
        history.groupBy("tag_name").agg(count("*").alias("answerers"))
    )
    affinities = materialize(
        _compute_tag_affinities(symmetrize_edges(tag_pairs), popularity, min_affinity)
    )
    related_tags = find_related_tags(history, affinities)
    candidates = (
        union_by_name(related_tags, popular_tags(history, popularity, places), history)
        .groupBy("user_id", "tag_name")
        .agg(
            F.sum("score").alias("score"),
            F.max("answerers").alias("answerers"),
            F.max("answers").alias("own_answers"),
        )
        .filter("own_answers IS NULL")
    )
    order_by = [desc("score"), desc("answerers"), "tag_name"]
    recommendations = top_per_group(candidates, ["user_id"], order_by, places)
    return recommendations.select("user_id", "place", "tag_name")


def find_related_tags(history: DataFrame, affinities: DataFrame) -> DataFrame:
    """Score tags related to each user's own. Handles skew, as one tag may have nearly all users."""
    related_tags = join_parent(
        history.withColumnRenamed("tag_name", "source"), affinities, "source"
    )
    return related_tags.selectExpr(
        "user_id", "tag_name", "answerers", "answers * affinity AS score"
    )


def _compute_tag_affinities(
    tag_pairs: DataFrame, popularity: DataFrame, min_affinity: float
) -> DataFrame:
    """Return each related, answered tag's share of a ``source`` tag's co-occurrences, in ppm."""
    totals = aggregate_isolated(tag_pairs, ["source"], F.sum("posts").alias("total"))
    affinities = (
        join_parent(tag_pairs, totals, "source")
        .filter(col("posts") >= min_affinity * col("total"))
        .selectExpr(
            "source", "target AS tag_name", "posts * 1000000 DIV total AS affinity"
        )
    )
    return join_parent(affinities, popularity, "tag_name")


def popular_tags(history: DataFrame, popularity: DataFrame, places: int) -> DataFrame:
    """Return enough popular tags per user to include the top ``places`` that are new to them.

    For a user with ``n`` tags, the top ``n + places`` are sufficient. Pages of the ranking are
    sliced within each user's partition, which avoids a shuffle on tag or rank.
    """
    depths = history.groupBy("user_id").agg(
        (count("*") + places).cast("int").alias("depth")
    )
    max_depth = depths.agg(F.max("depth")).first()[0] or 1
    remaining = popularity.select(struct(-col("answerers"), "tag_name").alias("tag"))
    pages = []
    for offset in range(0, max_depth, PAGE_SIZE):
        page = materialize(remaining.orderBy("tag").limit(PAGE_SIZE))
        tags = page.agg(sort_array(collect_list("tag"))).scalar().alias("tags")
        page_users = depths.filter(col("depth") > offset).select("*", tags)
        tag_slice = F.slice("tags", 1, least(col("depth") - offset, lit(PAGE_SIZE)))
        pages.append(page_users.select("user_id", inline(tag_slice)))
        remaining = remaining.filter(col("tag") > page.agg(F.max("tag")).scalar())
    candidates = union_by_name(*pages).toDF("user_id", "negated", "tag_name")
    return candidates.selectExpr("user_id", "tag_name", "-negated AS answerers")
