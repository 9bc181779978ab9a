"""Daily and weekly streaming aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from qavault.functions.dates import day_of, week_of
from qavault.functions.numbers import zero_if_null
from qavault.operators.relational import union_by_name
from qavault.plans.selections import explode_tag_names, tagged_posts
from qavault.sources.warehouse import Transaction, Warehouse
from qavault.streaming.sink import start_stream

DAILY_VOTES_TABLE = "daily_votes"
WEEKLY_TAG_COMMENTS_TABLE = "weekly_tag_comments"


def count_daily_votes(
    votes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain vote counts and bounty totals per day and vote type.

    The number of days bounds the number of groups, so Spark's state store can hold them indefinitely.
    """
    keys = ["vote_date", "votetypeid"]
    counts = (
        votes.filter("creationdate IS NOT NULL")
        .withColumns(
            {
                "vote_date": day_of("creationdate"),
                "votetypeid": zero_if_null("votetypeid"),
            }
        )
        .groupBy(keys)
        .agg(
            count("*").alias("vote_count"),
            F.sum(zero_if_null("bountyamount")).alias("bounty_total"),
        )
    )
    warehouse.create(DAILY_VOTES_TABLE, counts.schema.toDDL())

    def process_batch(txn: Transaction, changed_counts: DataFrame) -> None:
        txn.upsert(DAILY_VOTES_TABLE, changed_counts, keys)

    return start_stream(
        counts, warehouse, DAILY_VOTES_TABLE, process_batch, interval, "update"
    )


def count_weekly_tag_comments(
    comments: DataFrame,
    posts: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain comment counts and total scores per week and post tag.

    Each batch is pre-aggregated by post before the join with the static ``posts`` to avoid skew.
    A direct stream-static join would send all comments on a popular post to one task.
    """
    table = WEEKLY_TAG_COMMENTS_TABLE
    keys = ["tag_name", "week_start"]
    sum_exprs = [F.sum(name).alias(name) for name in ("comment_count", "total_score")]
    warehouse.create(
        table,
        "tag_name string, week_start date, comment_count bigint, total_score bigint",
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_totals = (
            batch.groupBy("postid", "week_start")
            .agg(*sum_exprs)
            .join(tagged_posts(posts), "postid")
            .select(explode_tag_names(), "week_start", "comment_count", "total_score")
        )
        affected_weeks = batch.select("week_start").distinct()
        existing_totals = txn.read(table).join(
            affected_weeks, "week_start", "left_semi"
        )
        txn.upsert(
            table,
            union_by_name(existing_totals, batch_totals).groupBy(keys).agg(*sum_exprs),
            keys,
        )

    comment_metrics = comments.filter(
        "postid != 0 AND creationdate IS NOT NULL"
    ).select(
        "postid",
        week_of("creationdate").alias("week_start"),
        lit(1).alias("comment_count"),
        zero_if_null("score").alias("total_score"),
    )
    return start_stream(comment_metrics, warehouse, table, process_batch, interval)
