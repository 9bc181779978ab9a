"""Value audits for the exports: missing or over-length text, and mismatched counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from qavault.functions.numbers import zero_if_null
from qavault.functions.text import present, strip_whitespace
from qavault.model.exports import (
    DOWN_VOTE,
    EXPORTS,
    FAVORITE_VOTE,
    UP_VOTE,
    Export,
    Field,
)
from qavault.operators.relational import union_by_name
from qavault.plans.selections import answers
from qavault.sources.tables import SiteTables

_COUNTERS = ("answercount", "commentcount", "favoritecount", "score")


def audit_columns(tables: SiteTables) -> DataFrame:
    """Count missing and over-length values in each text column that has a length limit."""
    exports_with_limits = [
        export for export in EXPORTS if any(field.max_length for field in export.fields)
    ]
    return union_by_name(
        *(
            _profile_text_lengths(tables.export(export), export)
            for export in exports_with_limits
        )
    )


def _profile_text_lengths(df: DataFrame, export: Export) -> DataFrame:
    def build_length_stats(field: Field) -> Column:
        length = col(field.name)
        return struct(
            lit(export.table).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.max_length).cast("bigint").alias("max_allowed"),
            count("*").alias("row_count"),
            count_if(length.isNull()).alias("missing_count"),
            count_if(length > field.max_length).alias("too_long_count"),
            F.max(length).cast("bigint").alias("longest"),
        )

    fields = [field for field in export.fields if field.max_length]
    lengths = df.withColumns(
        {
            field.name: F.length(strip_whitespace(present(field.name, export.markers)))
            for field in fields
        }
    )
    return lengths.agg(array(*map(build_length_stats, fields)).alias("columns")).select(
        inline("columns")
    )


def audit_post_counters(
    posts: DataFrame, comments: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return each post ``counter`` that differs from the value recomputed from the source rows.

    The score is recomputed as upvotes minus downvotes.
    """
    increment = lit(1)
    vote_type = col("votetypeid")
    contributions = union_by_name(
        answers(posts).select(
            col("parentid").alias("postid"), increment.alias("answercount")
        ),
        comments.select("postid", increment.alias("commentcount")),
        votes.filter(vote_type.isin(UP_VOTE, DOWN_VOTE, FAVORITE_VOTE)).select(
            "postid",
            when(vote_type == FAVORITE_VOTE, 1).alias("favoritecount"),
            when(vote_type == UP_VOTE, 1)
            .when(vote_type == DOWN_VOTE, -1)
            .alias("score"),
        ),
    )
    recomputed_counters = (
        contributions.filter("postid != 0")
        .groupBy(col("postid").alias("id"))
        .agg(*(F.sum(counter).alias(f"counted_{counter}") for counter in _COUNTERS))
    )
    comparisons = [
        struct(
            lit(counter).alias("counter"),
            zero_if_null(counter).alias("exported_value"),
            zero_if_null(f"counted_{counter}").alias("counted_value"),
        )
        for counter in _COUNTERS
    ]
    return (
        posts.join(recomputed_counters, "id", "left")
        .select(col("id").alias("post_id"), inline(array(*comparisons)))
        .filter("exported_value != counted_value")
    )
