"""Suggest tags for new questions using word-to-tag association rules.

Each rule gives the confidence that a question containing a word has a given tag. The model is a
table of rules applied with a join, so it scales to any vocabulary size and number of tags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    inline,
    struct,
)

from qavault.functions.text import words
from qavault.operators.relational import union_by_name, top_per_group
from qavault.operators.skew import join_parent
from qavault.plans.selections import post_tag_names
from qavault.runtime import materialize

# Smoothing pseudocount added to each word's question count to lower the confidence of rare words.
PRIOR_QUESTIONS = 5

# Sentinel for "any word" or "any tag", so one aggregation yields both pair counts and totals.
_WILDCARD = ""


def suggest_tags(
    train_df: DataFrame,
    questions: DataFrame,
    places: int = 3,
    min_confidence: float = 0.05,
    min_lift: float = 2.0,
) -> DataFrame:
    """Return the top ``places`` tags for each question, using only its title and body.

    A rule's confidence must be at least ``min_confidence`` and at least ``min_lift`` times the
    tag's base rate. The most frequent tags in ``train_df`` are the fallback when the rules suggest
    too few.
    """
    counts = materialize(_count_word_tag_pairs(train_df))
    tag_counts = counts.filter(
        (col("word") == _WILDCARD) & (col("tag_name") != _WILDCARD)
    ).drop("word")
    top_tags = tag_counts.orderBy(desc("questions"), "tag_name").limit(places)
    fallback = top_tags.agg(collect_list(struct("tag_name", "questions"))).scalar()

    candidates = union_by_name(
        match_rules(
            questions,
            materialize(_build_association_rules(counts, min_confidence, min_lift)),
        ),
        questions.select("id", fallback.alias("tags")).select("id", inline("tags")),
    )
    # Squaring lets one strong rule outweigh many weak ones. Decimal sums are order-independent.
    weight = F.pow("confidence", 2).cast("decimal(8,7)")
    scores = candidates.groupBy(col("id").alias("post_id"), "tag_name").agg(
        F.sum(weight).alias("score"), F.max("questions").alias("questions")
    )
    order_by = [desc("score"), desc("questions"), "tag_name"]
    return top_per_group(scores, ["post_id"], order_by, places).select(
        "post_id", "place", "tag_name"
    )


def match_rules(questions: DataFrame, rules: DataFrame) -> DataFrame:
    """Join question IDs to ``rules`` by word. Handles skew, as a word may be in every question."""
    return join_parent(
        questions.select("id", explode(_question_words()).alias("word")), rules, "word"
    )


def _question_words() -> Column:
    return words("title", "body")


def _count_word_tag_pairs(train_df: DataFrame) -> DataFrame:
    """Count ``questions`` per ``word`` and ``tag_name``, including wildcard rows for totals."""
    tokenized = train_df.select(
        array_append(_question_words(), _WILDCARD).alias("words"),
        array_append(post_tag_names(), _WILDCARD).alias("names"),
    )
    return (
        tokenized.select("words", explode_outer("names").alias("tag_name"))
        .select(explode_outer("words").alias("word"), "tag_name")
        .groupBy("word", "tag_name")
        .agg(count("*").alias("questions"))
    )


def _build_association_rules(
    counts: DataFrame, min_confidence: float, min_lift: float
) -> DataFrame:
    any_word = col("word") == _WILDCARD
    any_tag = col("tag_name") == _WILDCARD
    total_questions = counts.filter(any_word & any_tag).agg(F.max("questions")).scalar()
    word_counts = counts.filter(any_tag).selectExpr("word", "questions AS with_word")
    tag_counts = counts.filter(any_word).selectExpr("tag_name", "questions AS with_tag")
    confidence = col("questions") / (col("with_word") + PRIOR_QUESTIONS)
    candidate_rules = (
        join_parent(counts.filter(~any_word & ~any_tag), word_counts, "word")
        .select("word", "tag_name", confidence.alias("confidence"))
        .filter(col("confidence") >= min_confidence)
    )
    meets_min_lift = col("confidence") * total_questions >= min_lift * col("with_tag")
    return (
        join_parent(candidate_rules, tag_counts, "tag_name")
        .filter(meets_min_lift)
        .drop("with_tag")
    )
