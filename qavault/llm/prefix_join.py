"""Connected components of a Jaccard similarity self-join, using grouped prefix filtering.

With tokens sorted by ascending frequency, two sets that meet the similarity threshold share a
token in their prefixes. Sets with the same size and prefix behave identically under every filter,
so they are collapsed into one group. Group pairs are filtered before their members are expanded
and verified (Bouros, Ge and Mamoulis, PVLDB 6(1), 2012).

A cluster of near-duplicates would still produce a quadratic number of pairs, but pairs already
known to be connected cannot change the components. Each group is therefore first compared with one
leader per token, which connects a cluster in linear work. The full join then skips connected pairs.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from qavault.operators.graph.components import connected_components
from qavault.operators.skew import HotKeys, join_parent
from qavault.runtime import materialize, release_shuffles

# Try more leaders while the full join would need more than this many comparisons per posting.
AFFORDABLE_COMPARISONS = 256


class GroupedPrefixJoin:
    """Similarity self-join of ``sets``, with columns ``set_key`` (unique), ``size``, ``shingles``.

    Each step is materialized in ``checkpoint_dir``, so losing an executor recomputes only part of
    one step.
    """

    def __init__(self, sets: DataFrame, percent: int, checkpoint_dir: str):
        self._percent = percent
        self._folder = checkpoint_dir
        self._sets = self._store(sets.withColumn("node", monotonically_increasing_id()))
        release_shuffles(sets.sparkSession)
        self._members = self._store(self._with_prefixes(self._sets))
        release_shuffles(sets.sparkSession)
        self._postings = self._store(
            self._promising(self._group_postings(self._members))
        )
        self._hot_tokens = HotKeys(self._postings, "token")
        self._hot_groups = HotKeys(self._members, "group")

    def components(self) -> DataFrame:
        """Return each ``set_key`` with a ``label`` identifying its connected component."""
        labels = self._members.select("node", "group", col("node").alias("label"))
        prev_comparisons = float("inf")
        for attempt in count():
            labels = self._connect(labels, self._pairs_with_leaders(labels, attempt))
            label_postings, token_stats = self._cells(labels)
            comparisons_expr = "sum(double(total - main_total) * total) / sum(total)"
            comparisons = token_stats.selectExpr(comparisons_expr).first()[0] or 0
            if (
                comparisons <= AFFORDABLE_COMPARISONS
                or comparisons > prev_comparisons / 2
            ):
                break
            prev_comparisons = comparisons
        labels = self._connect(
            labels, self._unconnected_pairs(labels, label_postings, token_stats)
        )
        keys = self._sets.select("set_key", "node").join(labels, "node", "left")
        return keys.select("set_key", coalesce("label", "node").alias("label"))

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize(df, self._folder)

    def _with_prefixes(self, sets: DataFrame) -> DataFrame:
        """Return the sets that may have a match, with ``shared`` tokens, ``prefix`` and ``group``.

        Tokens unique to one set sort first and match nothing, so they are dropped. Sets that
        differ only in the values of their unique tokens therefore fall into the same group.
        """
        tokens = sets.select("node", "size", explode("shingles").alias("token"))
        frequencies = self._store(tokens.groupBy("token").count().filter("count > 1"))
        release_shuffles(sets.sparkSession)
        ranked = sort_array(collect_list(struct("count", "token")))["token"].alias(
            "shared"
        )
        members = (
            join_parent(tokens, frequencies, "token")
            .groupBy("node", "size")
            .agg(ranked)
        )
        min_overlap = expr(f"(size * {self._percent} + 99) DIV 100")
        length = (size("shared") - min_overlap + 1).cast("int")
        members = members.filter(length > 0).withColumn(
            "prefix", F.slice("shared", 1, length)
        )
        return members.withColumn("group", xxhash64("size", "prefix"))

    @staticmethod
    def _group_postings(members: DataFrame) -> DataFrame:
        """Return one posting per group and prefix token.

        ``rest`` counts the tokens from that position on; ``head`` is the group's representative.
        """
        groups = members.groupBy(
            "group", "size", "prefix", size("shared").alias("shared")
        )
        groups = groups.agg(F.min("node").alias("head"))
        postings = groups.select("*", posexplode("prefix").alias("place", "token"))
        return postings.selectExpr(
            "token", "group", "head", "size", "shared - place AS rest"
        )

    def _promising(self, postings: DataFrame) -> DataFrame:
        """Prune postings that fail the filters even against their token's smallest viable set.

        The smaller set of a passing pair would also pass against a set of its own size. Without
        this step, sets consisting mostly of the same passage would all be compared pairwise.
        """
        viable = postings.withColumn("other", struct("size")).filter(
            self._is_enough(col("rest"))
        )
        min_sizes = viable.groupBy("token").agg(
            struct(F.min("size").alias("size")).alias("other")
        )
        candidates = join_parent(postings, min_sizes, "token")
        return candidates.filter(self._is_enough(col("rest"))).drop("other")

    def _is_enough(self, overlap: Column) -> Column:
        union_size = col("size") + col("other.size") - overlap
        return 100 * overlap.cast("bigint") >= self._percent * union_size

    def _may_link(self) -> Column:
        """Build the length and positional filters: overlap starts at the first common token."""
        return self._is_enough(least("rest", "other.rest"))

    def _pairs_with_leaders(self, labels: DataFrame, attempt: int) -> DataFrame:
        """Pair each member with its group's head and with the head of each token's leader group.

        The first attempt picks the group with the smallest fraction of its set before the token,
        which is usually closest to a cluster's original. Later attempts pick pseudo-randomly.
        """
        score = (
            xxhash64("group", lit(attempt)) if attempt else col("rest") / col("size")
        )
        leader = F.max(struct(score.alias("merit"), "head", "size", "rest")).alias(
            "other"
        )
        leaders = self._postings.groupBy("token").agg(leader)
        candidates = self._hot_tokens.join(self._postings, leaders, "token").filter(
            self._may_link()
        )
        heads = candidates.select(
            "group", explode(array("head", "other.head")).alias("partner")
        )
        pairs = self._hot_groups.join(labels, heads.distinct(), "group")
        return pairs.select("node", "partner").filter("node != partner")

    def _cells(self, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the postings repeated for each label in their group, and per-token statistics.

        ``main`` is a token's most frequent label, with ``main_total`` of its ``total`` postings.
        """
        group_labels = labels.select("group", "label").distinct()
        postings = self._store(
            self._hot_groups.join(group_labels, self._postings.drop("head"), "group")
        )
        token_stats = (
            postings.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                F.max(struct("count", "label"))["label"].alias("main"),
                F.max("count").alias("main_total"),
                F.sum("count").alias("total"),
            )
        )
        return postings, self._store(token_stats)

    def _unconnected_pairs(
        self, labels: DataFrame, label_postings: DataFrame, token_stats: DataFrame
    ) -> DataFrame:
        """Return all member pairs with different labels whose groups pass the filters.

        One side of the join excludes each token's most frequent label, so the largest cluster is
        never joined with itself.
        """
        multi_label_tokens = token_stats.filter("total > main_total").select(
            "token", "main"
        )
        label_postings = self._hot_tokens.join(
            label_postings, multi_label_tokens, "token"
        )
        other = struct("group", "label", "size", "rest").alias("other")
        minority_postings = label_postings.filter("label != main").select(
            "token", other
        )
        joined = self._hot_tokens.join(label_postings, minority_postings, "token")
        joined = joined.filter(
            expr("label = main OR label < other.label") & self._may_link()
        )
        key = xxhash64("group", "label")
        other_key = xxhash64("other.group", "other.label")
        pairs = self._store(
            joined.select(key.alias("own"), other_key.alias("others")).distinct()
        )
        for key_col, node_col in (("own", "node"), ("others", "partner")):
            pairs = join_parent(
                pairs, labels.select(key, "node").toDF(key_col, node_col), key_col
            )
        return pairs.select("node", "partner").filter("node != partner")

    def _connect(self, labels: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate ``pairs`` and merge the ``labels`` of those that meet the threshold."""
        pairs = self._store(pairs)
        sets = self._members.select("node", "size", "shared")
        sets = sets.join(labels.drop("group"), "node")
        partners = sets.select(col("node").alias("partner"), struct("*").alias("other"))
        # A leader is a hot key for its whole cluster, so join it first while the rows are narrow.
        joined = HotKeys(pairs, "node").join(
            join_parent(pairs, partners, "partner"), sets, "node"
        )
        overlap = size(array_intersect("shared", "other.shared"))
        edges = joined.filter(expr("label != other.label") & self._is_enough(overlap))
        edges = self._store(
            edges.selectExpr("label AS source", "other.label AS target")
        )
        if edges.isEmpty():
            return labels
        label_mapping = connected_components(edges).selectExpr(
            "node AS label", "component"
        )
        labels = join_parent(labels, label_mapping, "label", "left")
        labels = labels.selectExpr(
            "node", "group", "coalesce(component, label) AS label"
        )
        return self._store(labels)
