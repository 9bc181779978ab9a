"""Near-duplicate detection using the exact connected components of an n-gram Jaccard join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, size, struct, xxhash64
from xxhash import xxh3_128_digest

from qavault.llm.batches import as_lists, map_slices, lengths_to_offsets, sanitize_text
from qavault.llm.prefix_join import GroupedPrefixJoin
from qavault.llm.shingles import shingle_sets
from qavault.operators.skew import join_parent
from qavault.runtime import materialize, release_shuffles, temporary_path


def jaccard_components(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` for each input row.

    Two documents share an edge if the Jaccard similarity of their :func:`shingle_sets` is at least
    ``percent`` percent. ``component_id`` is the smallest ``doc_id`` in the connected component. No
    edge between components is missed, and every edge is verified against the full hash sets.

    Documents with null text or no words have no edges. Rows with duplicate ids are treated as
    separate documents, distinguished by ``text_hash``. ``component_id`` is null only if every id
    in the component is null.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    with temporary_path(spark, "jaccard") as tmp_dir:
        unshared_counts = materialize(
            _count_unshared_shingles(texts, percent, width), tmp_dir
        )
        release_shuffles(spark)
        texts_with_counts = join_parent(texts, unshared_counts, "doc_id", "left")
        df = materialize(_compute_shingles(texts_with_counts, percent, width), tmp_dir)
        release_shuffles(spark)

        # Exact duplicates have the same shingle set, so deduplicate the sets before the join.
        sets = df.filter(size("shingles") > 0).select("set_key", "size", "shingles")
        labels = GroupedPrefixJoin(
            sets.dropDuplicates(["set_key"]), percent, tmp_dir
        ).components()
        df = materialize(
            join_parent(df.drop("shingles"), labels, "set_key", "left"), tmp_dir
        )
        labeled = df.filter("label IS NOT NULL")
        singletons = df.filter("label IS NULL")
        component_ids = labeled.groupBy("label").agg(
            F.min("doc_id").alias("component_id")
        )
        assigned = join_parent(labeled, component_ids, "label")
        assigned = assigned.unionByName(
            singletons.withColumn("component_id", col("doc_id"))
        )
        columns = ("doc_id", "size AS n_shingles", "component_id", "text_hash")
        components = materialize(assigned.selectExpr(*columns))
    release_shuffles(spark)
    return components


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each component from :func:`jaccard_components`.

    All columns are preserved. Rows with the same id and text are deduplicated.
    """
    components = jaccard_components(docs, percent, width)
    representatives = components.filter(col("doc_id").eqNullSafe(col("component_id")))
    keep_keys = representatives.select(struct("doc_id", "text_hash").alias("key"))
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keep_keys, "key", "left_semi")
        .select("row.*")
    )


def _count_unshared_shingles(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Compute ``unshared`` per ``doc_id``: a lower bound on its shingles found in no other row.

    The prefix join orders shingles by ascending frequency. Most documents have a prefix made up
    entirely of unshared shingles and so cannot match. To prove this, it is enough to count the
    shingles in a fraction of the hash range slightly larger than the prefix's fraction of a set.
    Underestimating is safe: it only means the document is not pruned before the join.
    """
    max_hash = -(2**63) + (2**64 - 1) * min(100, 112 - percent) // 100

    def sample_shingles(batch: pa.RecordBatch) -> dict:
        samples = [
            hashes[hashes <= max_hash] for hashes in shingle_sets(batch["text"], width)
        ]
        return {"doc_id": batch["doc_id"], "probes": _to_list_array(samples)}

    sampled = map_slices(
        texts, "text", sample_shingles, "doc_id bigint, probes array<bigint>"
    )
    occurrences = sampled.select("doc_id", explode("probes").alias("shingle"))
    doc_frequencies = occurrences.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    # Exclude duplicate ids, since their count cannot be attributed to a single row.
    tagged_ids = doc_frequencies.filter("holders = 1").selectExpr(
        "doc_id", "false AS is_row"
    )
    tagged_ids = tagged_ids.unionByName(texts.selectExpr("doc_id", "true AS is_row"))
    counts = tagged_ids.groupBy("doc_id").agg(
        count_if(~col("is_row")).alias("unshared"), count_if("is_row").alias("rows")
    )
    return counts.filter("rows = 1").drop("rows")


def _compute_shingles(texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Compute each row's ``size``, ``set_key`` and ``shingles`` (empty if it cannot match)."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], width)
        sizes = np.array(list(map(len, sets)), np.int64)
        is_candidate = (
            100 * (sizes - batch["unshared"].fill_null(0).to_numpy()) >= percent * sizes
        )
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "size": sizes,
            "set_key": [xxh3_128_digest(s.tobytes()) for s in sets],
            "shingles": _to_list_array(
                [s if keep else s[:0] for s, keep in zip(sets, is_candidate)]
            ),
        }

    schema = "doc_id bigint, text_hash bigint, size bigint, set_key binary, shingles array<bigint>"
    return map_slices(
        texts.withColumn("text_hash", xxhash64("text")), "text", shingle_batch, schema
    )


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return as_lists(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))
