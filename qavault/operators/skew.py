"""Salted child-to-parent joins for skewed data, where one parent may have a third of the rows.

Adaptive query execution only splits a hot key if it detects the skew, which by default it cannot
once a shuffle has more than 2,000 partitions. The largest joins therefore do not rely on it.
"""

from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from qavault.runtime import will_be_broadcast

# Fraction of rows sampled to detect hot keys. Affects the join strategy, never the result.
PROBE_FRACTION = 0.01


class HotKeys:
    """Detects and salts the values of a column that have too many rows for one shuffle partition.

    Detection is lazy and runs at most once, so an instance can be reused for all joins with the
    same key distribution, such as those in an iterative graph algorithm.

    With ``broadcast`` disabled, joins always shuffle. Broadcast tables pass through the driver,
    which is expensive when a job joins a new version of the table in every iteration.
    """

    def __init__(self, df: DataFrame, column: str, broadcast: bool = True):
        self._rows = df
        self._column = column
        self._broadcast = broadcast

    def join(
        self, df: DataFrame, parent_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a skew-aware ``df.join(parent_df, key, how)`` for an inner, left, semi or anti join.

        Unless ``df`` is small or ``parent_df`` will be broadcast, each hot key is salted across
        several partitions, and only the parent rows of hot keys are replicated.
        """
        if not self._broadcast:
            parent_df = parent_df.hint("merge")
        if (
            self._rows_are_few
            or self._broadcast
            and will_be_broadcast(parent_df)
            or not self.exist
        ):
            return df.join(parent_df, key, how)
        num_salts = self.pieces(key)
        # Salt by partition id, which, unlike a random number, is stable across task retries.
        salted_df = df.withColumn("piece", spark_partition_id() % num_salts)
        replicated_df = parent_df.withColumn(
            "piece", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [key, "piece"], how).drop("piece")

    def pieces(self, key: str) -> Column:
        """Return the number of salt buckets for each value of ``key``: 1 unless it is hot."""
        if not self.exist:
            return lit(1)
        # Cast first, since equal numbers of different types have different hashes.
        key_type = self._rows.schema[self._column].dataType.simpleString()
        hash_expr = f"xxhash64(try_cast(`{key}` AS {key_type}))"
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self._pieces)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self._pieces.items()
        )
        return expr(
            f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
        )

    @property
    def exist(self) -> bool:
        """Whether any key is hot."""
        return not self._rows_are_few and bool(self._pieces)

    @cached_property
    def _rows_are_few(self) -> bool:
        return will_be_broadcast(self._rows)

    @cached_property
    def _pieces(self) -> dict[int, int]:
        """A mapping from each hot key's hash to its number of salt buckets.

        There are always fewer hot keys than shuffle partitions, regardless of data size.
        """
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_df = self._rows.select(self._column).sample(PROBE_FRACTION, seed=0)
        # Also count every row under a null hash to get the total in the same pass.
        hashes = explode(array(xxhash64(self._column), lit(None))).alias("digest")
        counts = sample_df.select(hashes).groupBy("digest").count().filter("count > 1")
        top_counts = dict(
            counts.orderBy(desc("count"), "digest").limit(num_partitions).collect()
        )
        total = top_counts.pop(None, 0)
        salt_counts = {
            key_hash: ceil(count * num_partitions / total)
            for key_hash, count in top_counts.items()
        }
        return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}


def join_parent(
    df: DataFrame, parent_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a one-off skew-aware join. See :meth:`HotKeys.join`."""
    return HotKeys(df, key).join(df, parent_df, key, how)
