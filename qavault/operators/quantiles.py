"""Exact quantiles computed without collecting a group's values in a single task.

Quantile ``p`` of ``n`` values is the value at zero-based position ``p * (n - 1)`` in sorted order,
with linear interpolation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, log1p, signum, when

# Log-scale buckets with 0.1% relative width; fewer than 100,000 cover all 64-bit integers.
_BUCKETS_PER_E_FOLD = 1000


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` of each distinct value of ``value_col`` per group.

    For low-cardinality values, such as lengths and counts, ``percentile`` can run on this directly.
    """
    return df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, and one column per entry of ``quantiles``.

    Intended for high-cardinality values. A fine-grained histogram identifies the few buckets that
    contain the quantile positions, and only those are sorted. Reads ``df`` twice.
    """
    keys, value = list(keys), col(value_col)
    bucket = floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BUCKETS_PER_E_FOLD
    )
    bucketed_df = df.filter(value.isNotNull()).select(
        *keys, value_col, bucket.alias("bucket")
    )
    positions = {name: (col("total") - 1) * float(p) for name, p in quantiles.items()}

    group_window = Window.partitionBy(*keys)
    buckets = histogram(bucketed_df, keys, "bucket").withColumns(
        {
            "total": F.sum("frequency").over(group_window),
            "first": F.sum("frequency").over(group_window.orderBy("bucket"))
            - col("frequency"),
        }
    )

    def contains_position(position):
        return (col("first") <= position) & (position < col("first") + col("frequency"))

    is_needed = lit(False)
    for position in positions.values():
        is_needed |= contains_position(floor(position)) | contains_position(
            ceil(position)
        )
    target_buckets = buckets.filter(is_needed).drop("frequency")

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_col)
    candidates = histogram(
        bucketed_df.join(target_buckets, [*keys, "bucket"]),
        target_buckets.columns,
        value_col,
    )
    candidates = candidates.withColumn(
        "first",
        col("first") + F.sum("frequency").over(bucket_window) - col("frequency"),
    )

    def interpolate(position):
        lower = F.max(when(contains_position(floor(position)), value)).cast("double")
        upper = F.max(when(contains_position(ceil(position)), value)).cast("double")
        return lower + (upper - lower) * F.max(position - floor(position))

    return candidates.groupBy(*keys).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )
