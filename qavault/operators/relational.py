"""Skew-tolerant union, filter, aggregation and ranking operators."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, min_by, struct

from qavault.functions.columns import ColumnOrName


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Return one row per value. Union it with the data before grouping to preserve empty groups."""
    values_array = lit(list(values)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(values_array).alias(column))


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, without a join."""
    combined_df = union_by_name(*single_row_dfs)
    return combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))


def filter_existing_keys(
    df: DataFrame, foreign_key: str, parent_ids: DataFrame
) -> DataFrame:
    """Keep the rows whose ``foreign_key`` exists in the single-column DataFrame ``parent_ids``."""
    return df.join(parent_ids.toDF(foreign_key), foreign_key, "left_semi").select(
        df.columns
    )


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose ``keys`` are not in the much larger ``existing_df``.

    An anti join cannot broadcast its left side. Running a semi join first lets Spark broadcast a
    small batch and filter the existing keys without shuffling them.
    """
    keys = list(keys)
    matched_keys = existing_df.select(keys).join(
        batch_df.select(keys), keys, "left_semi"
    )
    return batch_df.join(matched_keys, keys, "left_anti")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` with nulls first.

    Partial aggregation keeps one row per key in each task before the shuffle, regardless of how
    many versions a key has.
    """
    return _deduplicate_by_key(df, keys, order_by, max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Like :func:`latest_per_key`, but return the first row for each key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("picked")
    )
    return deduplicated_df.select(*keys, "picked.*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, numbered from 1 in ``place``.

    Spark also applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def aggregate_isolated(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` without sharing a shuffle with a join on the same keys.

    Adaptive query execution does not split a hot key when an aggregate shares the join's shuffle.
    Grouping by a struct of the keys forces a separate shuffle for the aggregate.
    """
    aggregated_df = df.groupBy(struct(*keys).alias("group_key")).agg(*aggregates)
    return aggregated_df.select("group_key.*", *aggregated_df.columns[1:])


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct join ``keys``, using a separate shuffle as in :func:`aggregate_isolated`."""
    return df.select(struct(*keys).alias("group_key")).distinct().select("group_key.*")
