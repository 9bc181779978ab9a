"""Per-key temporal operators: validity periods, as-of joins and sessionization.

A window partitioned by key alone would send all rows of a hot key to one task. These operators
work within time buckets first, then carry only one or two rows per bucket across buckets. The
data a task sees for a key is therefore bounded by time range, not by the key's total row count.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from qavault.functions.dates import (
    duration_to_micros,
    micros_between,
    moment,
    time_bucket,
)
from qavault.operators.relational import latest_per_key, union_by_name

SLICE = timedelta(hours=6)


def build_validity_periods(
    versions: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with equal ``tracked_cols`` into validity periods.

    Each period runs from ``valid_from`` to ``valid_to``, the start of the key's next period (null
    for the last one). Comparisons are null-safe. Versions must be unique by key and ``time_col``.
    """
    bucketed = versions.select(
        key,
        col(time_col).alias("valid_from"),
        struct(*tracked_cols).alias("state"),
        time_bucket(time_col, SLICE).alias("slice"),
    )

    def differs_from_previous(window):
        return ~lag("state").over(window).eqNullSafe(col("state"))

    bucket_window = Window.partitionBy(key, "slice").orderBy("valid_from")
    periods = bucketed.withColumn(
        "changed", differs_from_previous(bucket_window)
    ).filter("changed")
    periods = periods.withColumns(
        {
            "valid_to": lead("valid_from").over(bucket_window),
            "opens_slice": row_number().over(bucket_window) == 1,
        }
    )

    # Only a bucket's first and last periods can border another bucket. They share one window
    # partition per key, while interior periods are already final and stay partitioned by bucket.
    is_interior = ~col("opens_slice") & col("valid_to").isNotNull()
    merge_window = Window.partitionBy(key, "inner_slice")
    periods = periods.withColumn("inner_slice", when(is_interior, col("slice")))
    periods = periods.withColumn(
        "changed",
        ~col("opens_slice") | differs_from_previous(merge_window.orderBy("valid_from")),
    )
    lookahead_window = merge_window.orderBy(desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_change = when(col("changed"), col("valid_from")).otherwise(col("valid_to"))
    periods = periods.withColumn(
        "valid_to", coalesce("valid_to", F.min(next_change).over(lookahead_window))
    )
    return periods.filter("changed").select(key, "valid_from", "valid_to", "state.*")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each event to the latest version of its key at or before ``event_time``.

    ``order_by`` lists the version timestamp column followed by any tiebreakers. The added
    columns are null when no version matches. ``events`` is scanned more than once.
    """
    version = struct(
        *order_by, *(name for name in versions.columns if name not in (key, *order_by))
    )
    combined = union_by_name(
        versions.select(
            key, col(order_by[0]).alias(event_time), version.alias("version")
        ),
        events.select(key, event_time),
    )
    timeline = (
        combined.dropna(subset=[key, event_time])
        .groupBy(key, event_time)
        .agg(F.max("version").alias("version"))
        .withColumn("slice", time_bucket(event_time, SLICE))
    )

    lookback_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = timeline.groupBy(key, "slice").agg(F.max("version").alias("version"))
    carryover = carryover.withColumn("version", F.max("version").over(lookback_window))

    # Carryover rows have a null timestamp, so they sort first within their bucket.
    bucket_window = Window.partitionBy(key, "slice").orderBy(event_time)
    forward_filled = union_by_name(timeline, carryover).select(
        key, event_time, F.max("version").over(bucket_window).alias("version")
    )
    return events.join(forward_filled, [key, event_time], "left").select(
        *events.columns, "version.*"
    )


def as_of_snapshots(
    versions: DataFrame,
    key: str,
    order_by: Sequence[str],
    snapshots: Sequence[datetime],
) -> DataFrame:
    """Return each key's latest version, if any, as of each ``snapshot_at``.

    ``order_by`` lists the version timestamp column followed by any tiebreakers. Versions are
    first reduced to the latest per snapshot interval, which leaves few rows per key.
    """
    snapshot_times = [moment(snapshot) for snapshot in sorted(set(snapshots))]
    first_snapshot_index = sum(
        ((ts < col(order_by[0])).cast("int") for ts in snapshot_times), lit(0)
    )
    visible_versions = versions.withColumn("missed", first_snapshot_index).filter(
        col("missed") < len(snapshot_times)
    )
    key_window = Window.partitionBy(key).orderBy("missed")
    latest_versions = latest_per_key(
        visible_versions, [key, "missed"], order_by
    ).withColumn(
        "held_for",
        lead("missed", 1, len(snapshot_times)).over(key_window) - col("missed"),
    )
    covered_snapshots = F.slice(
        array(*snapshot_times), col("missed") + 1, col("held_for")
    )
    return latest_versions.select(
        *versions.columns, explode(covered_snapshots).alias("snapshot_at")
    )


def merge_sessions(
    sessions: DataFrame, key: str, count_col: str, gap: timedelta
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap`` apart, summing ``count_col``.

    Sessions run from ``session_start`` to ``session_end``; a single event is a zero-length session.
    """
    aggregations = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(count_col).alias(count_col),
    )
    # Sessions that start in the same time bucket of width ``gap`` always merge.
    buckets = sessions.groupBy(
        key, time_bucket("session_start", gap).alias("slice")
    ).agg(*aggregations)
    key_window = Window.partitionBy(key).orderBy("slice")
    max_prior_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.withColumn(
        "opens",
        micros_between(max_prior_end, "session_start") > duration_to_micros(gap),
    )
    buckets = buckets.withColumn("session", count_if("opens").over(key_window))
    return buckets.groupBy(key, "session").agg(*aggregations).drop("session")
