"""Reassemble multiline CSV records, processing each file in parallel across tasks.

The files must have passed :func:`check_file_quoting`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    least,
    lit,
    max_by,
    raise_error,
    sort_array,
    struct,
    when,
)

from qavault.sources.csv_quoting import (
    BLOCK_KEY,
    BROKEN,
    INSIDE,
    OUTSIDE,
    summarize_blocks,
)

_SPLITS_CHANGED_MESSAGE = (
    " was split into other blocks while it was being read; run the load again"
)


def reassemble_records(lines: DataFrame) -> DataFrame:
    """Return each record from :func:`read_lines` as a single ``line`` with its ``file``, unordered.

    The files are scanned twice, and Spark sizes the splits by the cores available at scan time.
    If the splits differ between the two scans, the job fails instead of losing records.
    """
    block_window = Window.partitionBy(BLOCK_KEY).orderBy("position")
    lines = lines.join(_compute_block_start_states(lines), BLOCK_KEY, "left")
    splits_changed_error = raise_error(concat("file", lit(_SPLITS_CHANGED_MESSAGE)))
    lines = lines.withColumn("opening", coalesce("opening", splits_changed_error))
    lines = _with_quote_states(lines, block_window, col("opening"))
    fragments = (
        lines.withColumn(
            "number", count_if(col("before") == OUTSIDE).over(block_window)
        )
        .groupBy(*BLOCK_KEY, "opened_in", "number")
        .agg(_concat_lines("position"), max_by("after", "position").alias("after"))
    )
    # Only records that cross a block boundary are shuffled a second time.
    is_complete = (col("number") > 0) & (col("after") == OUTSIDE)
    first_block = when(col("number") > 0, col("block")).otherwise(col("opened_in"))
    cross_block_records = (
        fragments.filter(~is_complete)
        .groupBy("file", first_block)
        .agg(_concat_lines("block"))
    )
    return (
        fragments.filter(is_complete)
        .select("file", "line")
        .union(cross_block_records.select("file", "line"))
    )


def _concat_lines(order: str) -> Column:
    sorted_lines = sort_array(collect_list(struct(order, "line")))
    return array_join(sorted_lines["line"], "\n").alias("line")


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's start state and the block where its carried-over record began."""
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = _with_quote_states(summarize_blocks(lines), file_window, lit(OUTSIDE))
    has_boundary = (col("before") == OUTSIDE) | col("ends_a_record")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opened_in = (
        F.max(when(has_boundary, col("block")))
        .over(preceding_window)
        .alias("opened_in")
    )
    return blocks.select(*BLOCK_KEY, col("before").alias("opening"), opened_in)


def _with_quote_states(
    df: DataFrame, window: WindowSpec, start_state: Column
) -> DataFrame:
    """Add the quote states ``before`` and ``after`` each line or block of well-formed files.

    A row preserves the state, toggles it, or resets it to a fixed value. The state can therefore
    be derived from the last reset and the number of toggles since.
    """
    is_toggle = expr(f"from_outside = {INSIDE} AND from_inside = {OUTSIDE}")
    is_reset = expr(
        f"from_outside = from_inside OR {BROKEN} IN (from_outside, from_inside)"
    )
    df = df.withColumn("swaps", count_if(is_toggle).over(window))
    reset_offset = when(is_reset, least("from_outside", "from_inside") - col("swaps"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_offset = coalesce(
        last(reset_offset, ignorenulls=True).over(preceding_window), start_state
    )
    df = df.withColumn(
        "before", (last_offset + col("swaps") - is_toggle.cast("int")) % 2
    )
    return df.withColumn(
        "after", expr(f"if(before = {OUTSIDE}, from_outside, from_inside)")
    )
