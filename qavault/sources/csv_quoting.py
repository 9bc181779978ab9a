"""Quoting validation for all CSV files, run in Spark before any record is parsed.

A record ends at an LF or CRLF outside quotes. A quote opens a quoted value only at the start of a
field; elsewhere in an unquoted field it is a literal character. A quoted value must be closed, and
its field must end at the closing quote. A file that violates these rules is rejected entirely,
because its subsequent record boundaries cannot be determined.

A task that starts mid-file cannot know whether it is inside a quoted value. Each line, and then
each block, is therefore summarized as a state transition: its end state for either start state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from qavault.sources.files import file_reader, escape_glob

OUTSIDE, INSIDE, BROKEN = 0, 1, 2
MAX_HEADER_LENGTH = 16 * 2**10
# The columns that identify the file split assigned to a task.
BLOCK_KEY = ["file", "block", "block_length"]

# Possessive quantifiers avoid backtracking and deep recursion on long lines.
_OPEN_VALUE = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_OPEN_VALUE}"|(?!")[^,]*+)'
_ENDS_OUTSIDE_QUOTES = rf"\A(?:{_FIELD},)*+{_FIELD}\r?\z"
_ENDS_INSIDE_QUOTES = rf"\A(?:{_FIELD},)*+{_OPEN_VALUE}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its location and end states ``from_outside`` and ``from_inside``."""

    def compute_end_state(start_state: int) -> Column:
        text = concat(lit('"'), "value") if start_state == INSIDE else col("value")
        return (
            when(~col("value").contains('"'), start_state)
            .when(text.rlike(_ENDS_OUTSIDE_QUOTES), OUTSIDE)
            .when(text.rlike(_ENDS_INSIDE_QUOTES), INSIDE)
            .otherwise(BROKEN)
        )

    return (
        file_reader(spark)
        .text(escape_glob(path), lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            col("_metadata.file_block_length").alias("block_length"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
            compute_end_state(OUTSIDE).alias("from_outside"),
            compute_end_state(INSIDE).alias("from_inside"),
        )
    )


def summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute both end states per block of :func:`read_lines`, and the first block's ``header``.

    ``ends_a_record`` indicates whether a record that is open at the block's start ends within it.
    """
    min_by_args = f"left(line, {MAX_HEADER_LENGTH}), position"
    blocks = lines.groupBy(BLOCK_KEY).agg(
        _collect_transitions("position"),
        expr(f"min_by({min_by_args}) FILTER (WHERE block = 0) AS header"),
        expr(f"bool_or(from_inside = {OUTSIDE}) AS ends_a_record"),
        expr(f"bool_or(from_outside = {INSIDE}) AS spans_lines"),
    )
    end_states = {
        "from_outside": _apply_transitions(OUTSIDE),
        "from_inside": _apply_transitions(INSIDE),
    }
    return blocks.withColumns(end_states).drop("steps")


def check_file_quoting(lines: DataFrame) -> DataFrame:
    """Return each ``file`` with its ``header``, final quote ``state`` and ``spans_lines`` flag."""
    files = (
        summarize_blocks(lines)
        .groupBy("file")
        .agg(
            _collect_transitions("block"),
            F.max(strip_carriage_return("header")).alias("header"),
            bool_or("spans_lines").alias("spans_lines"),
        )
    )
    return files.withColumn("state", _apply_transitions(OUTSIDE)).drop("steps")


def strip_carriage_return(column: str) -> Column:
    """Remove one trailing carriage return from ``column``, if present."""
    return expr(
        f"if(endswith({column}, '\\r'), left({column}, length({column}) - 1), {column})"
    )


def _collect_transitions(order: str) -> Column:
    """Aggregate the rows that can change the quote state into an array sorted by ``order``."""
    changes_state = f"from_outside != {OUTSIDE} OR from_inside != {INSIDE}"
    transition = f"struct({order}, from_outside, from_inside)"
    return expr(
        f"sort_array(collect_list({transition}) FILTER (WHERE {changes_state})) AS steps"
    )


def _apply_transitions(start_state: int) -> Column:
    when_clauses = (
        f"WHEN {OUTSIDE} THEN step.from_outside WHEN {INSIDE} THEN step.from_inside"
    )
    return expr(
        f"aggregate(steps, {start_state}, (now, step) -> CASE now {when_clauses} ELSE now END)"
    )
