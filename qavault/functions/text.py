"""Text cleaning: missing-value markers, whitespace and length limits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    split,
    substring,
    when,
)

from qavault.functions.columns import ColumnOrName, as_column

# Null markers written by spreadsheets and DataFrame libraries. Matched exactly, before trimming.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace; the highest code point is U+3000. Spark's trim removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def present(text: ColumnOrName, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return ``text`` unchanged, or null if it is empty or one of ``markers``."""
    text = as_column(text)
    # ``array_contains`` compares lengths first, whereas ``isin`` would hash every string in full.
    missing_values = split(lit("\n".join(("", *markers))), "\n")
    return when(~array_contains(missing_values, text), text)


def strip_whitespace(text: ColumnOrName, max_length: int | None = None) -> Column:
    """Trim leading and trailing whitespace, then truncate to ``max_length`` code points."""
    trimmed = btrim(text, lit(WHITE_SPACE))
    return trimmed if max_length is None else substring(trimmed, 1, max_length)


def clean_text(
    text: ColumnOrName,
    max_length: int | None = None,
    fill: str = "",
    markers: Sequence[str] = MISSING_MARKERS,
) -> Column:
    """Trim and truncate text for storage in the vault, replacing missing values with ``fill``.

    Not idempotent: ``' NA '`` becomes ``'NA'``, which a second pass would treat as missing.
    """
    return coalesce(strip_whitespace(present(text, markers), max_length), lit(fill))


def words(*texts: ColumnOrName) -> Column:
    """Return the distinct lowercase words in ``texts``, or an empty array if all are null."""
    joined = concat_ws(" ", *texts)
    return array_distinct(
        regexp_extract_all(lower(joined), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
