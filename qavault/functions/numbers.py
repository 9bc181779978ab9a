"""Numeric helpers: converting strings and floats to integers, and exactly rounded means."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    nullif,
    substring_index,
    when,
)

from qavault.functions.columns import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def zero_if_null(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; null if invalid or on overflow.

    The value is never cast to a float, so ids above 2**53 stay exact.
    """
    text = as_column(text)
    return when(
        text.rlike(_NUMBER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def truncate_float(number: ColumnOrName) -> Column:
    """Cast a float to bigint, truncating toward zero; 0 for null and NaN, null on overflow."""
    filled = nanvl(zero_if_null(number), lit(0.0))
    # The cast alone would clamp exactly 2**63 to the largest bigint.
    return when(filled < 2.0**63, filled.try_cast("bigint"))


def wide(number: ColumnOrName) -> Column:
    """Widen a bigint to a decimal so that sums and products of microseconds cannot overflow."""
    return as_column(number).cast("decimal(19,0)")


def rounded_mean(total: ColumnOrName, count: ColumnOrName, unit: int = 1) -> Column:
    """Return ``total / count / unit``, rounded half away from zero to two decimals.

    Rounding uses integer arithmetic because, as a float, 201 / 200 is just below 1.005.
    Returns null if ``count`` is null or 0.
    """
    total = as_column(total).cast("decimal(35,0)")
    divisor = nullif(wide(count), lit(0)) * unit
    rounding_offset = when(total < 0, -divisor).otherwise(divisor)
    return call_function("div", total * 200 + rounding_offset, divisor * 2) / 100
