"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, month, trunc, when, year

from qavault.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"


def moment(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]`` with up to six fractional digits; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    elapsed = as_column(end) - as_column(start)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(moment(_EPOCH), timestamp)


def to_seconds(micros: ColumnOrName) -> Column:
    """Convert microseconds to fractional seconds."""
    return as_column(micros) / MICROS_PER_SECOND


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the chronological index of the ``width``-sized bucket containing ``timestamp``."""
    return call_function(
        "div",
        micros_between(moment(datetime.min), timestamp),
        lit(duration_to_micros(width)),
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to a date."""
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return trunc(day_of(timestamp), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(timestamp) * 12 + month(timestamp)
