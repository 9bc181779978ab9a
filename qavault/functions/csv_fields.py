"""Parse fields from raw CSV records, each of which has its own header.

``from_csv`` applies one fixed schema by position and does not report a record's field count.
These expressions resolve fields by name for each row, so mixed layouts are parsed in one pass.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from qavault.functions.columns import ColumnOrName

# Possessive quantifiers avoid backtracking and deep recursion on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"({_QUOTED}|[^,]*+),"


def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a quoted field and unescape its doubled quotes."""
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def field_at(fields: ColumnOrName, position: Column) -> Column:
    """Return the raw field at 1-based ``position``, or null if that is 0 or out of range."""
    return get(fields, (position - 1).cast("int"))
