"""Clean source values for storage: parse strings, fill nulls, trim and truncate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from qavault.functions.dates import parse_timestamp
from qavault.functions.numbers import zero_if_null, parse_integer, truncate_float
from qavault.functions.text import clean_text, present, strip_whitespace
from qavault.model.exports import NUMBER, TEXT, TIMESTAMP, Export, Field


def parse_field(text: Column, field: Field) -> Column:
    """Parse ``text`` as the field's type, returning null for null or malformed input."""
    if field.type == NUMBER:
        return parse_integer(text)
    if field.type == TIMESTAMP:
        return parse_timestamp(text)
    return text


def parse_field_with_default(text: Column, field: Field) -> Column:
    """Like :func:`parse_field`, but null numbers become 0 to distinguish them from invalid ones."""
    return parse_field(
        coalesce(text, lit("0")) if field.type == NUMBER else text, field
    )


def is_malformed(text: Column, field: Field) -> Column:
    """Check whether ``text`` is non-null but cannot be parsed as the field's type."""
    return text.isNotNull() & parse_field(text, field).isNull()


def clean_column(export: Export, name: str) -> Column:
    """Clean the export's typed column ``name`` for storage in the vault."""
    (field,) = export.pick(name)
    return _clean_value(col(name), field, export).alias(name)


def attribute_values(
    df: DataFrame, fields: Sequence[Field], export: Export | None
) -> list[Column]:
    """Return a cleaned column for each of ``fields``, matched case-insensitively in ``df``.

    Null numbers become 0, fractional parts are dropped, and text is trimmed and truncated. Missing
    text is filled only if an ``export`` supplies the rules. Values that cannot be converted and
    fields that are missing from ``df`` become null.
    """
    column_types = {column.name.lower(): column.dataType for column in df.schema}

    def convert_field(field: Field) -> Column:
        source_type = column_types.get(field.name)
        column = col(field.name)
        if source_type is None:
            return lit(None).cast(field.type)
        if source_type.simpleString() == field.type:
            return _clean_value(column, field, export)
        if isinstance(source_type, StringType):
            return parse_field_with_default(present(column), field)
        if field.type != NUMBER:
            return _clean_value(column.try_cast(field.type), field, export)
        is_float = isinstance(source_type, FloatType | DoubleType)
        return (
            truncate_float(column)
            if is_float
            else zero_if_null(column).try_cast(NUMBER)
        )

    return [convert_field(field).alias(field.name) for field in fields]


def _clean_value(column: Column, field: Field, export: Export | None) -> Column:
    if field.type == NUMBER:
        return zero_if_null(column)
    if field.type != TEXT:
        return column
    if export is None:
        return strip_whitespace(column, field.max_length)
    return clean_text(column, field.max_length, export.text_fill, export.markers)


def infer_fields(df: DataFrame) -> tuple[Field, ...]:
    """Infer field definitions for a table with no declared schema.

    Numeric columns map to integers. String columns with "date" or "time" in their name map to
    timestamps.
    """

    def infer_type(column: StructField) -> str:
        if isinstance(column.dataType, NumericType):
            return NUMBER
        if isinstance(column.dataType, StringType):
            name = column.name.lower()
            return TIMESTAMP if "date" in name or "time" in name else TEXT
        return column.dataType.simpleString()

    return tuple(Field(column.name, infer_type(column)) for column in df.schema)
