"""Map raw CSV records to columns by header name and parse them into typed values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    split,
    transform,
    when,
)

from qavault.functions.csv_fields import field_at, split_record, unquote
from qavault.functions.text import present, strip_whitespace
from qavault.model.exports import TEXT, Export, Field
from qavault.operators.cleaning import parse_field_with_default


def filter_records_by_export(records: DataFrame, *exports: Export) -> DataFrame:
    """Return the records whose file name matches one of ``exports``."""
    return records.filter(
        col("file_name").isin([export.file_name for export in exports])
    )


def extract_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add the ``header`` and ``fields`` arrays and one string column per field to ``records``.

    A value is null if its column is not in the header, the record has too few fields, or the
    value is missing. Values are unquoted as a single array to keep the generated code small.
    """
    raw_values = transform(
        array(*map(position, fields)), lambda pos: field_at("fields", pos)
    )
    values = transform(transform(raw_values, unquote), lambda value: present(value))
    return (
        records.withColumns(
            {"header": split("header_line", ","), "fields": split_record("record_text")}
        )
        .withColumn("values", values)
        .withColumns(
            {field.name: get("values", index) for index, field in enumerate(fields)}
        )
    )


def position(field: Field) -> Column:
    """Return the 1-based ``header`` index of the field or its known misspelling, or 0 if absent."""
    pos = array_position("header", field.header)
    if field.misspelling:
        return when(pos > 0, pos).otherwise(array_position("header", field.misspelling))
    return pos


def bind_by_header(records: DataFrame, export: Export) -> DataFrame:
    """Map the export's records to its declared columns, leaving the values as strings.

    ``too_many_fields`` flags records with more fields than their header.
    """
    return extract_fields(
        filter_records_by_export(records, export), export.fields
    ).select(
        "record_id",
        *(field.name for field in export.fields),
        (size("fields") > size("header")).alias("too_many_fields"),
    )


def coerce_values(
    records: DataFrame, export: Export, fields: Sequence[Field]
) -> DataFrame:
    """Clean and cast the export's ``fields`` to their vault types without rejecting any record.

    Missing values get defaults; malformed values and columns absent from a file become null.
    """

    def coerce_field(field: Field) -> Column:
        if field.type == TEXT:
            value = coalesce(
                strip_whitespace(field.name, field.max_length), lit(export.text_fill)
            )
        else:
            value = parse_field_with_default(col(field.name), field)
        return when(position(field) > 0, value).alias(field.name)

    return extract_fields(filter_records_by_export(records, export), fields).select(
        "record_id", *map(coerce_field, fields)
    )
