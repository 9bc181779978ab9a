"""Read CSV exports, mapping columns to the declared schema by name using each file's header.

Spark's built-in reader processes a multiline file in a single task, applies one file's header to
all others, and silently loses records after an unclosed quote. Files of every size are therefore
read as text lines, in blocks: the first pass validates quoting and extracts the headers, and the
second parses the records.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    desc,
    get,
    lit,
    split,
    transform,
    when,
)

from qavault.errors import ExportError
from qavault.functions.csv_fields import split_record, unquote
from qavault.model.exports import Export
from qavault.operators.skew import HotKeys
from qavault.runtime import materialize
from qavault.sources.csv_quoting import (
    BROKEN,
    INSIDE,
    MAX_HEADER_LENGTH,
    check_file_quoting,
    read_lines,
    strip_carriage_return,
)
from qavault.sources.csv_splitting import reassemble_records
from qavault.sources.files import HadoopFiles

# Holds a record's first field beyond the header's columns; null or empty in a valid record.
SURPLUS_COLUMN = "surplus_field"

_QUOTING_ERRORS = {
    INSIDE: "has a quoted value that is never closed",
    BROKEN: "has text after a closing quote, or an unclosed quote before that",
}
# Above this many distinct first lines, the files are assumed to have no headers.
_MAX_LAYOUTS = 1000


@dataclass(frozen=True)
class CsvExport:
    """Parsed records as strings, and the declared columns present for each ``layout`` index.

    ``rows`` contains every declared column, :data:`SURPLUS_COLUMN` and ``layout``. Values are
    exactly as written, and null if the file lacks the column or the record ends before it.
    """

    rows: DataFrame
    layouts: list[list[str]]


def read_csv(
    spark: SparkSession, path: str, export: Export, scratch_path: str
) -> CsvExport:
    """Read the CSV file at ``path``, or all files under it.

    If headers differ between files, the file-to-layout mapping is stored at ``scratch_path``.
    Raises :class:`ExportError` if a required column is missing or a file's quoting is malformed.
    Blank lines and repeated headers are skipped.
    """
    if not HadoopFiles(spark).exists(path):
        raise ExportError(f"{export.file_name}: nothing to read at {path}")
    lines = read_lines(spark, path)
    files = check_file_quoting(lines)
    header_rows = _collect_distinct_headers(files, export, path)
    positions = [
        _resolve_column_positions(_parse_header(row.header, row.file), export, row.file)
        for row in header_rows
    ]

    records = (
        reassemble_records(lines)
        if any(row.spans_lines for row in header_rows)
        else lines
    )
    records = records.select("file", strip_carriage_return("line").alias("record"))
    headers = lit([row.header for row in header_rows])
    if len(header_rows) == 1:
        records = records.withColumn("layout", lit(0))
    else:
        layout = (
            (array_position(headers, col("header")) - 1).cast("int").alias("layout")
        )
        file_layouts = materialize(files.select("file", layout), scratch_path)
        records = HotKeys(lines, "file").join(records, file_layouts, "file")

    record = col("record")
    unquoted_fields = when(
        record.contains('"'), transform(split_record(record), unquote)
    )
    records = records.filter((record != "") & (record != get(headers, "layout")))
    records = records.select(
        "layout", unquoted_fields.otherwise(split(record, ",")).alias("fields")
    )

    def build_column_expr(name: str) -> str:
        indices = ", ".join(
            str(position_map.get(name, -1)) for position_map in positions
        )
        return f"get(fields, get(array({indices}), layout)) AS `{name}`"

    names = [*(field.name for field in export.fields), SURPLUS_COLUMN]
    layouts = [
        [name for name in position_map if name != SURPLUS_COLUMN]
        for position_map in positions
    ]
    return CsvExport(
        records.selectExpr(*map(build_column_expr, names), "layout"), layouts
    )


def _collect_distinct_headers(files: DataFrame, export: Export, path: str) -> list[Row]:
    """Collect each distinct ``header``, a sample ``file`` and whether any file ``spans_lines``."""
    headers = files.groupBy("state", "header").agg(
        F.min("file").alias("file"), bool_or("spans_lines").alias("spans_lines")
    )
    headers = headers.orderBy(desc("state"), "header").limit(_MAX_LAYOUTS + 1).collect()
    if not headers:
        raise ExportError(f"{export.file_name}: nothing to read at {path}")
    if quoting_error := _QUOTING_ERRORS.get(headers[0].state):
        raise ExportError(f"{headers[0].file} {quoting_error}")
    if len(headers) > _MAX_LAYOUTS:
        raise ExportError(
            f"the files in {path} start with over {_MAX_LAYOUTS} different lines"
        )
    return headers


def _parse_header(line: str, path: str) -> list[str]:
    header_error = ExportError(f"{path} does not start with a header line")
    if len(line) >= MAX_HEADER_LENGTH:
        raise header_error
    try:
        return next(csv.reader([line.removeprefix("﻿")], strict=True))
    except csv.Error as error:
        raise header_error from error


def _resolve_column_positions(
    header: list[str], export: Export, path: str
) -> dict[str, int]:
    """Map each column to read to its position in ``header``."""
    names = [export.header_repairs.get(name, name) for name in header]
    missing_columns = [name for name in export.required_headers if name not in names]
    if missing_columns:
        raise ExportError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )
    fields = [field for field in export.fields if field.header in names]
    return {field.name: names.index(field.header) for field in fields} | {
        SURPLUS_COLUMN: len(names)
    }
