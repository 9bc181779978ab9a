"""Helpers for writing test data as the site's Parquet tables or CSV exports.

Rows are dicts keyed by canonical column name; missing columns are written as null.
"""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from qavault.model.exports import EXPORTS, NUMBER, TEXT, TIMESTAMP, Export, Field
from qavault.model.site import VAULT_TABLES
from qavault.sources.vault_dump import DUMP_TABLES

_ARROW_TYPES = {
    NUMBER: pa.int64(),
    TEXT: pa.string(),
    TIMESTAMP: pa.timestamp("us"),
    "double": "double",
}
_VERSION_FIELDS = (Field("update_id", NUMBER), Field("exported_at", TIMESTAMP))


def _make_fields(**types: str) -> tuple[Field, ...]:
    return tuple(Field(name, data_type) for name, data_type in types.items())


def _dump_fields(table_type: type) -> tuple[Field, ...]:
    columns = (
        col
        for table in VAULT_TABLES
        if isinstance(table, table_type)
        for col in table.columns
    )
    types = {col.name: TEXT if col.type == "binary" else col.type for col in columns}
    return _make_fields(row_id=NUMBER, table_name=TEXT, **types)


TABLE_SCHEMAS = {
    **{name: _dump_fields(table_type) for table_type, name in DUMP_TABLES.items()},
    **{export.table: export.fields for export in EXPORTS},
    **{
        export.updates_table: _VERSION_FIELDS + export.fields
        for export in EXPORTS
        if export.updates_table
    },
    "qa_csv_records": _make_fields(
        record_id=NUMBER,
        file_id=NUMBER,
        file_name=TEXT,
        header_line=TEXT,
        record_text=TEXT,
    ),
    "customer": _make_fields(c_custkey=NUMBER),
    "orders": _make_fields(
        o_orderkey=NUMBER,
        o_custkey=NUMBER,
        o_orderstatus=TEXT,
        o_totalprice="double",
        o_orderdate=TIMESTAMP,
        o_orderpriority=TEXT,
    ),
}


def append_table_file(data_dir, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    columns = {}
    for field in TABLE_SCHEMAS[table]:
        values = [row.get(field.name) for row in rows]
        columns[field.delivered_header.lower()] = pa.array(
            values, _ARROW_TYPES[field.type]
        )
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(pa.table(columns), path / "_incoming")
    (path / "_incoming").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def write_site(data_dir, **tables: list[dict]) -> str:
    """Write all tables and return the directory. Tables not provided are written empty."""
    for table in TABLE_SCHEMAS:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def write_csv(
    path, export: Export, rows: list[dict], fields=None, line_end="\r\n"
) -> str:
    """Write a CSV file with a header row. ``fields`` defaults to all of the export's fields."""
    fields = fields or export.fields
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(field.delivered_header for field in fields)
        writer.writerows([row.get(field.name) for field in fields] for row in rows)
    return str(path)


def write_csv_site(data_dir, **tables: list[dict]) -> str:
    """Write the seven CSV exports and return the directory."""
    for export in EXPORTS:
        write_csv(
            Path(data_dir) / export.file_name, export, tables.get(export.table, [])
        )
    return str(data_dir)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to row dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]
