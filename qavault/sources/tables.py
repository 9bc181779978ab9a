"""Batch and streaming readers for the site's Parquet exports and incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from qavault.model.exports import (
    BADGES,
    COMMENTS,
    POST_LINKS,
    POSTS,
    TAGS,
    USERS,
    VOTES,
    Export,
)
from qavault.sources.files import escape_glob

STREAM_OPTIONS = {
    # Cap the micro-batch size so that a restart reprocesses only a small part of a backlog.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
}

_VERSION_COLUMNS = "update_id bigint, exported_at timestamp_ntz"
_CSV_RECORD_COLUMNS = "record_id bigint, file_id bigint, file_name string, header_line string, record_text string"


def source_schema(export: Export, updates: bool = False) -> str:
    """Return the DDL schema of an export or its updates table, keeping source misspellings."""
    columns = [
        f"`{field.delivered_header.lower()}` {field.type}" for field in export.fields
    ]
    return ", ".join([_VERSION_COLUMNS, *columns] if updates else columns)


def fix_column_names(df: DataFrame, export: Export) -> DataFrame:
    """Correct the export's misspelled column names in ``df``."""
    renames = {old.lower(): new.lower() for old, new in export.header_repairs.items()}
    return df.withColumnsRenamed(renames) if renames else df


class SiteTables:
    """The source tables in one directory. Each ``<name>.parquet`` is a file or a directory.

    Schemas are explicit, so opening a table triggers no Spark job. Values are returned uncleaned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table}.parquet"

    def export(self, export: Export) -> DataFrame:
        """Read the full export."""
        return fix_column_names(self._read(export.table, source_schema(export)), export)

    def updates(self, export: Export) -> DataFrame:
        """Read the updated versions of an export's rows, with ``update_id`` and ``exported_at``."""
        schema = source_schema(export, updates=True)
        return fix_column_names(self._read(export.updates_table, schema), export)

    def stream(self, export: Export, updates: bool = False) -> DataFrame:
        """Read an export, or its updates, as a file stream."""
        path = escape_glob(self.path(export.updates_table if updates else export.table))
        # A file stream requires a directory or a glob; a glob also supports single-file tables.
        pattern = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(source_schema(export, updates))
        return fix_column_names(
            reader.options(**STREAM_OPTIONS).parquet(pattern), export
        )

    @property
    def users(self) -> DataFrame:
        return self.export(USERS)

    @property
    def posts(self) -> DataFrame:
        return self.export(POSTS)

    @property
    def comments(self) -> DataFrame:
        return self.export(COMMENTS)

    @property
    def votes(self) -> DataFrame:
        return self.export(VOTES)

    @property
    def badges(self) -> DataFrame:
        return self.export(BADGES)

    @property
    def tags(self) -> DataFrame:
        return self.export(TAGS)

    @property
    def post_links(self) -> DataFrame:
        return self.export(POST_LINKS)

    @property
    def csv_records(self) -> DataFrame:
        """The unparsed records of additional CSV files, each with its file's header."""
        return self._read("qa_csv_records", _CSV_RECORD_COLUMNS)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(escape_glob(self.path(table)))
