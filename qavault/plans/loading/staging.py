"""Parse a CSV export once into a typed Parquet staging table, so later steps can prune columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, isnotnull, isnull, transform, when

from qavault.errors import ExportError
from qavault.functions.text import present
from qavault.model.exports import NUMBER, TIMESTAMP, Export
from qavault.operators.cleaning import parse_field
from qavault.runtime import temporary_path
from qavault.sources.csv_files import SURPLUS_COLUMN, read_csv
from qavault.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StagedExport:
    """A staging table and the columns of its source files, indexed by ``layout``."""

    table: DataFrame
    layouts: list[list[str]]

    @property
    def rows(self) -> DataFrame:
        """All records with all declared columns; null where a value or a column was missing."""
        return self.table.drop("layout", "defect")

    @property
    def parts(self) -> list[DataFrame]:
        """One DataFrame per layout, containing only that layout's columns.

        The vault applies defaults to nulls but not to absent columns, so it must distinguish them.
        """
        return [
            self.table.filter(col("layout") == index).select(columns)
            for index, columns in enumerate(self.layouts)
        ]


def stage_csv(staging: Warehouse, export: Export, path: str) -> StagedExport:
    """Stage the CSV file or directory at ``path`` as the typed table ``stg_<file name>``.

    Text is preserved verbatim. Raises :class:`ExportError` and commits nothing if a record has an
    extra field, a malformed number or, with ``export.strict_dates``, a malformed date.
    All declared columns are validated, including those that the vault does not store.
    """
    table_name = f"stg_{export.file_name.removesuffix('.csv').lower()}"
    with temporary_path(
        staging.spark, "files"
    ) as temp_dir, staging.transaction() as txn:
        raw_csv = read_csv(staging.spark, path, export, temp_dir)
        txn.replace(table_name, _parse_columns(raw_csv.rows, export))
        invalid_df = (
            txn.read(table_name).filter("defect IS NOT NULL").select("id", "defect")
        )
        for record_id, parse_error in invalid_df.orderBy("id").limit(1).collect():
            count = invalid_df.count()
            raise ExportError(
                f"{path} has {count} bad records; that with Id {record_id} has {parse_error}"
            )
    return StagedExport(txn.read(table_name), raw_csv.layouts)


def _parse_columns(raw_df: DataFrame, export: Export) -> DataFrame:
    """Parse the declared columns and report each record's first parse error in ``defect``."""
    strict_types = (NUMBER, TIMESTAMP) if export.strict_dates else (NUMBER,)
    # Remove null markers in a single array transform. With one expression per column, the generated
    # code for a wide export is too large for the JVM to compile and runs three times slower.
    field_array = array(*(field.name for field in export.fields))
    raw_values = transform(
        field_array, lambda value: present(value, export.markers)
    ).alias("raw")

    parsed_columns = {}
    parse_error = when(col(SURPLUS_COLUMN) != "", "a surplus field")
    for index, field in enumerate(export.fields):
        value = expr(f"get(raw, {index})")
        parsed_columns[field.name] = parse_field(value, field)
        if field.type in strict_types:
            is_malformed = isnull(field.name) & isnotnull(value)
            parse_error = parse_error.when(is_malformed, f"a malformed {field.header}")
    return (
        raw_df.select(raw_values, SURPLUS_COLUMN, "layout")
        .withColumns(parsed_columns)
        .select(*parsed_columns, "layout", parse_error.alias("defect"))
    )
