"""Read a vault dumped by another system into three Parquet tables: hubs, satellites and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, unhex, when

from qavault.model.vault import Hub, Link, Satellite, VaultTable
from qavault.sources.files import escape_glob
from qavault.sources.tables import SiteTables

# Each has ``row_id`` and ``table_name``, followed by the columns of all vault tables of its type.
DUMP_TABLES = {
    Hub: "qa_vault_hubs",
    Satellite: "qa_vault_satellites",
    Link: "qa_vault_links",
}


def read_dumped(dump: SiteTables, table: VaultTable) -> DataFrame:
    """Read all rows of one vault table, including invalid ones, each with its ``row_id``."""
    key_columns = {column.name for column in table.columns if column.type == "binary"}
    column_types = {
        column.name: column.type for column in table.columns
    } | dict.fromkeys(key_columns, "string")
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    reader = dump.spark.read.schema(f"row_id bigint, table_name string, {schema}")
    df = reader.parquet(escape_glob(dump.path(DUMP_TABLES[type(table)])))
    columns = [
        _binary_key(name).alias(name) if name in key_columns else name
        for name in column_types
    ]
    return df.filter(col("table_name") == table.name).select(*columns, "row_id")


def _binary_key(name: str) -> Column:
    """Decode a lowercase hex key into its 32 bytes.

    Malformed keys are prefixed with 33 zero bytes, so they stay readable and cannot collide with
    other keys.
    """
    raw_key = col(name)
    malformed_key = concat(lit(bytes(33)), raw_key.cast("binary"))
    return when(raw_key.rlike(r"\A[0-9a-f]{64}\z"), unhex(raw_key)).otherwise(
        malformed_key
    )
