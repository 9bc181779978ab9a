"""Validate constraints before committing the replacement of a vault table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from qavault.errors import ConstraintError
from qavault.model.vault import Hub, VaultTable
from qavault.operators.constraints import column_violation_predicates
from qavault.sources.warehouse import Warehouse


def validate_and_replace(
    warehouse: Warehouse, table: VaultTable, rows: DataFrame
) -> int:
    """Replace ``table`` with ``rows`` and return the row count.

    Raises :class:`ConstraintError` and leaves the stored table unchanged if there is a duplicate
    key, a null key or audit value, or text that exceeds its maximum length.
    """
    with warehouse.transaction() as txn:
        txn.replace(table.name, rows)
        # Check the written files so ``rows`` is computed once and only validated data is committed.
        return check_constraints(table, txn.read(table.name))


def check_constraints(table: VaultTable, rows: DataFrame) -> int:
    """Return the row count, or raise :class:`ConstraintError` if ``rows`` violate a constraint."""
    # A hub's business key determines its hash key and is a quarter of the bytes to shuffle.
    key_columns = [table.business_key] if isinstance(table, Hub) else table.primary_key
    is_invalid = expr(" OR ".join(column_violation_predicates(table.columns).values()))
    stats = (
        rows.groupBy(*key_columns)
        .agg(count("*").alias("rows"), count_if(is_invalid).alias("invalid"))
        .selectExpr(
            "sum(rows) rows", "sum(invalid) invalid", "count_if(rows > 1) repeated"
        )
        .first()
    )
    if stats.invalid:
        raise ConstraintError(
            table.name, f"{stats.invalid} have a null key or an invalid value"
        )
    if key_columns and stats.repeated:
        raise ConstraintError(table.name, f"{stats.repeated} keys occur more than once")
    return stats.rows or 0
