"""Ad hoc SQL queries over the vault tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from qavault.functions.keys import register_hash_function
from qavault.runtime import checkpoint
from qavault.sources.warehouse import Snapshot

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryResult:
    """The rows and row count of an executed query."""

    rows: DataFrame
    row_count: int


def register_views(vault: Snapshot) -> None:
    """Register a temp view named after each table, and ``sha256(text)`` for computing hash keys."""
    for name in vault.tables():
        vault.read(name).createOrReplaceTempView(name)
    register_hash_function(vault.spark)


def select(
    vault: Snapshot, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return a lazy DataFrame for a SELECT, binding each ``:name`` marker from ``parameters``.

    Invalid SQL and non-query statements raise the underlying Spark exception.
    """
    register_views(vault)
    # Spark runs commands eagerly, so wrap the statement in parentheses, where only queries parse.
    query = f"(\n{statement.strip().removesuffix(';')}\n)"
    return vault.spark.sql(query, args=dict(parameters or {}))


def execute(
    vault: Snapshot, statement: str, parameters: Mapping[str, Any] | None = None
) -> QueryResult:
    """Run :func:`select` once and checkpoint the result to shared storage, preserving row order."""
    result_df = checkpoint(select(vault, statement, parameters))
    row_count = result_df.count()
    logger.log(
        logging.INFO if row_count else logging.WARNING,
        "the query gave %d rows",
        row_count,
    )
    return QueryResult(result_df, row_count)
