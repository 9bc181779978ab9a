"""Exceptions raised for invalid input or declarations."""


class VaultError(Exception):
    """Base class for all qavault errors."""


class DeclarationError(VaultError):
    """A hub, link or satellite declaration is invalid and cannot be loaded."""


class ExportError(VaultError):
    """An export is missing, lacks a required column or contains a malformed value."""


class ConstraintError(VaultError):
    """A write violated a table constraint and was rejected; the stored table is unchanged."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"{table} rejected the rows: {reason}")
        self.table = table


class MissingTableError(VaultError):
    """Required tables are missing from the warehouse."""

    def __init__(self, *tables: str):
        super().__init__(f"missing tables: {', '.join(tables)}")
        self.tables = tables


class ConcurrentWriteError(VaultError):
    """A concurrent writer modified a table first; nothing in this transaction was committed."""


class StaleProgressError(VaultError):
    """A stream's saved progress is out of sync with its target tables."""


class ConvergenceError(VaultError):
    """An iterative algorithm reached its iteration limit without converging."""
