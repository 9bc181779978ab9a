"""Cascade deletes to preserve referential integrity when a hub is replaced."""

from collections.abc import Collection

from qavault.model.site import VAULT_TABLES
from qavault.model.vault import Hub
from qavault.operators.skew import join_parent
from qavault.sources.warehouse import Snapshot, Transaction


def find_referencing_tables(
    snapshot: Snapshot, hubs: Collection[Hub]
) -> dict[str, dict[str, Hub]]:
    """Map each stored table that may reference ``hubs`` to its foreign keys into those hubs.

    Covers the site's built-in tables and any other link with a column named after a hub's hash key.
    """
    declared_keys = {table.name: table.foreign_keys for table in VAULT_TABLES}
    references = {}
    for name in filter(snapshot.has_files, snapshot.tables()):
        if name in declared_keys:
            foreign_keys = declared_keys[name]
        elif name.startswith("link_"):
            foreign_keys = {
                hub.hash_key: hub
                for hub in hubs
                if hub.hash_key in snapshot.columns(name)
            }
        else:
            continue
        references[name] = {
            column: hub for column, hub in foreign_keys.items() if hub in hubs
        }
    return {
        name: foreign_keys for name, foreign_keys in references.items() if foreign_keys
    }


def drop_dangling(change: Transaction, name: str, pointers: dict[str, Hub]) -> None:
    """Delete rows where any foreign key in ``pointers`` is null or missing from its hub."""
    df = change.read(name)
    for column, hub in pointers.items():
        hub_keys = change.read(hub.name).select(hub.hash_key).toDF(column)
        df = join_parent(df, hub_keys, column, "left_semi")
    change.replace(name, df.select(change.columns(name)))
