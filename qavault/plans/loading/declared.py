"""Load additional Parquet tables into the vault from declarative feed definitions."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from qavault.model.declarations import declare_feed
from qavault.model.vault import Feed
from qavault.plans.loading.refresh import load_feeds
from qavault.sources.files import escape_glob
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import Warehouse


def load_declared(
    warehouse: Warehouse,
    source_dir: str,
    declarations: Iterable[Mapping[str, Any]],
    load_date: datetime,
) -> list[Feed]:
    """Load each declared entity from ``<source>.parquet`` in ``source_dir`` and return the feeds.

    Each entity must be listed after the entities that its links reference.
    """
    feeds = [declare_feed(declaration) for declaration in declarations]
    tables = SiteTables(warehouse.spark, source_dir)
    reader = warehouse.spark.read
    sources = {
        feed: [reader.parquet(escape_glob(tables.path(feed.source)))] for feed in feeds
    }
    load_feeds(warehouse, sources, load_date)
    return feeds
