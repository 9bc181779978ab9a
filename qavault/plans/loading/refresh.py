"""Full refresh of hubs, links and satellites from the exports.

Hubs are written first, followed by satellites and links. Once every hub passes validation, each
feed's tables are committed atomically, after those of the feeds it references. Attribute columns,
which make up most of the data, are never shuffled.

Loading a subset of feeds also cascades deletes to rows in other tables that reference removed keys.
"""

import hashlib
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit

from qavault.errors import DeclarationError, ExportError
from qavault.functions.dates import moment
from qavault.model.exports import EXPORT_DATE, Export
from qavault.model.site import (
    AUTHORED_COMMENT_FEED,
    COMMENT_FEED,
    FEEDS,
    LINK_POST_TAG,
    LINK_USER_COMMENT,
)
from qavault.model.vault import Feed, Link, Satellite
from qavault.operators.relational import union_by_name
from qavault.operators.vault import (
    build_hub_rows,
    build_link_rows,
    find_linkable_pairs,
    build_satellite_rows,
)
from qavault.plans.loading.cascade import drop_dangling, find_referencing_tables
from qavault.plans.loading.checked_write import check_constraints
from qavault.plans.loading.lifecycle import (
    create_vault,
    reset_vault,
    row_counts,
    verify_vault,
)
from qavault.plans.loading.staging import stage_csv
from qavault.runtime import JobPool, parallel_map, temporary_path
from qavault.sources.files import HadoopFiles, file_reader, escape_glob
from qavault.sources.tables import SiteTables, fix_column_names
from qavault.sources.warehouse import Snapshot, Warehouse, open_warehouse

logger = logging.getLogger(__name__)

_FULL_LOAD_PREFIX = "full-load:"


def refresh_vault(
    spark: SparkSession,
    source_dir: str,
    vault_location: str,
    load_date: datetime,
    feeds: Sequence[Feed] = FEEDS,
    authors: bool = False,
    resume: bool = True,
) -> DataFrame:
    """Reload the tables of ``feeds`` from their exports and return each table's ``row_count``.

    ``authors`` adds ``link_user_comment``; if that table exists, it is kept up to date regardless.
    Loading all feeds truncates ``link_post_tag``, which no export populates. Loading a subset of
    feeds commits atomically.
    """
    warehouse = Warehouse(spark, vault_location)
    has_all_feeds = set(feeds) >= set(FEEDS)
    sources = locate_exports(
        spark, source_dir, resolve_feeds(warehouse, feeds, authors)
    )
    create_vault(warehouse)
    verify_vault(warehouse.snapshot())
    load_exports(warehouse, sources, load_date, resume, together=not has_all_feeds)
    if has_all_feeds:
        reset_vault(warehouse, [LINK_POST_TAG])
    return row_counts(
        warehouse.snapshot(), [table.name for feed in feeds for table in feed.tables]
    )


def build_scratch_vault(
    spark: SparkSession, source_dir: str, *feeds: Feed
) -> Warehouse:
    """Load only ``feeds`` into a new vault in the shared scratch directory, for an ad hoc query."""
    warehouse = open_warehouse(spark)
    _load_files(
        warehouse, locate_exports(spark, source_dir, feeds), EXPORT_DATE, together=True
    )
    return warehouse


def resolve_feeds(
    warehouse: Warehouse, feeds: Iterable[Feed], authors: bool = False
) -> list[Feed]:
    """Return ``feeds``, enabling comment-author links if requested or already in the vault."""
    authors = authors or LINK_USER_COMMENT.name in warehouse.snapshot()
    return [
        AUTHORED_COMMENT_FEED if authors and feed == COMMENT_FEED else feed
        for feed in feeds
    ]


def locate_exports(
    spark: SparkSession, source_dir: str, feeds: Iterable[Feed]
) -> dict[Feed, str]:
    """Return the path of each feed's export in ``source_dir``, preferring CSV over Parquet."""
    fs = HadoopFiles(spark)
    tables = SiteTables(spark, source_dir)

    def resolve_path(export: Export) -> str:
        for path in (f"{tables.folder}/{export.file_name}", tables.path(export.table)):
            if fs.exists(path):
                return path
        raise ExportError(
            f"{source_dir} has neither {export.file_name} nor {export.table}.parquet"
        )

    return {feed: resolve_path(feed.export) for feed in feeds}


def load_exports(
    warehouse: Warehouse,
    sources: Mapping[Feed, str],
    load_date: datetime,
    resume: bool = True,
    together: bool = False,
) -> None:
    """Replace each feed's tables with the contents of the export at its source path.

    With ``resume``, a feed is skipped if it was already loaded with the same files, load date and
    parent hubs, so an interrupted load can simply be rerun.
    """
    snapshot = warehouse.snapshot()
    fingerprints = _compute_feed_fingerprints(warehouse, sources, load_date)
    pending_sources = {}
    for feed, path in sources.items():
        if resume and all(
            snapshot.stamp(table.name) == fingerprints[feed] for table in feed.tables
        ):
            logger.info("%s is loaded already", feed.source)
        else:
            pending_sources[feed] = path
    _load_files(
        warehouse, pending_sources, load_date, stamps=fingerprints, together=together
    )


def _load_files(
    warehouse: Warehouse,
    sources: Mapping[Feed, str],
    load_date: datetime,
    **options: Any,
) -> None:
    with temporary_path(warehouse.spark, "staging") as staging_dir:
        staging = Warehouse(warehouse.spark, staging_dir)
        parts = parallel_map(
            warehouse.spark,
            lambda feed: _read_export(staging, feed.export, sources[feed]),
            sources,
        )
        load_feeds(warehouse, dict(zip(sources, parts)), load_date, **options)


def load_feeds(
    warehouse: Warehouse,
    sources: Mapping[Feed, Sequence[DataFrame]],
    load_date: datetime,
    stamps: Mapping[Feed, str] | None = None,
    together: bool = False,
) -> None:
    """Replace each feed's tables with the rows of one or more typed DataFrames.

    A feed's links may reference the hubs of earlier feeds or hubs that are already stored.
    A row with an unmatched foreign key is still loaded into its hub and satellite but gets no link.

    Feeds are committed one at a time, unless ``together`` is set or other stored tables reference
    their hubs. Orphaned rows in those tables are deleted in the same commit.
    """
    keys_by_feed = {
        feed: _select_key_columns(feed, parts) for feed, parts in sources.items()
    }
    loaded_at = moment(load_date)

    with warehouse.transaction() as txn, JobPool(warehouse.spark) as pool:

        def write_hub(feed: Feed) -> None:
            df = build_hub_rows(
                feed.hub, keys_by_feed[feed], feed.key, loaded_at, lit(feed.source)
            )
            txn.replace(feed.hub.name, df)

        def write_dependent(feed: Feed, table: Satellite | Link) -> None:
            if isinstance(table, Satellite):
                df = union_by_name(
                    *(
                        build_satellite_rows(feed, part, loaded_at)
                        for part in sources[feed]
                    )
                )
            else:
                key_pairs = find_linkable_pairs(
                    feed, table, keys_by_feed[feed], txn.read
                )
                df = build_link_rows(table, key_pairs, loaded_at, lit(feed.source))
            txn.replace(table.name, df)

        hubs = {feed.hub: feed for feed in sources if feed.hub}
        list(pool.map(write_hub, hubs.values()))
        check_futures = {
            hub: pool.submit(check_constraints, hub, txn.read(hub.name)) for hub in hubs
        }
        write_futures = {
            feed: [
                pool.submit(write_dependent, feed, table) for table in feed.dependents
            ]
            for feed in sources
        }
        loaded_tables = {table.name for feed in sources for table in feed.tables}
        cascade_futures = {
            name: pool.submit(drop_dangling, txn, name, foreign_keys)
            for name, foreign_keys in find_referencing_tables(
                warehouse.snapshot(), hubs
            ).items()
            if name not in loaded_tables
        }
        for hub, check_future in check_futures.items():
            logger.info("%s has %d rows", hub.name, check_future.result())
        for feed, feed_futures in write_futures.items():
            for write_future in feed_futures:
                write_future.result()
            table_names = [table.name for table in feed.tables]
            txn.label(table_names, stamps[feed] if stamps else _FULL_LOAD_PREFIX)
            if not together and not cascade_futures:
                txn.commit(table_names)
            logger.info("%s is written", feed.source)
        for cascade_future in cascade_futures.values():
            cascade_future.result()


def is_fully_loaded(snapshot: Snapshot, table_name: str) -> bool:
    """Return whether the table is unchanged since a full load, and so has no historical rows."""
    return (snapshot.stamp(table_name) or "").startswith(_FULL_LOAD_PREFIX)


def _read_export(staging: Warehouse, export: Export, path: str) -> list[DataFrame]:
    if not path.endswith(".parquet"):
        return stage_csv(staging, export, path).parts
    df = fix_column_names(staging.spark.read.parquet(escape_glob(path)), export)
    column_names = {name.lower() for name in df.columns}
    missing_columns = [
        header
        for header in export.required_headers
        if header.lower() not in column_names
    ]
    if missing_columns:
        raise ExportError(
            f"{path} lacks the required columns {', '.join(missing_columns)}"
        )
    return [df]


def _select_key_columns(feed: Feed, parts: Sequence[DataFrame]) -> DataFrame:
    df = union_by_name(*parts)
    column_names = {name.lower() for name in df.columns}
    missing_columns = [
        column for column in feed.key_columns if column.lower() not in column_names
    ]
    if missing_columns:
        raise DeclarationError(
            f"{feed.source} lacks the key columns {', '.join(missing_columns)}"
        )
    return df.select(feed.key_columns)


def _compute_feed_fingerprints(
    warehouse: Warehouse, sources: Mapping[Feed, str], load_date: datetime
) -> dict[Feed, str]:
    """Return a fingerprint for each feed, covering every input that its tables depend on."""
    snapshot = warehouse.snapshot()
    listing_hashes = _hash_file_listings(warehouse.spark, list(sources.values()))
    fingerprints, hub_fingerprints = {}, {}
    for index, feed in enumerate(sources):
        parent_fingerprints = [
            hub_fingerprints.get(end.hub) or snapshot.stamp(end.hub.name)
            for link in feed.links
            for end in feed.foreign_ends(link)
        ]
        # A parent hub without a fingerprint may have changed, so force a reload with a random UUID.
        parent_fingerprints = [
            uuid.uuid4() if fp in (None, _FULL_LOAD_PREFIX) else fp
            for fp in parent_fingerprints
        ]
        inputs = repr((feed, load_date, listing_hashes.get(index), parent_fingerprints))
        fingerprints[feed] = (
            _FULL_LOAD_PREFIX + hashlib.sha256(inputs.encode()).hexdigest()
        )
        hub_fingerprints[feed.hub] = fingerprints[feed]
    return fingerprints


def _hash_file_listings(spark: SparkSession, paths: Sequence[str]) -> dict[int, int]:
    """Map each path's index to a hash of its files' paths, sizes and modification times."""
    if not paths:
        return {}
    reader = file_reader(spark).format("binaryFile")
    digest_expr = "xxhash64(path, length, modificationTime) AS digest"
    file_digests = [
        reader.load(escape_glob(path)).selectExpr(f"{index} AS number", digest_expr)
        for index, path in enumerate(paths)
    ]
    return dict(
        union_by_name(*file_digests).groupBy("number").agg(bit_xor("digest")).collect()
    )
