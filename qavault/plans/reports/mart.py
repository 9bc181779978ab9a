"""Cleaned entity data for reports, read from the stored vault or directly from the exports.

A report selects only the columns it needs and gets the same result from either source. In
addition to the satellite attributes and ``load_date``, these columns are available:

``<entity>_key``
    An opaque join key. A post also has its owner's ``user_key``, and a comment has a
    ``post_key`` and its author's ``user_key``. Selecting a foreign key filters out the rows
    where it is missing.
``<entity>_business_key``
    The id in the source system.
``text_length``
    The number of characters in a comment's stored text.
"""

import threading
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from qavault.functions.dates import moment
from qavault.model.exports import EXPORT_DATE
from qavault.model.site import AUTHORED_COMMENT_FEED, POST_FEED, TAG_FEED, USER_FEED
from qavault.model.vault import LinkEnd, Feed, Hub, Link
from qavault.operators.cleaning import clean_column
from qavault.operators.relational import filter_existing_keys, latest_per_key
from qavault.operators.skew import join_parent
from qavault.plans.loading.refresh import is_fully_loaded
from qavault.runtime import materialize
from qavault.sources.tables import SiteTables
from qavault.sources.warehouse import Snapshot


class Mart(ABC):
    """Read interface for users, posts, comments and tags, with one row per entity."""

    def users(self, *columns: str) -> DataFrame:
        return self._rows(USER_FEED, columns)

    def posts(self, *columns: str) -> DataFrame:
        return self._rows(POST_FEED, columns)

    def comments(self, *columns: str) -> DataFrame:
        return self._rows(AUTHORED_COMMENT_FEED, columns)

    def tags(self, *columns: str) -> DataFrame:
        return self._rows(TAG_FEED, columns)

    def linked_comments(self, time_col: str) -> DataFrame:
        """Return ``post_key``, ``text_length`` and ``time_col`` for comments with a post key."""
        columns = ("post_key", "text_length", time_col)
        return self.shared(columns, lambda: self.comments(*columns))

    def shared(self, cache_key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return ``build()``. Subclasses may reuse the result across reports by ``cache_key``."""
        return build()

    def stored(self, cache_key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`shared`, but always materialized, for data one report reads repeatedly."""
        return materialize(build())

    def as_stored(self) -> "Mart":
        """Return a view of this mart with all stored rows, without deduplicating by key."""
        return self

    @abstractmethod
    def without_dangling(
        self, df: DataFrame, foreign_key: str, grouped: bool = False
    ) -> DataFrame:
        """Drop rows with an orphaned ``user_key`` or ``post_key``, as an inner join would.

        Set ``grouped`` if ``foreign_key`` is unique in ``df``, to skip hot key detection.
        """

    @abstractmethod
    def _rows(self, feed: Feed, columns: Sequence[str]) -> DataFrame:
        """Return the requested columns of the feed's entity."""


def _key_name(hub: Hub) -> str:
    return f"{hub.entity}_key"


def _get_foreign_keys(feed: Feed) -> dict[str, tuple[Link, LinkEnd]]:
    link_ends = ((link, end) for link in feed.links for end in feed.foreign_ends(link))
    return {_key_name(end.hub): (link, end) for link, end in link_ends}


class VaultMart(Mart):
    """Mart over one vault snapshot that joins only the tables with a requested column."""

    def __init__(self, vault: Snapshot, newest_only: bool = True):
        self.vault = vault
        self._newest_only = newest_only

    def as_stored(self) -> Mart:
        return VaultMart(self.vault, newest_only=False)

    def without_dangling(
        self, df: DataFrame, foreign_key: str, grouped: bool = False
    ) -> DataFrame:
        return df

    def _rows(self, feed: Feed, columns: Sequence[str]) -> DataFrame:
        hub = feed.hub
        foreign_keys = _get_foreign_keys(feed)
        projections = defaultdict(list)
        for name in columns:
            if name in foreign_keys:
                link, end = foreign_keys[name]
                projections[link.name].append(col(end.hash_key).alias(name))
            elif name == hub.business_key:
                projections[hub.name].append(col(name))
            elif name == "text_length":
                projections[feed.satellite.name].append(
                    length("text").cast("bigint").alias(name)
                )
            elif name != _key_name(hub):
                projections[feed.satellite.name].append(col(name))
        dfs = [
            self._current(hub, *item)
            for item in (projections or {hub.name: []}).items()
        ]
        return reduce(lambda left, right: left.join(right, _key_name(hub)), dfs).select(
            *columns
        )

    def _current(self, hub: Hub, table: str, columns: list[Column]) -> DataFrame:
        """Read a table's key and columns, keeping the latest version after incremental loads."""
        key = _key_name(hub)
        df = self.vault.read(table).withColumnRenamed(hub.hash_key, key)
        if (
            not self._newest_only
            or table == hub.name
            or is_fully_loaded(self.vault, table)
        ):
            return df.select(key, *columns)
        versions = df.select(key, col("load_date").alias("version"), *columns)
        return latest_per_key(versions, [key], versions.columns[1:]).drop("version")


class BatchMart(VaultMart):
    """Mart for a batch of reports that materializes shared results once, in ``cache_dir``."""

    def __init__(self, vault: Snapshot, cache_dir: str):
        super().__init__(vault)
        self._folder = cache_dir
        self._locks: dict[Hashable, threading.Lock] = {}
        self._stored: dict[Hashable, DataFrame] = {}

    def shared(self, cache_key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._stored:
                self._stored[cache_key] = materialize(build(), self._folder)
        return self._stored[cache_key]

    def stored(self, cache_key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        return self.shared(cache_key, build)


class ExportMart(Mart):
    """Mart that cleans the exports on read, so a report can run without loading a vault.

    Source ids are used as keys, which avoids hashing and the joins that reassemble an entity.
    """

    def __init__(self, tables: SiteTables, load_date: datetime = EXPORT_DATE):
        self.tables = tables
        self.load_date = load_date

    def without_dangling(
        self, df: DataFrame, foreign_key: str, grouped: bool = False
    ) -> DataFrame:
        read_parent = {"user_key": self.users, "post_key": self.posts}[foreign_key]
        if grouped:
            return filter_existing_keys(df, foreign_key, read_parent(foreign_key))
        return join_parent(df, read_parent(foreign_key), foreign_key, "left_semi")

    def _rows(self, feed: Feed, columns: Sequence[str]) -> DataFrame:
        df = self.tables.export(feed.export)
        foreign_keys = _get_foreign_keys(feed)
        select_exprs = []
        for name in columns:
            if name in foreign_keys:
                expr = col(foreign_keys[name][1].column)
                df = df.filter(expr != 0)
            elif name in (_key_name(feed.hub), feed.hub.business_key):
                expr = col(feed.key)
            elif name == "text_length":
                expr = length(clean_column(feed.export, "text")).cast("bigint")
            elif name == "load_date":
                expr = moment(self.load_date)
            else:
                expr = clean_column(feed.export, name)
            select_exprs.append(expr.alias(name))
        return df.select(select_exprs)
