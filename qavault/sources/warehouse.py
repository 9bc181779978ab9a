"""Named Parquet tables in one directory, with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones exist. Every write therefore
goes to a new directory, and a small versioned manifest lists the directories of each table::

    <location>/hub_user/<random name>/part-*.parquet
    <location>/_manifests/0000000007.json

Readers use the latest manifest, so they never see a partially written table, and a failed run
needs no recovery. Replaced files are retained for readers that still use them; see
:meth:`Warehouse.unused_files`.
"""

import json
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from qavault.errors import (
    ConcurrentWriteError,
    ConstraintError,
    DeclarationError,
    MissingTableError,
)
from qavault.runtime import parallel_map, new_scratch_path
from qavault.sources import changes
from qavault.sources.files import HadoopFiles, OwnFolder, escape_glob

SMALL_FILE_BYTES = 8 * 2**20
# Rewrite a table only once its change files reach this fraction of its base size. This bounds
# write amplification to a constant multiple of the ingested data.
FOLD_AT_SHARE = 1 / 8


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's metadata in the manifest.

    ``paths`` are directories or files under the table directory. ``changes`` are the directories
    written by its first upsert on ``keys`` and later. See :meth:`Transaction.claim` for ``claims``.
    """

    column_types: dict[str, str]
    paths: list[str]
    stamp: str | None = None
    changes: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    claims: dict[str, str] = field(default_factory=dict)


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _table_relative_path(file: str) -> str:
    return "/".join(file.split("/")[-2:])


class Snapshot:
    """A point-in-time view of a warehouse's tables, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, location: str, entries: dict[str, _ManifestEntry]
    ):
        self.spark = spark
        self.location = location
        self._entries = entries

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def tables(self) -> list[str]:
        """Return all table names in ascending order."""
        return sorted(self._entries)

    def read(self, name: str) -> DataFrame:
        """Read a table, merging any change files with its base data."""
        entry = self._entry(name)
        base_df = self._scan(name, entry.paths)
        return (
            changes.apply_changes(base_df, self._changes(name), entry.keys)
            if entry.changes
            else base_df
        )

    def columns(self, name: str) -> list[str]:
        """Return a table's column names."""
        return list(self._entry(name).column_types)

    def has_files(self, name: str) -> bool:
        """Return whether a table has data files; False if it was just created or truncated."""
        return bool(self._entry(name).paths or self._entry(name).changes)

    def stamp(self, name: str) -> str | None:
        """Return the label set by the table's last writer, used to detect completed work."""
        return self._entries[name].stamp if name in self else None

    def claim_of(self, job: str, names: Iterable[str]) -> str | None:
        """Return the job's :meth:`Transaction.claim` token if it is still valid for all tables."""
        tokens = {
            self._entries[name].claims.get(job) if name in self else None
            for name in names
        }
        return tokens.pop() if len(tokens) == 1 else None

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self:
            raise MissingTableError(name)
        return self._entries[name]

    def _changes(self, name: str) -> DataFrame:
        change_dirs = self._entry(name).changes
        return changes.with_sequence_number(
            self._scan(name, change_dirs, **{changes.EFFECT_COLUMN: "string"}),
            change_dirs,
        )

    def _scan(self, name: str, paths: Sequence[str], **extra_columns: str) -> DataFrame:
        columns = (self._entry(name).column_types | extra_columns).items()
        if not paths:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in columns
            )
            return self.spark.sql(f"SELECT {nulls} LIMIT 0")
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns)
        table_dir = escape_glob(f"{self.location}/{name}")
        return self.spark.read.schema(schema).parquet(
            *(f"{table_dir}/{path}" for path in paths)
        )


class Transaction(Snapshot):
    """A set of changes visible only to this transaction until they are committed.

    Multiple threads may use it concurrently as long as they modify different tables.
    """

    def __init__(self, warehouse: "Warehouse", entries: dict[str, _ManifestEntry]):
        super().__init__(warehouse.spark, warehouse.location, dict(entries))
        self._warehouse = warehouse
        self._committed = dict(entries)
        self._drafts: dict[str, list[OwnFolder]] = {}

    def create(self, name: str, schema: str) -> None:
        """Create an empty table with the DDL ``schema`` if it does not exist."""
        if name not in self:
            self._entries[_validate_table_name(name)] = _ManifestEntry(
                _column_types(StructType.fromDDL(schema)), []
            )

    def truncate(self, name: str) -> None:
        """Remove a table's rows and keep its schema."""
        self._entries[name] = _ManifestEntry(self._entry(name).column_types, [])

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._entries[name] = _ManifestEntry(
            _column_types(df.schema), [self._write(name, df)]
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows by column name. Missing columns are null; unknown columns raise an error."""
        if name not in self:
            self.replace(name, df)
            return
        entry = self._entry(name)
        new_dir = self._write(name, self._conform(name, df))
        if entry.changes:
            self._entries[name] = replace(
                entry, changes=[*entry.changes, new_dir], stamp=None
            )
        else:
            self._entries[name] = replace(
                entry, paths=[*entry.paths, new_dir], stamp=None
            )

    def append_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Run :meth:`append` on multiple tables in parallel."""
        parallel_map(
            self.spark, lambda name: self.append(name, dfs_by_table[name]), dfs_by_table
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        remove: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with the same ``keys``, which must not be null.

        Existing rows matching the keys in ``remove`` are also deleted. Only the changes are
        written, regardless of table size; replaced rows are filtered out by merge-on-read.
        """
        self.create(name, df.schema.toDDL())
        if self._entry(name).changes and self._entry(name).keys != list(keys):
            self._fold_changes(name)
        entry = self._entry(name)
        new_dir = self._write(
            name, changes.upsert_to_changes(self._conform(name, df), keys, remove)
        )
        change_dirs = [*entry.changes, new_dir]
        self._entries[name] = replace(
            entry, changes=change_dirs, keys=list(keys), stamp=None
        )

    def claim(self, job: str, names: Sequence[str]) -> bool:
        """Register that ``job`` tracks state for these tables. Return True if it must reset it.

        A claim survives appends and upserts, and is invalidated when a table is truncated or
        replaced. This ensures that a job's load state never outlives the rows it describes.
        """
        if self.claim_of(job, names):
            return False
        claim = {job: uuid.uuid4().hex}
        for name in names:
            entry = self._entry(name)
            self._entries[name] = replace(entry, claims=entry.claims | claim)
        return True

    def compact(self, name: str) -> None:
        """Compact the small files left by frequent appends and upserts, without changing rows."""
        entry = self._entry(name)

        def get_total_size(paths: list[str]) -> int:
            return sum(
                self._warehouse.files.size(f"{self.location}/{name}/{p}") for p in paths
            )

        if not entry.changes:
            self._merge_small_files(name)
        elif get_total_size(entry.changes) >= FOLD_AT_SHARE * get_total_size(
            entry.paths
        ):
            self._fold_changes(name)
        elif len(entry.changes) > 1:
            merged_changes = changes.get_effective_changes(
                self._changes(name), entry.keys
            ).hint("rebalance")
            self._entries[name] = replace(
                entry, changes=[self._write(name, merged_changes)]
            )

    def _fold_changes(self, name: str) -> None:
        compacted_dir = self._write(name, self.read(name))
        self._entries[name] = replace(
            self._entry(name), paths=[compacted_dir], changes=[]
        )

    def _merge_small_files(self, name: str) -> None:
        table_dir = f"{self.location}/{name}"
        entry = self._entry(name)
        sizes = {
            _table_relative_path(file.path): file.size
            for path in entry.paths
            for file in self._warehouse.files.data_files(f"{table_dir}/{path}")
        }
        small_files = {file for file, size in sizes.items() if size < SMALL_FILE_BYTES}
        if len(small_files) > 1:
            compacted_dir = self._write(
                name, self._scan(name, sorted(small_files)).hint("rebalance")
            )
            self._entries[name] = replace(
                entry, paths=[*sorted(sizes.keys() - small_files), compacted_dir]
            )

    def label(self, names: Iterable[str], stamp: str) -> None:
        """Set the stamp on these tables, to be used if the commit does not specify one."""
        for name in names:
            self._entries[name] = replace(self._entry(name), stamp=stamp)

    def commit(
        self, names: Iterable[str] | None = None, stamp: str | None = None
    ) -> None:
        """Atomically commit the changes to ``names`` (default: all tables), labelled ``stamp``."""
        changed_entries = {
            name: replace(self._entries[name], stamp=stamp or self._entries[name].stamp)
            for name in (list(self._entries) if names is None else names)
            if self._entries[name] != self._committed.get(name)
        }
        if not changed_entries:
            return
        # A commit that raises may still have succeeded, so exclude its files from rollback first.
        for name in changed_entries:
            self._drafts.pop(name, None)
        self._warehouse._publish(changed_entries, self._committed)
        self._entries.update(changed_entries)
        self._committed.update(changed_entries)

    def _roll_back(self) -> None:
        for staged_dirs in self._drafts.values():
            for staged_dir in staged_dirs:
                staged_dir.remove()

    def _write(self, name: str, df: DataFrame) -> str:
        staged_dir = self._warehouse.files.new_folder(
            f"{self.location}/{_validate_table_name(name)}"
        )
        self._drafts.setdefault(name, []).append(staged_dir)
        df.write.parquet(staged_dir.path)
        return staged_dir.name

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        column_types = self._entry(name).column_types
        input_columns = set(df.columns)
        unknown_columns = sorted(input_columns - column_types.keys())
        if unknown_columns:
            raise ConstraintError(name, f"unknown columns {', '.join(unknown_columns)}")
        quoted_columns = {column: f"`{column}`" for column in input_columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(column, 'NULL')} AS {dtype}) AS `{column}`"
                for column, dtype in column_types.items()
            )
        )


def _validate_table_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise DeclarationError(f"{name!r} is not a table name")
    return name


class Warehouse:
    """A directory of tables supporting concurrent readers and one writing application at a time."""

    # Shared across instances, since jobs in one application may each open the same location.
    _publishing = threading.Lock()

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.files = HadoopFiles(spark)
        self._last_seen = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables at the latest commit."""
        return Snapshot(self.spark, self.location, self._latest()[1])

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table with the DDL ``schema`` if it does not exist."""
        with self.transaction() as txn:
            txn.create(name, schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        with self.transaction() as txn:
            txn.replace(name, df)
        return txn.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        with self.transaction() as txn:
            txn.append(name, df)

    @contextmanager
    def transaction(self, stamp: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or rolls back on error."""
        txn = Transaction(self, self._latest()[1])
        try:
            yield txn
            txn.commit(stamp=stamp)
        finally:
            txn._roll_back()

    def unused_files(self) -> list[str]:
        """List the data files no longer referenced by any table, for the owner's retention job.

        The result includes files from in-progress writes, so call this only when no writer is active.
        """
        unused_paths = []
        for name, entry in self._latest()[1].items():
            table_dir = f"{self.location}/{name}"
            referenced_paths = {*entry.paths, *entry.changes}
            for file in (
                self.files.data_files(table_dir) if self.files.exists(table_dir) else ()
            ):
                path = _table_relative_path(file.path)
                if referenced_paths.isdisjoint((path, path.partition("/")[0])):
                    unused_paths.append(file.path)
        return sorted(unused_paths)

    def _manifest(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:010d}.json"

    def _latest(self) -> tuple[int, dict[str, _ManifestEntry]]:
        """Return the latest manifest's version and entries.

        Versions are contiguous, so an exponential search avoids a directory listing.
        """
        version, step = self._last_seen, 1
        while step:
            if self.files.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        manifest = (
            json.loads(self.files.read(self._manifest(version))) if version else {}
        )
        return version, {
            name: _ManifestEntry(**entry) for name, entry in manifest.items()
        }

    def _publish(
        self,
        changed_entries: dict[str, _ManifestEntry],
        expected_entries: dict[str, _ManifestEntry],
    ) -> None:
        with self._publishing:
            version, entries = self._latest()
            manifest = {
                name: asdict(entry)
                for name, entry in (entries | changed_entries).items()
            }
            path = self._manifest(version + 1)
            has_conflict = any(
                entries.get(name) != expected_entries.get(name)
                for name in changed_entries
            )
            if has_conflict or not self.files.create(
                path, json.dumps(manifest).encode()
            ):
                raise ConcurrentWriteError(
                    f"another writer came first: {', '.join(changed_entries)}"
                )


def open_warehouse(spark: SparkSession, location: str | None = None) -> Warehouse:
    """Open the warehouse at ``location``, defaulting to a new one in the shared scratch directory."""
    return Warehouse(spark, location or new_scratch_path(spark, "warehouse"))
