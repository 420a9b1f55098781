"""Atomic commits across multiple partitioned Parquet tables.

A job writes its changed partitions to new folders, then commits one small manifest that lists the
folders of every table. Readers see none of the job's writes before the commit, so a job that fails
partway can safely be rerun. Reading a table is a plain scan of its folders. Files are never
overwritten or deleted, and the initial (``opening``) tables are read-only.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import to_column_map, is_in, to_aliased_columns
from ledgerloom.operators.scale import measure_materialized, null_safe_join, measure
from ledgerloom.sources.folders import HadoopFolder
from ledgerloom.sources.partitions import WHOLE, get_partition_expr
from ledgerloom.sources.tables import (
    SCHEMAS,
    create_empty_table,
    get_feed_records,
    read_table,
    with_doc_key,
)

DEFAULT_BUCKETS = 64

_PARTITION_COLUMN = "stored_in"

# Tables that are seeded from a subset of an initial table.
_INITIAL_TABLE_SOURCES = {
    "interface_lines": (
        "ledger_lines",
        lambda lines: lines.filter("tier = 'INTERFACE'"),
    ),
    "archive_lines": (
        "ledger_lines",
        lambda lines: lines.filter("tier <> 'INTERFACE'"),
    ),
    "billing_staging": (
        "inbound_records",
        lambda records: get_feed_records(records, "BILLING"),
    ),
}

# Partition names. None selects all partitions.
Partitions = Collection[str] | None


@dataclass(frozen=True)
class Append:
    """Append the rows to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Truncate the table, or only the given ``partitions``, then insert the rows, which may be in any partition."""

    rows: DataFrame
    partitions: Partitions = None


@dataclass(frozen=True)
class Update:
    """Like ``Replace``, for rows with a ``changed`` flag. Only flagged rows are reported as affected.

    If a job has already read the partitions, this avoids the anti join that ``Merge`` uses to find unchanged rows.
    """

    rows: DataFrame
    partitions: Partitions = None


@dataclass(frozen=True)
class Merge:
    """Upsert: delete the stored rows that match ``old`` (by default ``rows``) on ``key``, then insert ``rows``.

    Only the partitions of the old rows are rewritten. Set ``materialized`` to avoid copying rows that are
    already materialized.
    """

    rows: DataFrame
    key: Sequence[str]
    old: DataFrame | None = None
    materialized: bool = False


@dataclass(frozen=True)
class Combine:
    """Overwrite the affected partitions with ``combine`` applied to the union of their stored rows and ``rows``."""

    rows: DataFrame
    combine: Callable[[DataFrame], DataFrame]


Change = Append | Replace | Update | Merge | Combine


class ConcurrentPublishError(RuntimeError):
    """A concurrent job modified a table that this job read or wrote; nothing was published."""


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema and ``folders`` by partition. Reads also include the initial rows until the first overwrite."""

    schema: dict
    folders: dict[str, list[str]]
    with_opening: bool


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    job: str | None = None
    opening: str | None = None
    buckets: int | None = None
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _get_changed_entries(new: Mapping, old: Mapping) -> dict:
    return {name: value for name, value in new.items() if value != old.get(name)}


class Warehouse:
    """A snapshot of the tables under ``root``, as of when this instance was opened or last published.

    ``opening`` is a folder of ``<table>.parquet`` datasets with each table's initial rows;
    without it the tables start empty. Mutable tables are hash-partitioned into ``buckets``
    partitions. Both settings are persisted on publish, after which the bucket count is fixed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        opening: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self._manifests = HadoopFolder(spark, f"{root}/_manifests")
        self._state = self._latest()
        self._is_drafting = False
        self._consulted: set[str] = set()
        self._written: dict[str, Callable[[], DataFrame]] = {}
        self.opening = opening or self._state.opening
        self.buckets = self._state.buckets or buckets or DEFAULT_BUCKETS
        if buckets not in (None, self.buckets):
            raise ValueError(f"{root} has {self.buckets} buckets, not {buckets}")

    @property
    def version(self) -> int:
        return self._state.version

    @property
    def notes(self) -> Mapping[str, Any]:
        """Progress metadata recorded by jobs."""
        return self._state.notes

    @property
    def hash_partitions(self) -> list[str]:
        """Names of the hash partitions, which hold the rows that are still mutable."""
        return list(map(str, range(self.buckets)))

    def as_of(self, version: int) -> "Warehouse":
        """Return a snapshot of the warehouse at an earlier version (time travel)."""
        snapshot = copy(self)
        snapshot._state, snapshot._consulted, snapshot._is_drafting = (
            self._manifest(version),
            set(),
            False,
        )
        return snapshot

    def find(self, name: str, partitions: Partitions = None) -> DataFrame | None:
        """Read a table, scanning only the requested partitions. Return None if the table does not exist."""
        self._consulted.add(name)
        metadata = self._state.tables.get(name)
        initial_df = self._opening_rows(name)
        initial_df = (
            None if initial_df is None else self.within(name, initial_df, partitions)
        )
        if metadata is None:
            return initial_df
        df = self._read(metadata, partitions)
        return (
            df
            if initial_df is None
            else initial_df.unionByName(df, allowMissingColumns=True)
        )

    def table(self, name: str, partitions: Partitions = None) -> DataFrame:
        """Like :meth:`find`, but raise ``KeyError`` if the table does not exist."""
        df = self.find(name, partitions)
        if df is None:
            raise KeyError(f"No table {name} in {self.root}")
        return df

    def unarchived(self, name: str, partitions: Partitions = None) -> DataFrame | None:
        """Read the given partitions, by default all hash partitions. Return None if they have no stored rows."""
        partitions = self.hash_partitions if partitions is None else partitions
        return (
            self.table(name, partitions) if self.has_stored(name, partitions) else None
        )

    def partitions_of(self, name: str, df: DataFrame) -> Partitions:
        """Return the table partitions that the rows of ``df`` map to. Only the partition key column is required."""
        partition_expr = get_partition_expr(name, self.buckets)
        return partition_expr and sorted(
            row[0] for row in df.selectExpr(partition_expr).distinct().collect()
        )

    def within(self, name: str, df: DataFrame, partitions: Partitions) -> DataFrame:
        """Filter ``df`` to the rows that belong to the given partitions of a table."""
        return df if partitions is None else df.filter(self._falls_in(name, partitions))

    def has_stored(self, name: str, partitions: Partitions = None) -> bool:
        """Return whether a table, or the given partitions, hold any rows written by jobs. Uses metadata only."""
        self._consulted.add(name)
        nonempty = (
            self._state.tables[name].folders.keys()
            if name in self._state.tables
            else set()
        )
        return bool(nonempty if partitions is None else nonempty & set(partitions))

    def written_since(self, name: str, version: int) -> DataFrame:
        """Read the folders added to a table since ``version``, which hold a superset of its new rows."""
        current = self._state.tables.get(name)
        previous = self._manifest(version).tables.get(name)
        if current is None:
            return self.table(name).limit(0)
        self._consulted.add(name)
        existing = (
            {folder for folders in previous.folders.values() for folder in folders}
            if previous
            else set()
        )
        added = {
            partition: [f for f in folders if f not in existing]
            for partition, folders in current.folders.items()
        }
        return self._read(replace(current, folders=added))

    def fingerprint(self, names: Sequence[str]) -> str:
        """Return a hash of the tables' metadata, which changes whenever any of the tables does."""
        metadata_json = json.dumps(
            [self._state.tables.get(name) for name in names],
            default=asdict,
            sort_keys=True,
        )
        return hashlib.sha256(metadata_json.encode()).hexdigest()

    def last_written(self, name: str) -> DataFrame:
        """Return the rows of the latest change that this instance published to a table."""
        return self._written[name]()

    def interface(self, partitions: Partitions = None) -> DataFrame:
        """Return the interface lines with their ``doc_key``, optionally limited to the given partitions."""
        return with_doc_key(self.table("interface_lines", partitions))

    def ledger(self) -> DataFrame:
        """Return the union of the interface and archive lines, with their ``doc_key``."""
        return with_doc_key(
            self.table("interface_lines").unionByName(self.table("archive_lines"))
        )

    def publish(self, job: str, changes: Mapping[str, Change]) -> dict[str, int]:
        """Apply the changes atomically and return the row count of each."""
        self._consulted.update(changes)
        with self.together(job), ThreadPoolExecutor(len(changes) or 1) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self._changed), name, change
                )
                for name, change in changes.items()
            }
            tables, counts, readers = (
                {name: f.result()[i] for name, f in futures.items()} for i in range(3)
            )
            self._state = replace(self._state, tables=self._state.tables | tables)
        self._written = self._written | readers
        return counts

    @contextmanager
    def together(self, job: str) -> Iterator[dict[str, Any]]:
        """Commit a block's publishes, and any notes added to the yielded dictionary, as one transaction.

        This instance sees its own writes immediately. Other readers see them only after a successful commit.
        """
        base = self._state
        is_outermost = not self._is_drafting
        notes = {}
        self._is_drafting = True
        try:
            yield notes
            self._state = replace(self._state, notes=self._state.notes | notes)
            if is_outermost:
                self._commit(job, base)
        except BaseException:
            self._state = base
            raise
        finally:
            self._is_drafting = not is_outermost

    def _commit(self, job: str, base: _Manifest) -> None:
        """Write the next manifest with optimistic concurrency: rebase onto concurrent commits unless they conflict."""
        tables = _get_changed_entries(self._state.tables, base.tables)
        notes = _get_changed_entries(self._state.notes, base.notes)
        latest = base
        while True:
            manifest = _Manifest(
                latest.version + 1,
                job,
                self.opening,
                self.buckets,
                latest.tables | tables,
                latest.notes | notes,
            )
            if self._manifests.create_text(
                f"{manifest.version}.json", json.dumps(asdict(manifest))
            ):
                self._state = manifest
                return
            latest = self._latest()
            conflicts = sorted(
                self._consulted
                & _get_changed_entries(latest.tables, base.tables).keys()
            )
            if conflicts or latest.buckets != self.buckets:
                changed = ", ".join(conflicts) or "The number of buckets"
                raise ConcurrentPublishError(
                    f"{changed} changed meanwhile; open the warehouse again and rerun"
                )

    def _manifest(self, version: int) -> _Manifest:
        if not version:
            return _Manifest()
        payload = json.loads(self._manifests.read_text(f"{version}.json"))
        return _Manifest(
            **payload
            | {
                "tables": {
                    name: _TableMetadata(**t) for name, t in payload["tables"].items()
                }
            }
        )

    def _latest(self) -> _Manifest:
        """Find the latest manifest by exponential search, which relies on versions being contiguous."""
        version, step = 0, 1
        while step:
            if self._manifests.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return self._manifest(version)

    def _falls_in(self, name: str, partitions: Collection[str]) -> str:
        return is_in(get_partition_expr(name, self.buckets) or repr(WHOLE), partitions)

    def _opening_rows(self, name: str) -> DataFrame | None:
        """Return a table's initial rows, or None if it has no initial source or an overwrite has superseded it."""
        source, filter_rows = _INITIAL_TABLE_SOURCES.get(name, (name, lambda df: df))
        if (
            source not in SCHEMAS
            or name in self._state.tables
            and not self._state.tables[name].with_opening
        ):
            return None
        if self.opening is None:
            return filter_rows(create_empty_table(self.spark, source))
        # A deployment that ingests all its files from an inbox has no initial inbound records.
        if source == "inbound_records" and not HadoopFolder(
            self.spark, self.opening
        ).has(f"{source}.parquet"):
            return filter_rows(create_empty_table(self.spark, source))
        return filter_rows(read_table(self.spark, self.opening, source))

    def _read(
        self, metadata: _TableMetadata, partitions: Partitions = None
    ) -> DataFrame:
        selected = metadata.folders if partitions is None else partitions
        schema = StructType.fromJson(metadata.schema)
        paths = [
            f"{self.root}/{folder}"
            for partition in selected
            for folder in metadata.folders.get(partition, ())
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _changed(
        self, name: str, change: Change
    ) -> tuple[_TableMetadata, int, Callable[[], DataFrame]]:
        """Write a change and return the new table metadata, the change's row count, and a reader for its rows."""
        if isinstance(change, Replace):
            return self._rewritten(name, change.rows, change.partitions)
        if isinstance(change, Update):
            metadata, count, _ = self._rewritten(
                name, change.rows, change.partitions, "changed"
            )
            return (
                metadata,
                count,
                lambda: change.rows.filter("changed").drop("changed"),
            )
        may_have_rows = (
            self.has_stored(name) or name in SCHEMAS or name in _INITIAL_TABLE_SOURCES
        )
        if isinstance(change, Combine):
            partitions = (
                self.partitions_of(name, change.rows) if may_have_rows else None
            )
            df = (
                self.table(name, partitions).unionByName(change.rows)
                if may_have_rows
                else change.rows
            )
            return self._rewritten(name, change.combine(df), partitions)
        if isinstance(change, Append) or not may_have_rows:
            return self._rewritten(name, change.rows, ())
        new = (
            measure_materialized(change.rows)
            if change.materialized
            else measure(change.rows)
        )
        old = new if change.old is None else measure(change.old)
        df, partitions = new.rows, ()
        if old.count:
            partitions = self.partitions_of(name, old.rows)
            keys_df = old.for_join(old.rows.select(*change.key))
            unchanged_df = null_safe_join(
                self.table(name, partitions), keys_df, change.key, "left_anti"
            )
            df = unchanged_df.unionByName(df, allowMissingColumns=True)
        return self._rewritten(name, df, partitions)[0], new.count, lambda: new.rows

    def _rewritten(
        self, name: str, df: DataFrame, to_truncate: Partitions, *flag_cols: str
    ) -> tuple[_TableMetadata, int, Callable]:
        """Truncate partitions and insert ``df``. The first overwrite also copies the other partitions' initial rows."""
        metadata = self._state.tables.get(name)
        initial_df = self._opening_rows(name) if to_truncate else None
        if initial_df is not None:
            df = initial_df.filter(
                f"NOT {self._falls_in(name, to_truncate)}"
            ).unionByName(df, allowMissingColumns=True)
        if (
            metadata is not None
            and to_truncate is not None
            and metadata.schema != df.schema.toNullable().jsonValue()
        ):
            df = self._read(metadata, ()).unionByName(df, allowMissingColumns=True)
        added, count = self._write(name, df, *flag_cols)
        existing = {} if metadata is None or to_truncate is None else metadata.folders
        retained = {
            partition: folders
            for partition, folders in existing.items()
            if partition not in to_truncate
        }
        folders = retained | {
            partition: retained.get(partition, []) + new
            for partition, new in added.folders.items()
        }
        with_opening = (
            to_truncate is not None
            and not to_truncate
            and (metadata is None or metadata.with_opening)
        )
        return (
            _TableMetadata(added.schema, folders, with_opening),
            count,
            lambda: self._read(added),
        )

    def _write(
        self, name: str, df: DataFrame, *flag_cols: str
    ) -> tuple[_TableMetadata, int]:
        """Write ``df`` to a new folder, rebalancing to avoid small files and to split skewed partitions.

        The ``flag_cols`` columns are not written, and only rows where all of them are true are counted.
        """
        folder = f"{name}/{self.version + 1}-{uuid.uuid4().hex}"
        partition_expr = get_partition_expr(name, self.buckets)
        output_df = (
            df.withColumns(to_column_map(**{_PARTITION_COLUMN: partition_expr})).hint(
                "rebalance", _PARTITION_COLUMN
            )
            if partition_expr
            else df
        )
        observation = Observation()
        path = f"{self.root}/{folder}"
        count_expr = f"count_if({' AND '.join(flag_cols)})" if flag_cols else "count(*)"
        writer = (
            output_df.observe(observation, *to_aliased_columns(rows=count_expr))
            .drop(*flag_cols)
            .write
        )
        writer.parquet(path, partitionBy=_PARTITION_COLUMN if partition_expr else None)
        if partition_expr:
            subfolders = (
                entry
                for entry in HadoopFolder(self.spark, path).names()
                if entry.startswith(f"{_PARTITION_COLUMN}=")
            )
            folders = {
                entry.partition("=")[2]: [f"{folder}/{entry}"] for entry in subfolders
            }
        else:
            folders = {WHOLE: [folder]} if observation.get["rows"] else {}
        return (
            _TableMetadata(
                df.drop(*flag_cols).schema.toNullable().jsonValue(), folders, False
            ),
            observation.get["rows"],
        )
