"""A versioned store of Parquet tables with atomic multi-table commits.

Each version is a small JSON manifest listing the data locations of every table. A job writes its
rows to new directories and then commits by creating the next manifest. If it fails before the
commit, readers see no change. Files are never overwritten or deleted, and a small update writes
only the changed rows.
"""

import json
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from itertools import product
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from railspark.plans.checkpoints import temporary_pins
from railspark.plans.joins import hint_hash_join
from railspark.sources import catalog
from railspark.sources.files import Folder
from railspark.sources.masks import RowBitmaps
from railspark.sources.schemas import (
    ID_COLUMNS,
    LOOKUP_COLUMNS,
    SNAPSHOT_SCHEMAS,
    TIMETABLE_TABLES,
    TRAVEL_DATE,
)
from railspark.sources.snapshot import Snapshot, table_path
from railspark.sources.stored_table import (
    NULL_DATE_PARTITION,
    PART_COLUMN,
    ROW_POSITION_COLUMNS,
    StoredTable,
    fields_of,
    part_name,
    with_travel_date,
)

# Per-table limits on appended directories and change log entries, however long a stream runs.
MAX_FOLDERS = 16
MAX_CHANGES = 500
# An empty file with this suffix marks a database whose tables are kept in sync with the store.
_PARENT_VERSION_SUFFIX = ".follows"
# Directory for delete tombstones, which are stored separately from table data.
_TRACES = "_traces"


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with the given rows."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class PartitionByDate:
    """Rewrite a table's existing `rows`, partitioned by an added `TRAVEL_DATE` column."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Rewrite:
    """Replace a table's `affected` rows with the result of applying `change` to them.

    `affected` is either a predicate or a DataFrame of keys matched with null-safe equality. The old
    rows stay in their files and are masked by position deletes. Once there are too many deletes to
    broadcast, the affected directories and date partitions are rewritten without those rows. A new
    `schema` may widen types.
    """

    table: str
    affected: Column | DataFrame
    change: Callable[[DataFrame], DataFrame]
    schema: str | None = None


@dataclass(frozen=True)
class Delete:
    """Drop the `dates` partitions without a scan, and delete rows matching any DataFrame in `keys`.

    Null keys never match. Directories and date partitions with matching rows are rewritten without
    them; deleted rows are never copied. Instead, `changed_since` returns the tombstones in `trace`,
    which has a subset of the table's columns. Without a `trace`, the table is treated as replaced.
    """

    table: str
    keys: Sequence[DataFrame]
    dates: Collection[date] = ()
    trace: DataFrame | None = None


Write = Append | Replace | PartitionByDate | Rewrite | Delete


@dataclass(frozen=True)
class _WriteResult:
    """A table's entry in the next manifest, and the maximum id among the rows just written."""

    entry: StoredTable
    last_id: int | None


class Store:
    """The latest version of the tables under `root`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        """Open a store. A new one starts from the snapshot at `source` if given, otherwise empty.

        The source is referenced in place and never modified, so it must not be moved or deleted.
        """
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._databases = Folder(spark, f"{self.root}/_databases")
        manifests = [name for name in self._versions.names() if name.endswith(".json")]
        if manifests:
            self._state = json.loads(self._versions.read_text(max(manifests)))
        else:
            source = source and Folder(spark, source).uri
            tables = {
                name: asdict(StoredTable(schema, source and table_path(source, name)))
                for name, schema in SNAPSHOT_SCHEMAS.items()
            }
            self._state = {"version": 0, "tables": tables, "last_ids": {}, "marks": {}}

    @property
    def version(self) -> int:
        return self._state["version"]

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def last_written(self, table: str) -> int:
        """Return the version that last wrote to a table, or 0 if it was never written."""
        return self._entry(table).written if self.has(table) else 0

    def read(self, table: str) -> DataFrame:
        return self._entry(table).rows(self.spark)

    def snapshot(self, partitions: Column | None = None) -> Snapshot:
        """Return a snapshot of the shop's tables that is isolated from later commits.

        Tables written by `PartitionByDate` are pruned using the `partitions` predicate. Rows
        appended or updated since partitioning are unpartitioned and are always read.
        """
        spark, tables = self.spark, self._state["tables"]
        return Snapshot(
            spark, lambda table: StoredTable(**tables[table]).rows(spark, partitions)
        )

    def dates(self, table: str) -> set[date]:
        """Return a table's non-null partition dates."""
        return {
            date.fromisoformat(day)
            for day in self._entry(table).dates
            if day != NULL_DATE_PARTITION
        }

    def read_partitions(self, table: str) -> DataFrame | None:
        """Read the partitioned rows with their partition column; None if unpartitioned."""
        entry = self._entry(table)
        return entry.dated_rows(self.spark) if entry.dates else None

    def changed_since(self, table: str, version: int) -> DataFrame | None:
        """Return the rows added or removed after `version`, or None if the table was replaced."""
        entry = self._entry(table)
        if entry.replaced > version:
            return None
        return entry.scan(
            self.spark,
            [
                path
                for change_version, path in entry.changes
                if change_version > version
            ],
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that was committed atomically with the rows it describes."""
        return self._state["marks"].get(name, default)

    def next_id(self, table: str) -> int:
        """Return an id greater than any the table has held since an id was first requested."""
        last_ids = self._state["last_ids"]
        if table not in last_ids:
            max_id = self.read(table).agg(F.max(ID_COLUMNS[table])).first()[0]
            last_ids[table] = max(max_id or 0, 0)
        return last_ids[table] + 1

    def upsert(self, table: str, df: DataFrame, *key_columns: str) -> Write:
        """Build a write that upserts `df` on `key_columns`."""
        if not self.has(table):
            return Append(table, df)
        return Rewrite(table, df.select(*key_columns), lambda _: df)

    def publish(self, *writes: Write, marks: dict[str, Any] | None = None) -> None:
        """Execute the writes, at most one per table, and commit them atomically."""
        names = [write.table for write in writes]
        if len(set(names)) < len(names):
            raise ValueError(f"several writes to one table: {sorted(names)}")
        with ThreadPoolExecutor(max(len(writes), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), write)
                for write in writes
            ]
        results = {name: future.result() for name, future in zip(names, futures)}

        last_ids = dict(self._state["last_ids"])
        for name in last_ids.keys() & results.keys():
            last_ids[name] = max(last_ids[name], results[name].last_id or 0)
        entries = {name: asdict(result.entry) for name, result in results.items()}
        state = {
            "version": self.version + 1,
            "tables": self._state["tables"] | entries,
            "last_ids": last_ids,
            "marks": self._state["marks"] | (marks or {}),
        }
        self._versions.create_text(
            f"{state['version']:010d}.json", json.dumps(state, indent=1)
        )
        self._state = state
        self._update_catalog(results.keys() & SNAPSHOT_SCHEMAS.keys())

    def register_shop(self) -> None:
        """Register the shop's tables in the current database and sync them on later commits."""
        database = self.spark.catalog.currentDatabase()
        if database + _PARENT_VERSION_SUFFIX not in self._databases.names():
            self._databases.create_text(database + _PARENT_VERSION_SUFFIX, "")
        for table in SNAPSHOT_SCHEMAS:
            self._register_in(database, table)

    def register(self, table: str, name: str, description: str) -> None:
        """Register a table's latest version in the catalog as `name`."""
        entry = self._entry(table)
        if entry.is_one_folder:
            (path,) = entry.undated_folders
            catalog.register_table(self.spark, name, entry.schema, path, description)
        else:
            catalog.register_view(self.spark, name, entry.sql(), description)

    def _register_in(self, database: str, table: str) -> None:
        self.register(
            table, catalog.catalog_name(table, database), self._description(table)
        )
        if table in TIMETABLE_TABLES:
            query = self._entry(table).sql(with_date=True)
            catalog.register_partitioned_view(self.spark, table, query, database)

    def _update_catalog(self, tables: set[str]) -> None:
        """Re-register the tables, skipping catalog names that now refer to something else."""
        markers = (
            name
            for name in self._databases.names()
            if name.endswith(_PARENT_VERSION_SUFFIX)
        )
        for database, table in product(
            (marker.removesuffix(_PARENT_VERSION_SUFFIX) for marker in markers), tables
        ):
            name = catalog.catalog_name(table, database)
            if catalog.get_table_description(self.spark, name) == self._description(
                table
            ):
                self._register_in(database, table)

    def _description(self, table: str) -> str:
        return f"The {table} table of the store {self.root}."

    def _entry(self, table: str) -> StoredTable:
        return StoredTable(**self._state["tables"][table])

    def _write(self, write: Write) -> _WriteResult:
        table, version = write.table, self.version + 1
        entry = (
            self._entry(table)
            if self.has(table)
            else StoredTable(_schema_ddl(write.rows))
        )
        if isinstance(write, Replace | PartitionByDate):
            entry = StoredTable(entry.schema, replaced=version)
        entry = replace(self._in_few_folders(table, entry), written=version)
        if isinstance(write, PartitionByDate):
            return _WriteResult(self._with_dates(table, entry, write.rows), None)
        if isinstance(write, Delete):
            return _WriteResult(self._delete(entry, write), None)
        if isinstance(write, Rewrite):
            entry = replace(entry, schema=write.schema or entry.schema)
            entry, affected_df = self._outdate(entry, write)
            df = write.change(affected_df)
        else:
            df = write.rows
        df, id_observation = self._noting_ids(
            table, df.select(_cast_columns(entry.schema))
        )
        path = self._save(table, df)
        entry = self._noting_change(replace(entry, paths=[*entry.paths, path]), path)
        return _WriteResult(entry, id_observation and id_observation.get["last"])

    def _with_dates(self, table: str, entry: StoredTable, df: DataFrame) -> StoredTable:
        """Write date partitions. Small ones get a single file; large ones are split over tasks."""
        df = df.select(*_cast_columns(entry.schema), TRAVEL_DATE).hint(
            "rebalance", TRAVEL_DATE
        )
        df = df.sortWithinPartitions(TRAVEL_DATE, df.columns[0])
        path = self._save(table, df, TRAVEL_DATE)
        prefix = f"{TRAVEL_DATE}="
        names = (
            name for name in Folder(self.spark, path).names() if name.startswith(prefix)
        )
        return replace(
            entry, dates=entry.dates | {n.removeprefix(prefix): path for n in names}
        )

    def _delete(self, entry: StoredTable, write: Delete) -> StoredTable:
        entry = entry.without([day.isoformat() for day in write.dates])
        df = entry.located_rows(self.spark)
        matches = (
            df.join(hint_hash_join(keys), keys.columns, "left_semi")
            for keys in write.keys
        )
        positions = reduce(
            DataFrame.union,
            (matched.select(PART_COLUMN, *ROW_POSITION_COLUMNS) for matched in matches),
        )
        entry = self._without(write.table, entry, positions)
        if write.trace is None:
            return replace(entry, replaced=self.version + 1, changes=())
        return self._noting_change(
            entry, self._save(f"{_TRACES}/{write.table}", write.trace)
        )

    def _outdate(
        self, entry: StoredTable, write: Rewrite
    ) -> tuple[StoredTable, DataFrame]:
        """Mark the affected rows as deleted, and return the updated entry and those rows."""
        affected_df = _filter_affected_rows(
            entry.located_rows(self.spark), write.affected
        )
        observation = Observation()
        path = self._save(
            write.table, affected_df.observe(observation, count("*").alias("rows"))
        )
        if observation.get["rows"]:
            entry = replace(
                self._noting_change(entry, path),
                outdated=[*entry.outdated, path],
                outdated_rows=entry.outdated_rows + observation.get["rows"],
            )
        if not entry.has_few_outdated(self.spark):
            positions = self.spark.read.parquet(*entry.outdated).select(
                PART_COLUMN, *ROW_POSITION_COLUMNS
            )
            entry = replace(entry, outdated=(), outdated_rows=0)
            entry = self._without(write.table, entry, positions)
        return entry, entry.scan(self.spark, [path])

    def _in_few_folders(self, table: str, entry: StoredTable) -> StoredTable:
        """Compact as needed to make room for one more data and one more position delete directory.

        A directory larger than all smaller ones combined is skipped. A row is therefore copied only
        into a directory at least twice as large, which keeps write amplification logarithmic.
        """
        if len(entry.outdated) >= MAX_FOLDERS:
            positions = self.spark.read.parquet(*entry.outdated).select(
                PART_COLUMN, *ROW_POSITION_COLUMNS
            )
            entry = replace(
                entry, outdated=[self._save(table, positions.hint("rebalance"))]
            )
        if len(entry.paths) < MAX_FOLDERS:
            return entry
        sizes = {
            part_name(path): Folder(self.spark, path).size() for path in entry.paths
        }
        to_compact = sorted(sizes, key=sizes.get)
        while len(to_compact) > 2 and sizes[to_compact[-1]] > sum(
            map(sizes.get, to_compact[:-1])
        ):
            to_compact.pop()
        return self._written_again(table, entry, to_compact)

    def _without(
        self, table: str, entry: StoredTable, positions: DataFrame
    ) -> StoredTable:
        """Remove the rows at `positions` by rewriting the parts that contain them."""
        with temporary_pins(self.spark):
            bitmaps = RowBitmaps(positions)
            return self._written_again(table, entry, bitmaps.parts, bitmaps.others)

    def _written_again(
        self,
        table: str,
        entry: StoredTable,
        parts: Collection[str],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StoredTable:
        """Rewrite `parts` with the live rows that pass `filter_rows`, preserving partitioning."""
        to_rewrite = entry.only(parts)
        entry = entry.without(parts)
        if to_rewrite.undated_folders:
            retained_df = filter_rows(
                to_rewrite.without(to_rewrite.dates).located_rows(self.spark)
            ).select(entry.columns)
            entry = replace(entry, paths=[*entry.paths, self._save(table, retained_df)])
        if to_rewrite.dates:
            retained_df = filter_rows(
                to_rewrite.only(to_rewrite.dates).located_rows(self.spark)
            )
            entry = self._with_dates(table, entry, with_travel_date(retained_df))
        return entry

    def _noting_change(self, entry: StoredTable, path: str) -> StoredTable:
        changes = [*entry.changes, (self.version + 1, path)]
        if len(changes) > MAX_CHANGES:
            entry = replace(entry, replaced=changes.pop(0)[0])
        return replace(entry, changes=changes)

    def _noting_ids(
        self, table: str, df: DataFrame
    ) -> tuple[DataFrame, Observation | None]:
        """Observe the maximum id during the write, if the store allocates this table's ids."""
        if table not in self._state["last_ids"]:
            return df, None
        id_observation = Observation()
        return (
            df.observe(id_observation, F.max(ID_COLUMNS[table]).alias("last")),
            id_observation,
        )

    def _save(self, table: str, df: DataFrame, *partition_by: str) -> str:
        path = f"{self.root}/{table}/{self.version + 1:010d}-{uuid4().hex[:12]}"
        df.write.options(**bloom_filter_options(table)).partitionBy(
            *partition_by
        ).parquet(path)
        return path


def bloom_filter_options(table: str) -> dict[str, bool]:
    """Return Parquet options for a Bloom filter on each lookup column, sized by its cardinality."""
    options = {
        f"parquet.bloom.filter.enabled#{c}": True for c in LOOKUP_COLUMNS.get(table, ())
    }
    return options | {"parquet.bloom.filter.adaptive.enabled": True}


def _filter_affected_rows(df: DataFrame, affected: Column | DataFrame) -> DataFrame:
    """Filter by predicate or keys. The first key's range is pushed down to skip row groups."""
    if isinstance(affected, Column):
        return df.filter(affected)
    first_key = col(affected.columns[0])
    min_key, max_key = (
        affected.agg(agg_func(first_key)).scalar() for agg_func in (F.min, F.max)
    )
    keys = affected.toDF(*(f"_{name}_key" for name in affected.columns))
    join_condition = [
        col(a).eqNullSafe(col(b)) for a, b in zip(affected.columns, keys.columns)
    ]
    in_range_df = df.filter(first_key.between(min_key, max_key) | first_key.isNull())
    return in_range_df.join(
        hint_hash_join(keys.distinct()), join_condition, "left_semi"
    )


def _cast_columns(schema: str) -> list[Column]:
    return [col(field.name).cast(field.dataType) for field in fields_of(schema)]


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
