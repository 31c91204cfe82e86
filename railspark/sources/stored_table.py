"""Metadata describing the data locations of one version of a table in a store."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from railspark.sources.schemas import TRAVEL_DATE

MAX_OUTDATED_ROWS_SETTING = "spark.railspark.maxOutdatedRows"
DEFAULT_MAX_OUTDATED_ROWS = 200_000

# The columns that identify a row's physical position, mapped to their source expressions.
ROW_POSITION_COLUMNS = {"_file": "_metadata.file_path", "_row": "_metadata.row_index"}
# The column that identifies a row's part, and the part names of the source and the null partition.
PART_COLUMN = "_part"
SOURCE_PART = "source"
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FOLDER_NAME_EXPR = "split_part(_metadata.file_path, '/', -2)"
_DATE_PARTITION_EXPR = (
    f"coalesce(CAST({TRAVEL_DATE} AS STRING), '{NULL_DATE_PARTITION}')"
)


@dataclass(frozen=True)
class StoredTable:
    """A table's manifest entry: its data parts, position deletes and change log.

    A part is the `source` (which may itself be partitioned), one of the `paths`, or one of the
    `dates` partitions, each of which maps to its parent directory. Parts are dropped or rewritten
    as a whole, so individual files are never listed. `outdated` holds the position delete
    directories and `outdated_rows` their row count. `changes` lists, by version, the directories
    recording the rows added or removed since the table was last marked as `replaced`.
    """

    schema: str
    source: str | None = None
    paths: Sequence[str] = ()
    dates: Mapping[str, str] = field(default_factory=dict)
    outdated: Sequence[str] = ()
    outdated_rows: int = 0
    written: int = 0
    replaced: int = 0
    changes: Sequence[tuple[int, str]] = ()

    @property
    def columns(self) -> list[str]:
        return fields_of(self.schema).names

    @property
    def undated_folders(self) -> list[str]:
        return [path for path in (self.source, *self.paths) if path]

    @property
    def is_one_folder(self) -> bool:
        return len(self.undated_folders) == 1 and not (self.outdated or self.dates)

    @property
    def parts(self) -> set[str]:
        return {SOURCE_PART, *map(part_name, self.paths), *self.dates}

    def only(self, parts: Collection[str]) -> Self:
        return replace(
            self,
            source=self.source if SOURCE_PART in parts else None,
            paths=[path for path in self.paths if part_name(path) in parts],
            dates={
                day: base_path for day, base_path in self.dates.items() if day in parts
            },
        )

    def without(self, parts: Collection[str]) -> Self:
        return self.only(self.parts.difference(parts))

    def has_few_outdated(self, spark: SparkSession) -> bool:
        """Return whether the position deletes are few enough to broadcast."""
        limit = spark.conf.get(
            MAX_OUTDATED_ROWS_SETTING, str(DEFAULT_MAX_OUTDATED_ROWS)
        )
        return self.outdated_rows <= int(limit)

    def rows(
        self, spark: SparkSession, partition_filter: Column | None = None
    ) -> DataFrame:
        """Read the live rows, pruning date partitions with `partition_filter`.

        Row positions are read only if there are position deletes. Spark attributes most of a file's
        bytes to `_metadata`, so it underestimates the size of the data columns in such a scan.
        """
        if self.outdated:
            return self.located_rows(spark, partition_filter).drop(
                PART_COLUMN, *ROW_POSITION_COLUMNS
            )
        scans = (
            scan.select(self.columns)
            for scan, _ in self._scans(spark, partition_filter)
        )
        return reduce(DataFrame.union, scans)

    def located_rows(
        self, spark: SparkSession, partition_filter: Column | None = None
    ) -> DataFrame:
        """Like `rows`, but include `PART_COLUMN` and `ROW_POSITION_COLUMNS`."""
        scans = (
            scan.selectExpr(
                *self.columns,
                f"{part_expr} AS {PART_COLUMN}",
                *_alias_exprs(ROW_POSITION_COLUMNS),
            )
            for scan, part_expr in self._scans(spark, partition_filter)
        )
        df = reduce(DataFrame.union, scans)
        if not self.outdated:
            return df
        deletes_df = spark.read.schema("_file STRING, _row BIGINT").parquet(
            *self.outdated
        )
        if self.has_few_outdated(spark):
            deletes_df = broadcast(deletes_df)
        return df.join(deletes_df, list(ROW_POSITION_COLUMNS), "left_anti")

    def dated_rows(self, spark: SparkSession) -> DataFrame:
        """Read only the rows in date partitions, including their `TRAVEL_DATE`."""
        return with_travel_date(self.only(self.dates).located_rows(spark))

    def scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths)

    def sql(self, with_date: bool = False) -> str:
        """Build a SQL query for the live rows, suitable for registering as a catalog view.

        `with_date` adds `TRAVEL_DATE`, which is null for unpartitioned rows. Filters and joins on
        that column prune partitions. As in `rows`, row positions are read only if needed.
        """
        fields = fields_of(self.schema)
        position_exprs = ROW_POSITION_COLUMNS if self.outdated else {}

        def build_select(directory: str, date_expr: str, condition: str) -> str:
            casts = {
                f.name: f"CAST({f.name} AS {f.dataType.simpleString()})" for f in fields
            }
            columns = casts | position_exprs | {"_date": f"CAST({date_expr} AS DATE)"}
            return f"SELECT {', '.join(_alias_exprs(columns))} FROM {_parquet_table_ref(directory)} WHERE {condition}"

        selects = [
            build_select(path, TRAVEL_DATE, is_live)
            for path, is_live in self._dated_folders().items()
        ]
        selects += [build_select(path, "NULL", "true") for path in self.undated_folders]
        if not selects:
            nulls = {
                f.name: f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields
            }
            nulls |= {TRAVEL_DATE: "CAST(NULL AS DATE)"} if with_date else {}
            return f"SELECT {', '.join(_alias_exprs(nulls))} WHERE false"
        output_columns = (
            [*self.columns, f"_date AS {TRAVEL_DATE}"] if with_date else self.columns
        )
        query = (
            f"SELECT {', '.join(output_columns)} FROM ({' UNION ALL '.join(selects)})"
        )
        if self.outdated:
            delete_selects = (
                f"SELECT _file, _row FROM {_parquet_table_ref(directory)}"
                for directory in self.outdated
            )
            query += (
                f" ANTI JOIN ({' UNION ALL '.join(delete_selects)}) USING (_file, _row)"
            )
        return query

    def _scans(
        self, spark: SparkSession, partition_filter: Column | None
    ) -> list[tuple[DataFrame, str]]:
        """Return scans covering all parts, each paired with its `PART_COLUMN` SQL expression."""
        scans = []
        for base_path, is_live in self._dated_folders().items():
            scan = spark.read.schema(f"{self.schema}, {TRAVEL_DATE} DATE").parquet(
                base_path
            )
            scan = scan.filter(is_live)
            scans.append(
                (
                    scan if partition_filter is None else scan.filter(partition_filter),
                    _DATE_PARTITION_EXPR,
                )
            )
        if self.source:
            scans.append((self.scan(spark, [self.source]), f"'{SOURCE_PART}'"))
        if self.paths or not scans:
            scans.append((self.scan(spark, self.paths), _FOLDER_NAME_EXPR))
        return scans

    def _dated_folders(self) -> dict[str, str]:
        """Map each partitioned directory to a SQL predicate that selects its live partitions."""
        dates_by_path: dict[str, list[str]] = {}
        for day, base_path in self.dates.items():
            dates_by_path.setdefault(base_path, []).append(f"'{day}'")
        return {
            base_path: f"{_DATE_PARTITION_EXPR} IN ({', '.join(dates)})"
            for base_path, dates in dates_by_path.items()
        }


def with_travel_date(df: DataFrame) -> DataFrame:
    """Derive `TRAVEL_DATE` for partitioned rows, and drop the part and row position columns."""
    return df.withColumn(TRAVEL_DATE, col(PART_COLUMN).try_cast("date")).drop(
        PART_COLUMN, *ROW_POSITION_COLUMNS
    )


def part_name(path: str) -> str:
    return path.rpartition("/")[2]


@cache
def fields_of(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _alias_exprs(columns: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in columns.items()]


def _parquet_table_ref(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"
