"""A point-in-time snapshot of the shop's eight tables."""

from collections.abc import Callable
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from railspark.sources.schemas import SCHEMAS


def table_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `folder`."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from `folder` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet()


def _table_property(name: str) -> property:
    return property(lambda snapshot: snapshot.table(name))


class Snapshot:
    """The input tables for operators, each loaded lazily on first access."""

    station = _table_property("station")
    travel = _table_property("travel")
    travel_route = _table_property("travel_route")
    seat = _table_property("seat")
    user_account = _table_property("user_account")
    passenger_profile = _table_property("passenger_profile")
    ticket = _table_property("ticket")
    seat_reservation = _table_property("seat_reservation")

    def __init__(self, spark: SparkSession, table_reader: Callable[[str], DataFrame]):
        """`table_reader` returns a table by name; pass `spark.table` to use catalog tables."""
        self.spark = spark
        self.table = cache(table_reader)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open a snapshot whose tables are stored in `folder` as `<table>.parquet`."""
        return cls(spark, partial(read_table, spark, folder))

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy of this snapshot with the given tables replaced."""
        return type(self)(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )
