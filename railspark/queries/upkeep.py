"""Maintenance queries: load stations, expire holds, and purge, partition and export travels."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from railspark.functions.times import timestamp_ntz_lit
from railspark.jobs import feed, housekeeping, partitioning, stations
from railspark.operators.feed import trip_stops
from railspark.operators.rules.reservations import is_expired
from railspark.plans.checkpoints import new_output_path
from railspark.queries.inputs import AS_OF, PURGE_CUTOFF, create_store
from railspark.sources.geojson import parse_map_files, extract_station_names
from railspark.sources.schemas import TIMETABLE_TABLES, TRAVEL_DATE
from railspark.sources.snapshot import Snapshot, read_table


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct station names in the map files."""
    return extract_station_names(
        parse_map_files(read_table(spark, folder, "station_file"))
    )


def load_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a station for each new name in the map files and return the station table."""
    store = create_store(spark, folder)
    is_new = col("station_id") >= store.next_id("station")
    stations.load_stations(store, read_table(spark, folder, "station_file"))
    all_stations = store.read("station")
    return all_stations.select(
        "station_name", "station_id", "station_city", is_new.alias("is_new")
    )


def expire_lapsed_holds(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Mark lapsed holds as expired and return all reservations, flagging the updated ones."""
    store = create_store(spark, folder)
    expired_holds = store.read("seat_reservation").filter(
        is_expired(timestamp_ntz_lit(as_of))
    )
    housekeeping.expire_lapsed_holds(store, as_of)
    expired_flags = expired_holds.select(
        "reservation_id", lit(True).alias("expired_now")
    )
    reservations = store.read("seat_reservation").select(
        "reservation_id", "seat_id", "expires_at", "status"
    )
    return reservations.join(expired_flags, "reservation_id", "left").fillna(
        {"expired_now": False}
    )


def purge_travels(
    spark: SparkSession, folder: str, cutoff: datetime = PURGE_CUTOFF
) -> DataFrame:
    """Cascade-delete travels that departed before `cutoff` and return row counts per table."""
    store = create_store(spark, folder)
    before = store.snapshot()
    departed = before.travel.filter(col("travel_departure") < timestamp_ntz_lit(cutoff))
    housekeeping.purge_travels(store, departed)
    counts = (
        _row_counts(table, before.table(table), store.read(table))
        for table in TIMETABLE_TABLES
    )
    return reduce(DataFrame.union, counts)


def partition_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the timetable tables by departure date and return row counts per partition."""
    store = create_store(spark, folder)
    partitioning.partition_by_date(store)
    dates = spark.read.schema("table_name STRING, travel_date DATE").parquet()
    for table in TIMETABLE_TABLES:
        if (df := store.read_partitions(table)) is not None:
            dates = dates.union(df.select(lit(table), TRAVEL_DATE))
    return dates.groupBy(dates.columns).agg(count("*").alias("row_count"))


def export_timetable_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Export the timetable as a CSV feed, then read it back and return each trip's stops."""
    output_path = new_output_path(spark, "feed")
    feed.export_timetable_feed(Snapshot.open(spark, folder), output_path)
    return trip_stops(feed.read_feed(spark, output_path))


def _row_counts(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    tagged_rows = before.select(lit(True).alias("old")).union(after.select(lit(False)))
    rows_before = count_if("old")
    rows_after = count_if(~col("old"))
    return tagged_rows.agg(
        lit(table).alias("table_name"),
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_deleted"),
        rows_after.alias("rows_after"),
    )
