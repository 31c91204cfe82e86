"""Route transformations for ticket segment endpoints, hops and legs.

A travel's stops are the only group that the library processes in a single task without checking
for skew. A route has only tens of stops, regardless of the total data volume.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from railspark.functions.statuses import is_paid
from railspark.functions.times import add_minutes
from railspark.plans.joins import hint_shuffle_if_large
from railspark.sources.snapshot import Snapshot

SEGMENT_COLUMNS = ["travel_id", "start_stop_number", "end_stop_number"]

StopColumns = Mapping[str, Column | str]


def route_window() -> WindowSpec:
    """Return a window partitioned by travel and ordered by stop number, which may have gaps."""
    return Window.partitionBy("travel_id").orderBy("travel_stop_number")


def boarding_time() -> Column:
    """Return the departure time at a stop, or null if the stop has no departure offset."""
    return add_minutes("travel_departure", "departure_offset")


def timed_stops(snapshot: Snapshot) -> DataFrame:
    """Inner join route stops to their travels and add `boards_at` and `arrives_at`."""
    arrival_time = add_minutes("travel_departure", "arrival_offset")
    stops = snapshot.travel_route.join(snapshot.travel, "travel_id")
    return stops.withColumns({"boards_at": boarding_time(), "arrives_at": arrival_time})


def select_stops_as(
    route: DataFrame, stop_number_col: str, columns: StopColumns
) -> DataFrame:
    """Select `travel_id`, the stop number as `stop_number_col`, and the aliased `columns`."""
    aliased_columns = [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]
    return route.select(
        "travel_id", col("travel_stop_number").alias(stop_number_col), *aliased_columns
    )


def join_segment_stops(
    segments: DataFrame,
    route: DataFrame,
    start: StopColumns,
    end: StopColumns,
    how: str = "inner",
) -> DataFrame:
    """Join start and end stop columns onto `segments`, which must contain `SEGMENT_COLUMNS`."""
    for stop_number_col, columns in (
        ("start_stop_number", start),
        ("end_stop_number", end),
    ):
        stops = hint_shuffle_if_large(select_stops_as(route, stop_number_col, columns))
        segments = segments.join(stops, ["travel_id", stop_number_col], how)
    return segments


def with_segment_stations(segments: DataFrame, route: DataFrame) -> DataFrame:
    """Add `from_station_id` and `to_station_id`, dropping rows whose stops do not exist."""
    return join_segment_stops(
        segments,
        route,
        start={"from_station_id": "travel_station_stop_id"},
        end={"to_station_id": "travel_station_stop_id"},
    )


def build_legs(boardings: DataFrame, alightings: DataFrame) -> DataFrame:
    """Pair each `start_stop` with every later `end_stop` on the same travel."""
    return boardings.join(alightings, "travel_id").filter(
        col("start_stop") < col("end_stop")
    )


def known_stops(snapshot: Snapshot) -> DataFrame:
    """Return the route stops that reference an existing station."""
    stations = snapshot.station.select(
        col("station_id").alias("travel_station_stop_id")
    )
    return snapshot.travel_route.join(stations, "travel_station_stop_id", "left_semi")


def paid_flows(snapshot: Snapshot) -> DataFrame:
    """Count paid tickets as `tickets_sold` per origin-destination pair of existing stations."""
    segment_counts = snapshot.ticket.filter(is_paid()).groupBy(*SEGMENT_COLUMNS).count()
    return (
        with_segment_stations(segment_counts, known_stops(snapshot))
        .groupBy("from_station_id", "to_station_id")
        .agg(F.sum("count").alias("tickets_sold"))
    )
