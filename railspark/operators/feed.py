"""Build a timetable feed for journey planners by grouping travels into trips with a calendar.

Travels belong to the same trip if they share a train, a departure hour and minute, and the number,
station and offsets of every stop. A trip's id is its lowest `travel_id`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    format_string,
    hour,
    inline,
    isnull,
    least,
    minute,
    size,
    sort_array,
    struct,
    when,
)

from railspark.functions.times import date_of
from railspark.functions.verdicts import first_failure, is_accepted
from railspark.plans.checkpoints import pin
from railspark.plans.joins import semi_join
from railspark.sources.snapshot import Snapshot

_PATTERN_COLUMNS = ["travel_train", "minute", "stops"]


class Feed(NamedTuple):
    """The four feed tables, plus the travels excluded from the feed."""

    stations: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    service_dates: DataFrame
    skipped_travels: DataFrame


def build_feed(snapshot: Snapshot) -> Feed:
    """Aggregate travels into trips. Only stations served by a trip are included.

    A travel is skipped if it has no departure time, fewer than two stops, a stop at an unknown
    station, or a negative offset. Runs are pre-aggregated by date before a trip's dates are
    collected, so there is no limit on the number of runs per trip.
    """
    travels = pin(_validate_travels(snapshot))
    trips = pin(
        travels.filter(is_accepted())
        .groupBy(*_PATTERN_COLUMNS, "service_date")
        .agg(F.min("travel_id").alias("trip_id"), count("*").alias("runs"))
        .groupBy(_PATTERN_COLUMNS)
        .agg(
            F.min("trip_id").alias("trip_id"),
            F.sum("runs").alias("runs"),
            collect_list(struct("service_date", "runs")).alias("calendar"),
        )
    )
    stop_times = trips.select("trip_id", "minute", inline("stops")).select(
        "trip_id",
        "travel_stop_number",
        "station_id",
        _format_stop_time("arrival_offset").alias("arrival_time"),
        _format_stop_time("departure_offset").alias("departure_time"),
    )
    return Feed(
        stations=semi_join(snapshot.station, stop_times.select("station_id")),
        trips=trips.select("trip_id", "travel_train", "runs"),
        stop_times=stop_times,
        service_dates=trips.select("trip_id", inline(sort_array("calendar"))),
        skipped_travels=travels.filter(~is_accepted()).select("travel_id", "reason"),
    )


def trip_stops(feed: Feed) -> DataFrame:
    """Denormalize the feed into one row per trip and stop."""
    dates = sort_array(collect_list(col("service_date").cast("string")))
    calendars = feed.service_dates.groupBy("trip_id").agg(dates.alias("service_dates"))
    return (
        feed.stop_times.join(feed.stations, "station_id")
        .join(feed.trips.join(calendars, "trip_id"), "trip_id")
        .select(
            *[
                "trip_id",
                "travel_stop_number",
                "travel_train",
                "station_id",
                "station_name",
            ],
            *["arrival_time", "departure_time", "service_dates", "runs"],
        )
    )


def _validate_travels(snapshot: Snapshot) -> DataFrame:
    """Return each travel's `_PATTERN_COLUMNS`, `service_date` and skip `reason`, if any."""
    stop = struct(
        "travel_stop_number", "station_id", "arrival_offset", "departure_offset"
    )
    routes = (
        snapshot.travel_route.join(
            snapshot.station, expr("travel_station_stop_id = station_id"), "left"
        )
        .groupBy("travel_id")
        .agg(
            sort_array(collect_list(stop)).alias("stops"),
            count("station_id").alias("known"),
            F.min(least("arrival_offset", "departure_offset")).alias("earliest"),
        )
    )
    departure = col("travel_departure")
    reason = first_failure(
        NO_DEPARTURE=departure.isNull(),
        TOO_FEW_STOPS=isnull("stops") | (size("stops") < 2),
        UNKNOWN_STATION=col("known") < size("stops"),
        NEGATIVE_OFFSET=col("earliest") < 0,
    )
    return snapshot.travel.join(routes, "travel_id", "left").select(
        *["travel_id", "travel_train", "stops"],
        (60 * hour(departure) + minute(departure)).cast("bigint").alias("minute"),
        date_of(departure).alias("service_date"),
        reason.alias("reason"),
    )


def _format_stop_time(offset_column: str) -> Column:
    """Format a stop time as HH:MM from the service date's start, e.g. 25:10; null if no offset."""
    minutes = col("minute") + col(offset_column)
    formatted_time = format_string("%02d:%02d", floor(minutes / 60), minutes % 60)
    return when(minutes.isNotNull(), formatted_time)
