"""Traffic metrics for paid tickets: loads, station flows, section revenue and top destinations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from railspark.functions.statuses import is_paid
from railspark.functions.times import date_of, add_minutes
from railspark.functions.verdicts import is_true
from railspark.operators.availability import seats_per_travel
from railspark.operators.stops import (
    SEGMENT_COLUMNS,
    route_window,
    paid_flows,
    join_segment_stops,
)
from railspark.sources.snapshot import Snapshot


def _hops(snapshot: Snapshot) -> DataFrame:
    """Pair each stop with the next on its travel. Next-stop columns are null for the last stop."""

    def next_stop_value(column: str) -> Column:
        return lead(column).over(route_window())

    return snapshot.travel_route.select(
        "travel_id",
        "travel_stop_number",
        next_stop_value("travel_stop_number").alias("to_stop"),
        col("travel_station_stop_id").alias("from_station_id"),
        next_stop_value("travel_station_stop_id").alias("to_station_id"),
        (
            next_stop_value("travel_distance").cast("bigint") - col("travel_distance")
        ).alias("km"),
        "travel_distance",
    )


def _segment_covers_hop() -> Column:
    return (col("start_stop_number") <= col("travel_stop_number")) & (
        col("end_stop_number") >= col("to_stop")
    )


def hop_loads(snapshot: Snapshot) -> DataFrame:
    """Compute passenger counts and load factor between consecutive stops of each travel."""
    segments = (
        snapshot.ticket.filter(is_paid())
        .groupBy(*SEGMENT_COLUMNS)
        .agg(count("*").alias("tickets"), count("seat_id").alias("seated"))
        .withColumnRenamed("travel_id", "sold_travel_id")
    )
    hops = _hops(snapshot).filter(col("to_stop").isNotNull())
    return (
        hops.join(
            segments,
            (col("travel_id") == col("sold_travel_id")) & _segment_covers_hop(),
            "left",
        )
        .groupBy("travel_id", col("travel_stop_number").alias("from_stop"), "to_stop")
        .agg(
            F.sum("tickets").alias("passengers"),
            F.sum("seated").alias("seated_passengers"),
        )
        .join(seats_per_travel(snapshot), "travel_id", "left")
        .fillna(0, ["passengers", "seated_passengers", "total_seats"])
        .withColumn("load_factor", try_divide("passengers", "total_seats"))
    )


def section_revenue(snapshot: Snapshot) -> DataFrame:
    """Prorate ticket revenue by distance across the track sections travelled.

    A ticket is included only if every hop in its segment has a positive length.
    """
    invalid_hop_flag = (~is_true(col("km") > 0)).cast("int")
    hops = _hops(snapshot).withColumn(
        "unmeasured_before",
        F.sum(invalid_hop_flag).over(route_window()) - invalid_hop_flag,
    )
    segments = (
        snapshot.ticket.filter(is_paid() & col("ticket_price").isNotNull())
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("tickets"),
            F.sum("ticket_price").cast("double").alias("takings"),
        )
    )
    valid_segments = (
        join_segment_stops(
            segments,
            hops,
            start={
                "start_km": "travel_distance",
                "unmeasured_at_start": "unmeasured_before",
            },
            end={"end_km": "travel_distance", "unmeasured_at_end": "unmeasured_before"},
        )
        .filter(col("unmeasured_at_start") == col("unmeasured_at_end"))
        .withColumn("segment_km", col("end_km").cast("bigint") - col("start_km"))
    )
    return (
        valid_segments.join(hops, "travel_id")
        .filter(_segment_covers_hop())
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.sum("tickets").alias("passages"),
            F.sum(col("tickets") * col("km")).alias("passenger_km"),
            F.sum(col("takings") * col("km") / col("segment_km")).alias("revenue"),
        )
    )


def station_daily_flow(snapshot: Snapshot) -> DataFrame:
    """Count boardings and alightings per station and day. Null offsets are treated as 0."""
    events = array(
        struct(
            col("start_stop_number").alias("travel_stop_number"), lit(True).alias("on")
        ),
        struct(
            col("end_stop_number").alias("travel_stop_number"), lit(False).alias("on")
        ),
    )
    offset = when(col("on"), col("departure_offset")).otherwise(col("arrival_offset"))
    flow_date = date_of(add_minutes("travel_departure", zeroifnull(offset)))
    stops = snapshot.travel_route.join(
        snapshot.travel.dropna(subset="travel_departure"), "travel_id"
    )

    def count_passengers(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        snapshot.ticket.filter(is_paid())
        .select("travel_id", inline(events))
        .groupBy("travel_id", "travel_stop_number", "on")
        .count()
        .join(stops, ["travel_id", "travel_stop_number"])
        .groupBy(
            col("travel_station_stop_id").alias("station_id"),
            flow_date.alias("flow_date"),
        )
        .agg(
            count_passengers(col("on")).alias("boardings"),
            count_passengers(~col("on")).alias("alightings"),
        )
        .join(snapshot.station, "station_id")
        .select("station_id", "flow_date", "station_name", "boardings", "alightings")
    )


def top_destinations(snapshot: Snapshot, top_n: int = 3) -> DataFrame:
    """Return each origin's `top_n` destinations by tickets sold, with their share of its total.

    Filtering on the rank makes Spark keep only the top rows of each origin before the shuffle.
    """
    flows = paid_flows(snapshot)
    origin_totals = flows.groupBy("from_station_id").agg(
        F.sum("tickets_sold").alias("origin_total")
    )
    rank_window = Window.partitionBy("from_station_id").orderBy(
        desc("tickets_sold"), "to_station_id"
    )
    return (
        flows.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(origin_totals, "from_station_id")
        .select(
            "from_station_id",
            "place",
            "to_station_id",
            "tickets_sold",
            (col("tickets_sold") / col("origin_total")).alias("share"),
        )
    )
