"""Ranked reports over all tickets, including refunded ones.

Each report aggregates the large table before joining, reducing a skewed profile or station key to
one row. Every sort ends with a unique column so that range partitioning can split tied rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    struct,
    zeroifnull,
)

from railspark.functions.money import mean_price
from railspark.sources.snapshot import Snapshot

_NAME_COLUMNS = ["profile_first_name", "profile_last_name"]


def sales_by_travel(snapshot: Snapshot) -> DataFrame:
    """Return sales for each travel with at least one ticket, ordered by descending revenue."""
    sales = snapshot.ticket.groupBy("travel_id").agg(
        count("*").alias("sold_tickets"),
        F.sum("ticket_price").alias("total_revenue"),
        mean_price("ticket_price").alias("average_ticket_price"),
    )
    return (
        snapshot.travel.select("travel_id", "travel_train")
        .join(sales, "travel_id")
        .orderBy(desc_nulls_first("total_revenue"), "travel_id")
    )


def purchase_history(snapshot: Snapshot) -> DataFrame:
    """Return each ticket with its account, passenger and train, ordered by departure date."""
    passengers = snapshot.passenger_profile.join(snapshot.user_account, "user_id")
    return (
        snapshot.ticket.join(snapshot.travel, "travel_id")
        .join(passengers, "profile_id")
        .orderBy(asc_nulls_last("departure_date"), "ticket_id")
        .select(
            "user_email",
            *_NAME_COLUMNS,
            "travel_train",
            "ticket_price",
            "departure_date"
        )
    )


def _aggregate_spending(snapshot: Snapshot) -> DataFrame:
    return snapshot.ticket.groupBy("profile_id").agg(
        count("*").alias("tickets_count"), F.sum("ticket_price").alias("total_spent")
    )


def _order_by_spending(spending: DataFrame, snapshot: Snapshot) -> DataFrame:
    return spending.join(snapshot.passenger_profile, "profile_id").orderBy(
        desc_nulls_first("total_spent"), "profile_id"
    )


def profile_spending(snapshot: Snapshot) -> DataFrame:
    """Return passengers with at least one ticket, ordered by descending total spend."""
    return _order_by_spending(_aggregate_spending(snapshot), snapshot).select(
        *_NAME_COLUMNS, "tickets_count", "total_spent"
    )


def above_average_spenders(snapshot: Snapshot) -> DataFrame:
    """Return passengers whose total spend is strictly above the mean across ticket holders.

    Compares `total * holders > grand total` to avoid rounding errors in the mean.
    """
    spending = _aggregate_spending(snapshot)
    totals = spending.agg(
        struct(
            count("total_spent").alias("holders"), F.sum("total_spent").alias("total")
        )
    ).scalar()
    above_average = spending.filter(
        col("total_spent") * totals["holders"] > totals["total"]
    )
    return _order_by_spending(above_average, snapshot).select(
        *_NAME_COLUMNS, "total_spent"
    )


def stops_per_station(snapshot: Snapshot) -> DataFrame:
    """Return each served station with its route stop count as `total_travels`."""
    stop_counts = snapshot.travel_route.groupBy(
        col("travel_station_stop_id").alias("station_id")
    ).agg(count("*").alias("total_travels"))
    return stop_counts.join(snapshot.station, "station_id")


def station_popularity(snapshot: Snapshot) -> DataFrame:
    """Return served stations, ordered by descending route stop count."""
    return (
        stops_per_station(snapshot)
        .orderBy(desc("total_travels"), "station_id")
        .select("station_name", "total_travels")
    )


def train_occupancy(snapshot: Snapshot) -> DataFrame:
    """Count seats and reservations of any status for each train name.

    `total_seats` counts a seat once per reservation, or once if it has no reservations.
    """
    per_seat = snapshot.seat_reservation.groupBy("seat_id").agg(
        count("*").alias("reservations")
    )
    per_travel = (
        snapshot.seat.join(per_seat, "seat_id", "left")
        .groupBy("travel_id")
        .agg(
            F.sum(coalesce("reservations", lit(1))).alias("seats"),
            F.sum(zeroifnull("reservations")).alias("reservations"),
        )
    )
    return (
        per_travel.join(snapshot.travel, "travel_id")
        .groupBy("travel_train")
        .agg(
            F.sum("seats").alias("total_seats"),
            F.sum("reservations").alias("reserved_seats"),
        )
        .orderBy(desc("reserved_seats"), "travel_train")
    )
