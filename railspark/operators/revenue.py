"""The three materialized revenue summaries. Revenue includes paid tickets only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when

from railspark.functions.money import mean_price
from railspark.functions.statuses import is_paid, is_refunded
from railspark.functions.times import month_start
from railspark.operators.stops import SEGMENT_COLUMNS, with_segment_stations
from railspark.plans.joins import hint_shuffle_if_large
from railspark.sources.snapshot import Snapshot


def travel_revenue(shop: Snapshot) -> DataFrame:
    """Compute paid sales and price statistics for each travel.

    Travels with no paid tickets have a count of 0 and null amounts.
    """
    sales = (
        shop.ticket.filter(is_paid())
        .groupBy("travel_id")
        .agg(
            count("*").alias("tickets_sold"),
            F.sum("ticket_price").alias("total_revenue"),
            mean_price("ticket_price").alias("avg_ticket_price"),
            F.min("ticket_price").alias("min_ticket_price"),
            F.max("ticket_price").alias("max_ticket_price"),
        )
    )
    return (
        shop.travel.select("travel_id", "travel_train", "travel_departure")
        .join(sales, "travel_id", "left")
        .fillna({"tickets_sold": 0})
    )


def popular_connections(shop: Snapshot) -> DataFrame:
    """Aggregate paid sales for each origin-destination station pair.

    Aggregates by segment before joining routes, and by station id pair before joining names, to
    minimize shuffling of ticket rows and long strings.
    """
    segment_sales = (
        shop.ticket.filter(is_paid())
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("tickets"),
            count("ticket_price").alias("priced"),
            F.sum("ticket_price").alias("revenue"),
            F.min("departure_date").alias("earliest"),
            F.max("departure_date").alias("latest"),
        )
    )
    station_pairs = (
        with_segment_stations(segment_sales, shop.travel_route)
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.sum("tickets").alias("tickets_sold"),
            try_divide(F.sum("revenue").cast("double"), F.sum("priced")).alias(
                "avg_price"
            ),
            F.min("earliest").alias("first_departure"),
            F.max("latest").alias("last_departure"),
        )
    )
    for prefix in ("from", "to"):
        stations = shop.station.select(
            col("station_id").alias(f"{prefix}_station_id"),
            col("station_name").alias(f"{prefix}_station"),
            col("station_city").alias(f"{prefix}_city"),
        )
        station_pairs = station_pairs.join(
            hint_shuffle_if_large(stations), f"{prefix}_station_id"
        )
    return station_pairs.select(
        "from_station",
        "from_city",
        "to_station",
        "to_city",
        "tickets_sold",
        "avg_price",
        "first_departure",
        "last_departure",
    )


def sale_month() -> Column:
    """Return the ticket's sale timestamp truncated to the start of the month."""
    return month_start("ticket_created_at").cast("timestamp_ntz").alias("sale_month")


def monthly_aggregates() -> dict[str, Column]:
    """Return the additive monthly aggregates, whose partial results can be summed."""
    return {
        "total_tickets": count("*"),
        "paid_tickets": count_if(is_paid()),
        "refunded_tickets": count_if(is_refunded()),
        "revenue": F.sum(when(is_paid(), col("ticket_price"))),
        "refunded_amount": F.sum(when(is_refunded(), col("ticket_price"))),
        "priced_tickets": count(when(is_paid(), col("ticket_price"))),
    }


def with_mean_price(monthly_totals: DataFrame) -> DataFrame:
    """Derive `avg_ticket_price` from the `monthly_aggregates` columns and drop `priced_tickets`."""
    avg_price = try_divide(col("revenue").cast("double"), "priced_tickets")
    return monthly_totals.withColumn("avg_ticket_price", avg_price).drop(
        "priced_tickets"
    )


def monthly_sales(shop: Snapshot) -> DataFrame:
    """Aggregate sales, refunds and distinct passengers for each month with ticket sales."""
    aggregates = (expr.alias(name) for name, expr in monthly_aggregates().items())
    unique_passengers = count_distinct("profile_id").alias("unique_passengers")
    return with_mean_price(
        shop.ticket.groupBy(sale_month()).agg(*aggregates, unique_passengers)
    )
