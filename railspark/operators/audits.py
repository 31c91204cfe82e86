"""Data quality audits: broken foreign keys, route anomalies, double sales and fare mismatches."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    trim,
    when,
    xxhash64,
)

from railspark.functions.money import total_or_zero
from railspark.functions.statuses import is_paid, is_purchased
from railspark.functions.verdicts import first_failure, is_true
from railspark.operators.stops import route_window, join_segment_stops
from railspark.plans.checkpoints import pin
from railspark.plans.joins import hint_shuffle_if_large, prepare_for_skew_join
from railspark.sources.schemas import ID_COLUMNS
from railspark.sources.snapshot import Snapshot

# The snapshot's foreign keys, as (table, column, referenced table).
FOREIGN_KEYS = (
    ("travel_route", "travel_id", "travel"),
    ("travel_route", "travel_station_stop_id", "station"),
    ("seat", "travel_id", "travel"),
    ("passenger_profile", "user_id", "user_account"),
    ("ticket", "travel_id", "travel"),
    ("ticket", "profile_id", "passenger_profile"),
    ("ticket", "seat_id", "seat"),
    ("ticket", "start_stop_number", "travel_route"),
    ("ticket", "end_stop_number", "travel_route"),
    ("seat_reservation", "seat_id", "seat"),
    ("seat_reservation", "profile_id", "passenger_profile"),
    ("seat_reservation", "ticket_id", "ticket"),
)

# Target salt bucket size for sales with the same seat and boarding stop.
SALES_PER_BUCKET = 256


def audit_references(shop: Snapshot) -> DataFrame:
    """Count the total, null and orphaned rows for each foreign key."""
    counts = reduce(
        DataFrame.union, (_reference_counts(shop, *fk) for fk in FOREIGN_KEYS)
    )
    return counts.fillna(0)


def _reference_counts(
    shop: Snapshot, table: str, column: str, parent: str
) -> DataFrame:
    scope = ["travel_id"] if parent == "travel_route" else []
    key = col(ID_COLUMNS.get(parent, "travel_stop_number"))
    parent_keys = shop.table(parent).select(
        *scope, key.alias(column), lit(True).alias("known")
    )
    is_null = col(column).isNull()
    row_count = col("count")
    return (
        shop.table(table)
        .groupBy(*scope, column)
        .count()
        .join(parent_keys, [*scope, column], "left")
        .agg(
            lit(f"{table}.{column}").alias("link"),
            F.sum(row_count).alias("total_rows"),
            F.sum(when(is_null, row_count)).alias("null_rows"),
            F.sum(when(~is_null & col("known").isNull(), row_count)).alias(
                "broken_rows"
            ),
        )
    )


def audit_routes(shop: Snapshot) -> DataFrame:
    """Check each travel for numbering gaps, repeated stations and price, distance or time drops."""

    def decreases(previous_col: str, current_col: str) -> Column:
        return col(current_col) < lag(previous_col).over(route_window())

    station_col = "travel_station_stop_id"
    is_sequential = col("travel_stop_number") == row_number().over(route_window())
    routes = (
        shop.travel_route.withColumns(
            {
                "in_place": is_sequential,
                "price_drop": decreases("travel_price", "travel_price"),
                "distance_drop": decreases("travel_distance", "travel_distance"),
                "time_reversal": decreases("departure_offset", "arrival_offset"),
            }
        )
        .groupBy("travel_id")
        .agg(
            count("*").alias("stop_count"),
            bool_and("in_place").alias("numbered_densely"),
            (count(station_col) - count_distinct(station_col)).alias(
                "repeated_stations"
            ),
            count_if("price_drop").alias("price_drops"),
            count_if("distance_drop").alias("distance_drops"),
            count_if("time_reversal").alias("time_reversals"),
        )
    )
    return (
        shop.travel.select("travel_id")
        .join(routes, "travel_id", "left")
        .fillna(0)
        .fillna(True)
    )


def find_near_duplicate_stations(shop: Snapshot) -> DataFrame:
    """Find stations whose name matches an older station's, ignoring case, accents and padding.

    The loader matches names exactly, so these are likely duplicates of the same station.
    """
    normalised_name = collate(trim("station_name"), "UNICODE_CI_AI").alias("spelling")
    stations = shop.station.select("station_id", "station_name", normalised_name)
    originals = stations.groupBy("spelling").agg(
        F.min("station_id").alias("original_id"),
        min_by("station_name", "station_id").alias("original_name"),
    )
    matched = stations.join(prepare_for_skew_join(originals), "spelling").drop(
        "spelling"
    )
    return matched.filter(col("station_id") != col("original_id"))


def get_sold_segments(shop: Snapshot) -> DataFrame:
    """Return purchased reservations that have a seat and a `start` stop before the `end` stop."""
    start = col("start_stop_number")
    end = col("end_stop_number")
    return shop.seat_reservation.filter(
        is_purchased() & col("seat_id").isNotNull() & (start < end)
    ).select("reservation_id", "seat_id", start.alias("start"), end.alias("end"))


def find_double_sold_seats(
    shop: Snapshot, sales_per_lane: int = SALES_PER_BUCKET
) -> DataFrame:
    """Find all pairs of purchases of the same seat with overlapping segments.

    Two sales overlap if and only if one occupies the seat at the other's boarding stop. Joining on
    seat and boarding stop therefore produces only overlapping pairs, and salting spreads heavily
    sold seats across tasks to limit skew.
    """
    sales = get_sold_segments(shop)
    boarding_stops = sales.groupBy("seat_id", col("start").alias("stop")).agg(
        ceil(count("*") / sales_per_lane).alias("lanes")
    )
    active_sales = pin(
        sales.join(boarding_stops, "seat_id").filter(
            (col("start") <= col("stop")) & (col("stop") < col("end"))
        )
    )
    boarding_sales = active_sales.filter(col("start") == col("stop")).select(
        "seat_id",
        "stop",
        pmod(xxhash64("reservation_id"), "lanes").alias("lane"),
        col("reservation_id").alias("other_id"),
        col("end").alias("other_end"),
    )
    return (
        active_sales.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
        .join(boarding_sales.hint("merge"), ["seat_id", "stop", "lane"])
        .filter(
            (col("start") < col("stop")) | (col("reservation_id") < col("other_id"))
        )
        .select(
            least("reservation_id", "other_id").alias("first_reservation_id"),
            greatest("reservation_id", "other_id").alias("second_reservation_id"),
            "seat_id",
            col("stop").alias("overlap_start"),
            least("end", "other_end").alias("overlap_end"),
        )
    )


def reconcile_tickets(shop: Snapshot) -> DataFrame:
    """Return all discrepancies between purchased reservations and paid tickets.

    A finding depends only on the ticket ID, so the tables are joined once, with one row per ID.
    Only IDs with a discrepancy are then joined back to their reservations.
    """
    compare_cols = ["seat_id", "profile_id", "start_stop_number", "end_stop_number"]
    purchases = shop.seat_reservation.filter(is_purchased())
    purchases_by_ticket = (
        purchases.filter(col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(
            count("*").alias("links"),
            *(F.max(name).alias(name) for name in compare_cols),
        )
        .select("ticket_id", "links", struct(*compare_cols).alias("reserved"))
    )
    tickets = shop.ticket.select(
        "ticket_id", "ticket_status", struct(*compare_cols).alias("issued")
    )
    if_linked = first_failure(
        NO_TICKET=col("issued").isNull(),
        SHARED_TICKET=col("links") > 1,
        NOT_PAID=~is_true(is_paid()),
        MISMATCH=col("reserved") != col("issued"),
    )
    if_unlinked = first_failure(
        NO_RESERVATION=is_paid() & col("issued.seat_id").isNotNull()
    )
    finding = when(col("links").isNull(), if_unlinked).otherwise(if_linked)
    discrepancies = pin(
        tickets.join(prepare_for_skew_join(purchases_by_ticket), "ticket_id", "full")
        .select(finding.alias("finding"), "ticket_id")
        .filter(col("finding").isNotNull())
    )
    is_unlinked = col("finding") == "NO_RESERVATION"
    ticket_refs = purchases.select("reservation_id", "ticket_id")
    ticketless = ticket_refs.filter(isnull("ticket_id")).withColumn(
        "finding", lit("NO_TICKET")
    )
    return (
        ticket_refs.join(
            hint_shuffle_if_large(discrepancies.filter(~is_unlinked)), "ticket_id"
        )
        .unionByName(ticketless)
        .unionByName(discrepancies.filter(is_unlinked), allowMissingColumns=True)
        .select("finding", "reservation_id", "ticket_id")
    )


def compute_fare_discrepancies(shop: Snapshot) -> DataFrame:
    """Compare paid ticket prices with the fares quoted by search, aggregated per travel."""
    tickets = join_segment_stops(
        shop.ticket.filter(is_paid()),
        shop.travel_route,
        start={"start_price": "travel_price"},
        end={"end_price": "travel_price"},
        how="left",
    )
    price = col("ticket_price")
    quote = col("end_price") - col("start_price")
    is_comparable = price.isNotNull() & quote.isNotNull()
    return tickets.groupBy("travel_id").agg(
        count("*").alias("paid_tickets"),
        count_if(is_comparable).alias("compared_tickets"),
        total_or_zero(F.sum(when(is_comparable, price))).alias("charged_total"),
        total_or_zero(F.sum(when(is_comparable, quote))).alias("quoted_total"),
        count_if(price > quote).alias("overcharged"),
        count_if(price < quote).alias("undercharged"),
    )
