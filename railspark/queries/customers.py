"""Queries that refund cancelled travels and deduplicate customers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, zeroifnull

from railspark.functions.money import MONEY_TOTAL
from railspark.functions.times import date_of
from railspark.jobs import customers
from railspark.plans.joins import prepare_for_skew_join
from railspark.queries.inputs import AS_OF, SUSPENSION, create_store


def refund_cancelled_travels(
    spark: SparkSession,
    folder: str,
    date_range: tuple[date, date] = SUSPENSION,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refund travels departing within `date_range` (inclusive) and return each ticket's outcome."""
    store = create_store(spark, folder)
    cancelled = store.read("travel").filter(
        date_of("travel_departure").between(*date_range)
    )
    customers.refund_cancelled_travels(store, cancelled, as_of)
    return store.read(customers.ACCEPTED_REFUNDS).union(
        store.read(customers.REJECTED_REFUNDS)
    )


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate accounts and passengers, and map each profile to its surviving record."""
    store = create_store(spark, folder)
    original_profiles = store.read("passenger_profile").select("profile_id")
    customers.merge_duplicate_customers(store)

    snapshot = store.snapshot()
    bookings = snapshot.ticket.select("profile_id", lit(True).alias("is_ticket")).union(
        snapshot.seat_reservation.select("profile_id", lit(False))
    )
    booking_counts = bookings.groupBy("profile_id").agg(
        count_if("is_ticket").alias("tickets"),
        count_if(~col("is_ticket")).alias("reservations"),
    )
    surviving_profiles = (
        snapshot.passenger_profile.join(snapshot.user_account, "user_id", "left")
        .join(booking_counts, "profile_id", "left")
        .select(
            col("profile_id").alias("kept_profile_id"),
            col("user_id").alias("kept_user_id"),
            col("user_balance").cast(MONEY_TOTAL),
            *(zeroifnull(name).alias(name) for name in ("tickets", "reservations")),
        )
    )
    return (
        original_profiles.join(
            store.read(customers.MERGED_PROFILES), "profile_id", "left"
        )
        .withColumn("kept_profile_id", coalesce("kept_profile_id", "profile_id"))
        .join(prepare_for_skew_join(surviving_profiles), "kept_profile_id")
        .select("profile_id", *surviving_profiles.columns)
    )
