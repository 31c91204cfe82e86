"""Queries that generate sample data sized to match the input tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, concat_ws, count, sort_array

from railspark.functions.money import total_or_zero
from railspark.functions.verdicts import is_accepted
from railspark.jobs import seeding
from railspark.queries.inputs import AS_OF, SEED, create_store
from railspark.sources.snapshot import read_table


def seed_timetable(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Generate travels, routes and seats for the existing stations, and return all stops."""
    store = create_store(spark, folder)
    seeding.seed_timetable(store, as_of, seed, travels=store.read("travel").count())
    snapshot = store.snapshot()
    seat_counts = snapshot.seat.groupBy("travel_id").agg(count("*").alias("seat_count"))
    stops = snapshot.travel.join(snapshot.travel_route, "travel_id").join(
        seat_counts, "travel_id"
    )
    key_cols = ["travel_id", "travel_stop_number"]
    return stops.select(*key_cols, *stops.drop(*key_cols).columns)


def seed_accounts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Generate accounts in an empty store and return each with its passenger names."""
    store = create_store(spark)
    seeding.seed_accounts(
        store, as_of, seed, read_table(spark, folder, "user_account").count()
    )
    snapshot = store.snapshot()
    full_name = concat_ws(" ", "profile_first_name", "profile_last_name")
    profiles = snapshot.passenger_profile.groupBy("user_id").agg(
        sort_array(collect_list(full_name)).alias("profile_names"),
        F.max("profile_created_at").alias("profile_created_at"),
    )
    return snapshot.user_account.select(
        "user_id",
        "user_email",
        "user_role",
        "user_enabled",
        "user_created_at",
        "user_balance",
    ).join(profiles, "user_id")


def seed_tickets(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Book a random seat for each passenger without a ticket and return all booking attempts."""
    store = create_store(spark, folder)
    seeding.seed_tickets(store, as_of, seed)
    return store.read(seeding.SEEDED_BOOKINGS).select(
        "profile_id",
        "travel_id",
        "seat_id",
        "start_stop_number",
        "end_stop_number",
        is_accepted().alias("bought"),
        "ticket_price",
    )


def rebuild_sample_database(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Run the full seeding job and return one row of counts and totals for the output tables."""
    store = create_store(spark, folder)
    num_travels = store.read("travel").count()
    num_accounts = store.read("user_account").count()
    seeding.rebuild_sample_database(store, as_of, seed, num_travels, num_accounts)
    snapshot = store.snapshot()

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    def sum_column(df: DataFrame, column: str) -> Column:
        return df.agg(total_or_zero(F.sum(column))).scalar()

    opening_balances = store.read(seeding.OPENING_BALANCES)
    debited_total = sum_column(opening_balances, "user_balance") - sum_column(
        snapshot.user_account, "user_balance"
    )
    return snapshot.ticket.agg(
        count("*").alias("tickets"),
        total_or_zero(F.sum("ticket_price")).alias("ticket_total"),
    ).select(
        count_rows(snapshot.travel).alias("travels"),
        count_rows(snapshot.travel_route).alias("route_stops"),
        count_rows(snapshot.seat).alias("seats"),
        count_rows(snapshot.user_account).alias("accounts"),
        count_rows(snapshot.passenger_profile).alias("profiles"),
        "tickets",
        count_rows(snapshot.seat_reservation).alias("reservations"),
        "ticket_total",
        total_or_zero(debited_total).alias("debited_total"),
    )
