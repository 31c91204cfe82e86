"""Queries that process logged hold and purchase requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railspark.functions.money import MONEY_TOTAL
from railspark.functions.statuses import HELD
from railspark.functions.verdicts import if_accepted, is_accepted
from railspark.jobs import bookings, roll_forward
from railspark.operators.booking import purchases
from railspark.queries.inputs import entries, create_store
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.snapshot import Snapshot, read_table


def reserve_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Grant ten-minute holds on available seats and return each request's outcome."""
    store = create_store(spark, folder)
    bookings.reserve_seats(store, _read_booking_log(spark, folder))
    outcomes = Ledger(store, logs.HOLD).outcomes()
    return outcomes.select(
        "request_id",
        "seat_id",
        "reason",
        "reservation_id",
        if_accepted(lit(HELD)).alias("status"),
        if_accepted("requested_at").alias("created_at"),
        "expires_at",
    )


def price_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price or rejection reason for each request to buy an existing reservation."""
    requests = entries(spark, folder, logs.BUY_STORED)
    quotes = purchases.price_purchases(requests, Snapshot.open(spark, folder))
    price = if_accepted(col("price").cast(MONEY_TOTAL))
    return quotes.select("request_id", "reservation_id", price.alias("price"), "reason")


def buy_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Process purchases of existing reservations and return each request's outcome."""
    store = create_store(spark, folder)
    bookings.buy_tickets(store, _read_booking_log(spark, folder))
    outcomes = Ledger(store, logs.BUY).outcomes()
    return outcomes.select(
        "request_id",
        "reason",
        "ticket_id",
        "ticket_price",
        "balance_after",
        "departure_date",
    )


def replay_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all holds and purchases together in time order and return each request's outcome."""
    store = create_store(spark, folder)
    bookings.replay_bookings(store, _read_booking_log(spark, folder))
    hold_outcomes = (
        Ledger(store, logs.HOLD).outcomes().withColumn("request_kind", lit("HOLD"))
    )
    buy_outcomes = (
        Ledger(store, logs.BUY).outcomes().withColumn("request_kind", lit("BUY"))
    )
    return hold_outcomes.unionByName(buy_outcomes, allowMissingColumns=True).select(
        "request_id", "request_kind", is_accepted().alias("accepted"), "balance_after"
    )


def replay_all_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the booking and change logs and return each event's outcome."""
    store = create_store(spark, folder)
    changes = read_table(spark, folder, logs.CHANGES.table)
    roll_forward.replay_all_writes(store, _read_booking_log(spark, folder), changes)
    return roll_forward.read_journal(store)


def _read_booking_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, logs.BOOKINGS.table)
