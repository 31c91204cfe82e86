"""Batch queries for logged lookup requests.

`railspark.jobs.publishing.publish_lookups` exposes each lookup as a single-key SQL function.
"""

from pyspark.sql import DataFrame, SparkSession

from railspark.jobs import bookings, function_calls, publishing
from railspark.operators import lookups
from railspark.queries.inputs import entries, create_store
from railspark.sources import logs
from railspark.sources.snapshot import Snapshot, read_table


def user_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all tickets for each requested email address."""
    requests = _asked(spark, folder, logs.USER_TICKETS)
    return lookups.user_tickets(requests, Snapshot.open(spark, folder))


def travels_by_train(spark: SparkSession, folder: str) -> DataFrame:
    """Return all travels for each requested train."""
    requests = _asked(spark, folder, logs.TRAIN_TRAVELS)
    return lookups.travels_by_train(requests, Snapshot.open(spark, folder))


def seat_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reservation history for each requested seat."""
    requests = _asked(spark, folder, logs.SEAT_RESERVATIONS)
    return lookups.seat_reservations(requests, Snapshot.open(spark, folder))


def paid_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the paid tickets for each requested account, ordered by departure."""
    requests = _asked(spark, folder, logs.PAID_TICKETS)
    return lookups.paid_tickets(requests, Snapshot.open(spark, folder))


def user_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each balance request."""
    requests = entries(spark, folder, logs.USER_BALANCE).select(
        "request_id", "user_email"
    )
    return lookups.user_balance(requests, Snapshot.open(spark, folder))


def publish_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the SQL functions, replay all bookings, and run each lookup through its function."""
    store = create_store(spark, folder)
    publishing.publish_lookups(spark, store)
    bookings.replay_bookings(store, read_table(spark, folder, logs.BOOKINGS.table))
    return function_calls.summarize_answers(
        read_table(spark, folder, logs.LOOKUPS.table)
    )


def _asked(spark: SparkSession, folder: str, event_type: logs.EventType) -> DataFrame:
    return event_type.rows(read_table(spark, folder, event_type.log.table))
