"""Order keys that define the total order in which logged events are applied.

An order key is a struct that sorts by event time, then by log (booking requests before direct
changes), then by id. Order keys also mark when a hold ends, so a single comparison checks whether
it has been released, either by expiry or by purchase.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct


def _turn(timestamp: Column, log_rank: int, event_id: Column) -> Column:
    return struct(
        timestamp.alias("at"),
        lit(log_rank).alias("log"),
        event_id.cast("bigint").alias("id"),
    )


def request_order_key() -> Column:
    """Return the order key of a booking request."""
    return _turn(col("requested_at"), 1, col("request_id"))


def change_order_key() -> Column:
    """Return the order key of a direct change."""
    return _turn(col("changed_at"), 2, col("change_id"))


def order_key_before(timestamp: Column) -> Column:
    """Return a key that sorts before all events at `timestamp` and after all earlier events."""
    return _turn(timestamp, 0, lit(0))


def initial_order_key() -> Column:
    """Return a key that sorts before every event, used for rows that are already stored."""
    return order_key_before(lit(None).cast("timestamp_ntz"))
