"""Queries that validate and apply row-level changes from the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railspark.functions.verdicts import if_accepted
from railspark.jobs import changes
from railspark.operators import disruptions
from railspark.operators.rules import reservations, routes, tickets
from railspark.operators.rules.merging import with_change_counts
from railspark.queries.inputs import entries, create_store
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.snapshot import Snapshot, read_table


def check_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each ticket insert and update without applying it."""
    snapshot = Snapshot.open(spark, folder)
    inserts = tickets.check_tickets(
        entries(spark, folder, logs.TICKET_INSERT), snapshot
    )
    updates = tickets.check_ticket_updates(
        entries(spark, folder, logs.TICKET_UPDATE), snapshot
    )
    inserts, updates = (
        verdicts.select(
            "change_id", "travel_id", lit(kind).alias("change_kind"), "reason"
        )
        for kind, verdicts in (("INSERT", inserts), ("UPDATE", updates))
    )
    return inserts.union(updates)


def check_new_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each reservation insert and compute its expiry, without applying it."""
    verdicts = reservations.check_new_holds(
        entries(spark, folder, logs.RESERVATION_INSERT)
    )
    return verdicts.select("change_id", "new_status", "expires_at", "reason")


def check_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each reservation status change without applying it."""
    updates = entries(spark, folder, logs.STATUS_CHANGE)
    verdicts = reservations.check_status_changes(updates, Snapshot.open(spark, folder))
    return verdicts.select(
        "change_id", "reservation_id", "old_status", "new_status", "reason"
    )


def check_route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate stop numbering for each route insert, update and delete without applying it."""
    route_changes = entries(spark, folder, logs.ROUTE_CHANGE)
    route_changes = route_changes.filter(col("change_kind").isin(*routes.CHANGE_KINDS))
    verdicts = routes.check_route_changes(route_changes, Snapshot.open(spark, folder))
    return verdicts.select("change_id", "travel_id", "change_kind", "reason")


def route_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find paid tickets whose stops logged route changes would remove, replace or reschedule."""
    route_changes = entries(spark, folder, logs.ROUTE_CHANGE)
    return disruptions.route_change_impact(route_changes, Snapshot.open(spark, folder))


def append_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid new tickets and return each insert's outcome."""
    store = create_store(spark, folder)
    changes.append_tickets(store, _read_change_log(spark, folder))
    outcomes = Ledger(store, logs.TICKET_INSERT).outcomes()
    return outcomes.select(
        "change_id",
        "reason",
        "ticket_id",
        if_accepted("price").alias("ticket_price"),
        if_accepted("new_status").alias("ticket_status"),
        if_accepted("changed_at").alias("ticket_created_at"),
    )


def append_ticket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append only batches in which every ticket is valid and return each batch's outcome."""
    store = create_store(spark, folder)
    changes.append_tickets(store, _read_change_log(spark, folder), strict=True)
    return tickets.summarize_batches(Ledger(store, logs.TICKET_INSERT).outcomes())


def merge_ticket_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge refunds and other updates, and return each ticket's status and change counts."""
    store = create_store(spark, folder)
    changes.merge_ticket_updates(store, _read_change_log(spark, folder))
    merged = store.read("ticket").select("ticket_id", "ticket_status")
    return with_change_counts(
        merged, Ledger(store, logs.TICKET_UPDATE).outcomes(), "ticket_id"
    )


def append_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Append new reservations and return each insert's outcome."""
    store = create_store(spark, folder)
    changes.append_reservations(store, _read_change_log(spark, folder))
    outcomes = Ledger(store, logs.RESERVATION_INSERT).outcomes()
    status = col("new_status").alias("status")
    return outcomes.select(
        "change_id", "seat_id", status, "expires_at", "reason", "reservation_id"
    )


def merge_reservation_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Merge status changes and return each reservation's status and change counts."""
    store = create_store(spark, folder)
    changes.merge_reservation_statuses(store, _read_change_log(spark, folder))
    merged = store.read("seat_reservation").select("reservation_id", "status")
    outcomes = Ledger(store, logs.STATUS_CHANGE).outcomes()
    return with_change_counts(merged, outcomes, "reservation_id")


def apply_route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge valid route changes and return the resulting route table."""
    store = create_store(spark, folder)
    changes.apply_route_changes(store, _read_change_log(spark, folder))
    return store.read("travel_route")


def _read_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, logs.CHANGES.table)
