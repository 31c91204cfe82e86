"""Table maintenance jobs: hold expiry, travel purging, compaction and export."""

from datetime import datetime

from pyspark.sql import DataFrame

from railspark.functions.times import timestamp_ntz_lit
from railspark.jobs.partitioning import find_droppable_dates, save_id_high_water_marks
from railspark.jobs.scope import batch_job
from railspark.operators.rules import reservations
from railspark.plans.checkpoints import pin
from railspark.plans.joins import hint_hash_join, semi_join
from railspark.sources.schemas import SNAPSHOT_SCHEMAS, TIMETABLE_TABLES
from railspark.sources.snapshot import empty_table, table_path
from railspark.sources.store import (
    Delete,
    Replace,
    Rewrite,
    Store,
    Write,
    bloom_filter_options,
)


def expire_lapsed_holds(store: Store, as_of: datetime) -> None:
    """Mark the holds that lapsed before `as_of` as EXPIRED."""
    cutoff = timestamp_ntz_lit(as_of)
    store.publish(
        Rewrite(
            "seat_reservation",
            reservations.is_expired(cutoff),
            lambda existing: reservations.expire_lapsed_holds(existing, cutoff),
        )
    )


@batch_job
def purge_travels(store: Store, travels: DataFrame | None = None) -> None:
    """Delete the travels with the given `travel_id`s, cascading to all dependent rows.

    If `travels` is None, all five tables are truncated. Null or already dangling foreign keys do
    not trigger deletes. Deleted ticket and reservation IDs are never reused.

    In a date-partitioned store, a partition is dropped when all of its travels are deleted. Its
    routes and reservations are not scanned. Only its seat and ticket IDs are read, because rows in
    other partitions may reference them. Partitions with no deleted rows are not rewritten.
    """
    save_id_high_water_marks(store)
    store.publish(
        *(
            _build_truncate_writes(store)
            if travels is None
            else _build_cascade_deletes(store, travels)
        )
    )


def _build_truncate_writes(store: Store) -> list[Write]:
    return [
        Replace(table, empty_table(store.spark, table)) for table in TIMETABLE_TABLES
    ]


def _build_cascade_deletes(store: Store, travels: DataFrame) -> list[Write]:
    snapshot = store.snapshot()
    travel_ids = pin(
        semi_join(snapshot.travel.select("travel_id"), travels.select("travel_id"))
    )
    seat_ids = pin(
        snapshot.seat.join(travel_ids, "travel_id", "left_semi").select("seat_id")
    )
    matched_tickets = snapshot.ticket.join(
        hint_hash_join(travel_ids), "travel_id", "left_semi"
    )
    other_tickets = snapshot.ticket.join(
        hint_hash_join(travel_ids), "travel_id", "left_anti"
    )
    tickets = matched_tickets.unionByName(
        other_tickets.join(hint_hash_join(seat_ids), "seat_id", "left_semi")
    )
    tickets = pin(tickets.select("ticket_id", "travel_id"))
    dates = find_droppable_dates(store, travel_ids)
    return [
        Delete("travel", [travel_ids], dates, trace=travel_ids),
        Delete("travel_route", [travel_ids], dates, trace=travel_ids),
        Delete("seat", [travel_ids], dates),
        Delete(
            "ticket",
            [tickets.drop("travel_id")],
            dates,
            tickets.drop("ticket_id").distinct(),
        ),
        Delete("seat_reservation", [seat_ids, tickets.drop("travel_id")], dates),
    ]


def compact(store: Store, table: str) -> None:
    """Compact a table into a small number of files, sorted by its first column.

    The first column is the ID, so recent rows, which change most often, cluster in a few files.
    """
    df = store.read(table)
    store.publish(Replace(table, df.orderBy(df.columns[0])))


def export_snapshot(store: Store, folder: str) -> None:
    """Export the shop's tables as a standalone snapshot. Existing tables are not overwritten."""
    for table in SNAPSHOT_SCHEMAS:
        store.read(table).write.options(**bloom_filter_options(table)).parquet(
            table_path(folder, table)
        )
