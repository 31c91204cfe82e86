"""Replay of both write logs to roll the whole database forward."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from railspark.functions.verdicts import is_accepted
from railspark.jobs.bookings import (
    build_debit_write,
    assign_booking_ids,
    pending_bookings,
)
from railspark.jobs.changes import (
    CHANGE_ORDER,
    accepted_keys,
    build_route_change_writes,
)
from railspark.jobs.scope import booking_job
from railspark.operators.booking.holds import granted_reservations
from railspark.operators.booking.interleaving import (
    check_status_changes_with_sales,
    replay_with_changes,
)
from railspark.operators.booking.purchases import finalize_reservations, issue_tickets
from railspark.operators.rules.merging import with_latest_status
from railspark.operators.rules.reservations import (
    check_new_holds,
    inserted_reservations,
)
from railspark.operators.rules.routes import check_route_changes, stop_events
from railspark.operators.rules.tickets import (
    check_ticket_updates,
    check_tickets,
    inserted_tickets,
)
from railspark.plans.checkpoints import pin
from railspark.plans.numbering import number_accepted
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.store import Rewrite, Store, Write

WRITE_KINDS = (
    logs.HOLD,
    logs.BUY,
    logs.TICKET_INSERT,
    logs.TICKET_UPDATE,
    logs.RESERVATION_INSERT,
    logs.STATUS_CHANGE,
    logs.ROUTE_CHANGE,
)


@booking_job
def replay_all_writes(store: Store, requests: DataFrame, changes: DataFrame) -> None:
    """Apply booking requests and direct changes in event-time order and publish the next snapshot.

    Each event sees all previously accepted events: a deleted stop invalidates later tickets, a
    cancelled hold frees its seat and cannot be bought, and an inserted hold blocks later requests.
    Booking requests go first on timestamp ties. Logged IDs refer to rows stored before this run.
    """
    snapshot = store.snapshot()
    route_results = check_route_changes(
        Ledger(store, logs.ROUTE_CHANGE).pending(changes), snapshot
    )
    stop_changes = pin(stop_events(route_results))
    inserts = check_new_holds(Ledger(store, logs.RESERVATION_INSERT).pending(changes))
    status_changes = pin(Ledger(store, logs.STATUS_CHANGE).pending(changes))
    holds, purchases = assign_booking_ids(
        store,
        replay_with_changes(
            pending_bookings(store, requests),
            snapshot,
            stop_changes,
            inserts,
            status_changes,
        ),
    )
    store.publish(
        *build_route_change_writes(store, route_results),
        *_build_reservation_writes(store, holds, purchases, inserts, status_changes),
        *_build_ticket_writes(store, purchases, changes, stop_changes),
        build_debit_write(purchases),
        *Ledger(store, logs.HOLD).record(holds),
        *Ledger(store, logs.BUY).record(purchases),
    )


def read_journal(store: Store) -> DataFrame:
    """Return every write event the store has processed, with its outcome."""
    journal, *remaining = (
        Ledger(store, event_type)
        .outcomes()
        .select(
            lit(event_type.log.table).alias("log"),
            col(event_type.log.id_column).alias("entry_id"),
            lit(event_type.name).alias("action"),
            col(event_type.log.time_column).alias("called_at"),
            is_accepted().alias("accepted"),
            "reason",
        )
        for event_type in WRITE_KINDS
    )
    for outcomes in remaining:
        journal = journal.unionByName(outcomes)
    return journal


def _build_reservation_writes(
    store: Store,
    holds: DataFrame,
    purchases: DataFrame,
    inserts: DataFrame,
    status_changes: DataFrame,
) -> list[Write]:
    first_id = store.next_id("seat_reservation") + holds.filter(is_accepted()).count()
    numbered_inserts = number_accepted(
        inserts, CHANGE_ORDER, "reservation_id", first_id
    )
    new_reservations = granted_reservations(holds).unionByName(
        inserted_reservations(numbered_inserts)
    )
    transitions = pin(
        check_status_changes_with_sales(status_changes, purchases, store.snapshot())
    )

    def apply_changes(existing: DataFrame) -> DataFrame:
        finalized = finalize_reservations(
            existing.unionByName(new_reservations), purchases
        )
        return with_latest_status(finalized, transitions, "reservation_id", "status")

    return [
        Rewrite(
            "seat_reservation",
            accepted_keys(transitions, "reservation_id"),
            apply_changes,
        ),
        *Ledger(store, logs.RESERVATION_INSERT).record(numbered_inserts),
        *Ledger(store, logs.STATUS_CHANGE).record(
            transitions.filter(col("change_id").isNotNull())
        ),
    ]


def _build_ticket_writes(
    store: Store, purchases: DataFrame, changes: DataFrame, stop_changes: DataFrame
) -> list[Write]:
    snapshot = store.snapshot()
    insert_ledger = Ledger(store, logs.TICKET_INSERT)
    update_ledger = Ledger(store, logs.TICKET_UPDATE)
    numbered_inserts = number_accepted(
        check_tickets(insert_ledger.pending(changes), snapshot, stop_changes),
        CHANGE_ORDER,
        "ticket_id",
        store.next_id("ticket") + purchases.filter(is_accepted()).count(),
    )
    updates = pin(
        check_ticket_updates(update_ledger.pending(changes), snapshot, stop_changes)
    )
    new_tickets = issue_tickets(purchases).unionByName(
        inserted_tickets(numbered_inserts)
    )

    def apply_changes(existing: DataFrame) -> DataFrame:
        updated = with_latest_status(existing, updates, "ticket_id", "ticket_status")
        return updated.unionByName(new_tickets)

    return [
        Rewrite("ticket", accepted_keys(updates, "ticket_id"), apply_changes),
        *insert_ledger.record(numbered_inserts),
        *update_ledger.record(updates),
    ]
