"""Jobs that apply the log of direct changes, one change type at a time."""

from pyspark.sql import DataFrame

from railspark.functions.verdicts import is_accepted
from railspark.jobs.scope import batch_job
from railspark.operators.rules import reservations, routes, tickets
from railspark.operators.rules.merging import with_latest_status
from railspark.plans.checkpoints import pin
from railspark.plans.numbering import number_accepted
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.store import Append, Rewrite, Store, Write

CHANGE_ORDER = ["changed_at", "change_id"]


def accepted_keys(validated: DataFrame, key: str) -> DataFrame:
    """Return the keys of the stored rows affected by accepted events."""
    return validated.filter(is_accepted()).select(key)


@batch_job
def append_tickets(store: Store, changes: DataFrame, strict: bool = False) -> None:
    """Append valid ticket inserts with new ids, without a reservation or payment.

    If `strict`, one invalid row rejects all rows with its `batch_id`, including in later runs.
    """
    ledger = Ledger(store, logs.TICKET_INSERT)
    validated = tickets.check_tickets(ledger.pending(changes), store.snapshot())
    if strict:
        previously_rejected = ledger.rejected() if ledger.started else None
        validated = tickets.reject_failed_batches(pin(validated), previously_rejected)
    outcomes = number_accepted(
        validated, CHANGE_ORDER, "ticket_id", store.next_id("ticket")
    )
    store.publish(
        Append("ticket", tickets.inserted_tickets(outcomes)), *ledger.record(outcomes)
    )


@batch_job
def merge_ticket_updates(store: Store, changes: DataFrame) -> None:
    """Merge refunds and other status updates, leaving balances and reservations unchanged."""
    ledger = Ledger(store, logs.TICKET_UPDATE)
    validated = pin(
        tickets.check_ticket_updates(ledger.pending(changes), store.snapshot())
    )
    merge = Rewrite(
        "ticket",
        accepted_keys(validated, "ticket_id"),
        lambda existing: with_latest_status(
            existing, validated, "ticket_id", "ticket_status"
        ),
    )
    store.publish(merge, *ledger.record(validated))


@batch_job
def append_reservations(store: Store, changes: DataFrame) -> None:
    """Append reservation inserts with new ids, rejecting holds that expire too soon."""
    ledger = Ledger(store, logs.RESERVATION_INSERT)
    outcomes = number_accepted(
        reservations.check_new_holds(ledger.pending(changes)),
        CHANGE_ORDER,
        "reservation_id",
        store.next_id("seat_reservation"),
    )
    append = Append("seat_reservation", reservations.inserted_reservations(outcomes))
    store.publish(append, *ledger.record(outcomes))


@batch_job
def merge_reservation_statuses(store: Store, changes: DataFrame) -> None:
    """Merge status changes, rejecting expired-hold purchases and changes from a final status."""
    pending = Ledger(store, logs.STATUS_CHANGE).pending(changes)
    validated = reservations.check_status_changes(pending, store.snapshot())
    store.publish(*build_status_change_writes(store, validated))


def build_status_change_writes(store: Store, validated: DataFrame) -> list[Write]:
    """Build the table and ledger writes for validated status changes."""
    validated = pin(validated)
    merge = Rewrite(
        "seat_reservation",
        accepted_keys(validated, "reservation_id"),
        lambda existing: with_latest_status(
            existing, validated, "reservation_id", "status"
        ),
    )
    return [merge, *Ledger(store, logs.STATUS_CHANGE).record(validated)]


@batch_job
def apply_route_changes(store: Store, changes: DataFrame) -> None:
    """Merge the route stop inserts, updates and deletes that satisfy the numbering rules."""
    pending = Ledger(store, logs.ROUTE_CHANGE).pending(changes)
    validated = routes.check_route_changes(pending, store.snapshot())
    store.publish(*build_route_change_writes(store, validated))


def build_route_change_writes(store: Store, validated: DataFrame) -> list[Write]:
    """Build the table and ledger writes for validated route changes."""
    merge = Rewrite(
        "travel_route",
        accepted_keys(validated, "travel_id"),
        lambda existing: routes.apply_route_changes(existing, validated),
    )
    return [merge, *Ledger(store, logs.ROUTE_CHANGE).record(validated)]
