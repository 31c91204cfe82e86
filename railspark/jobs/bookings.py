"""Process seat holds and ticket purchases, in batches or as single requests."""

import secrets
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from railspark.functions.times import timestamp_ntz_lit
from railspark.jobs.changes import accepted_keys
from railspark.jobs.scope import batch_job, booking_job
from railspark.operators.booking import balances, holds, purchases, replay
from railspark.plans.numbering import number_accepted
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.snapshot import empty_table
from railspark.sources.store import Append, Rewrite, Store, Write

REQUEST_ORDER = ["requested_at", "request_id"]


@batch_job
def reserve_seats(store: Store, requests: DataFrame) -> None:
    """Process hold requests and append the accepted holds with new ids."""
    ledger = Ledger(store, logs.HOLD)
    outcomes = assign_reservation_ids(
        store, holds.reserve_seats(ledger.pending(requests), store.snapshot())
    )
    store.publish(*build_hold_writes(store, outcomes))


@booking_job
def buy_tickets(store: Store, requests: DataFrame) -> None:
    """Process purchases of stored reservations. Those referencing hold requests stay pending."""
    pending = Ledger(store, logs.BUY_STORED).pending(requests)
    store.publish(
        *build_purchase_writes(store, purchases.buy_tickets(pending, store.snapshot()))
    )


@booking_job
def replay_bookings(store: Store, requests: DataFrame) -> None:
    """Process holds and purchases together, in request order."""
    validated = replay.replay_bookings(
        *pending_bookings(store, requests), store.snapshot()
    )
    hold_outcomes, purchase_outcomes = assign_booking_ids(store, validated)
    new_reservations = holds.granted_reservations(hold_outcomes)
    store.publish(
        Rewrite(
            "seat_reservation",
            accepted_keys(purchase_outcomes, "reservation_id"),
            lambda existing: purchases.finalize_reservations(
                existing.unionByName(new_reservations), purchase_outcomes
            ),
        ),
        Append("ticket", purchases.issue_tickets(purchase_outcomes)),
        build_debit_write(purchase_outcomes),
        *Ledger(store, logs.HOLD).record(hold_outcomes),
        *Ledger(store, logs.BUY).record(purchase_outcomes),
    )


class BookingRejectedError(ValueError):
    """Raised when a single request is rejected. `reason` is the code recorded in its ledger."""

    def __init__(self, reason: str):
        super().__init__(f"booking refused: {reason}")
        self.reason = reason


def reserve_seat(
    store: Store,
    seat_id: int,
    profile_id: int,
    start_stop: int,
    end_stop: int,
    *,
    at: datetime | None = None,
    request_id: int | None = None,
) -> Row:
    """Hold one seat and return the new reservation, or raise `BookingRejectedError`.

    `at` is the request time and defaults to now. `request_id` is an idempotency key: reusing it
    changes nothing and gives the same result. If omitted, a random negative id is generated.
    """
    hold_args = (seat_id, profile_id, start_stop, end_stop)
    outcome = _process_single_request(
        store, reserve_seats, logs.HOLD, "HOLD", request_id, at, hold_args
    )
    return holds.granted_reservations(outcome).first()


def buy_ticket(
    store: Store,
    user_id: int,
    reservation_id: int,
    *,
    at: datetime | None = None,
    request_id: int | None = None,
) -> int:
    """Buy one held seat and return the ticket id. See `reserve_seat` for errors and idempotency."""
    purchase_args = (user_id, reservation_id)
    outcome = _process_single_request(
        store, buy_tickets, logs.BUY, "BUY", request_id, at, purchase_args
    )
    return outcome.first().ticket_id


def _process_single_request(
    store: Store,
    job: Callable[[Store, DataFrame], None],
    event_type: logs.EventType,
    request_kind: str,
    request_id: int | None,
    at: datetime | None,
    request_args: tuple[int, ...],
) -> DataFrame:
    """Process a request unless already in the ledger. Return its outcome, or raise if rejected."""
    if request_id is None:
        request_id = -1 - secrets.randbits(62)
    ledger = Ledger(store, event_type)
    matches_request = col("request_id") == request_id
    if not ledger.started or ledger.outcomes().filter(matches_request).isEmpty():
        requested_at = timestamp_ntz_lit(at or datetime.now())
        values = dict(
            zip(
                event_type.columns,
                (request_id, requested_at, requested_at, *request_args),
            )
        )
        values["request_kind"] = request_kind
        schema = empty_table(store.spark, event_type.log.table).schema
        columns = [
            lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema
        ]
        job(store, store.spark.range(1, numPartitions=1).select(columns))
    outcome = ledger.outcomes().filter(matches_request)
    if reason := outcome.first().reason:
        raise BookingRejectedError(reason)
    return outcome


def pending_bookings(store: Store, requests: DataFrame) -> replay.BookingVerdicts:
    """Return pending requests, resolving reservation ids for purchases of earlier runs' holds."""
    hold_ledger = Ledger(store, logs.HOLD)
    direct_reservation_id = when(col("hold_request_id").isNull(), col("reservation_id"))
    pending_purchases = (
        Ledger(store, logs.BUY)
        .pending(requests)
        .withColumn("reservation_id", direct_reservation_id)
    )
    if hold_ledger.started:
        pending_purchases = replay.resolve_reservation_ids(
            pending_purchases, hold_ledger.accepted()
        )
    return replay.BookingVerdicts(hold_ledger.pending(requests), pending_purchases)


def assign_reservation_ids(store: Store, validated: DataFrame) -> DataFrame:
    """Assign a new `reservation_id` to each accepted hold."""
    first_id = store.next_id("seat_reservation")
    return number_accepted(validated, REQUEST_ORDER, "reservation_id", first_id)


def assign_ticket_ids(store: Store, validated: DataFrame) -> DataFrame:
    """Assign a new `ticket_id` to each accepted purchase."""
    return number_accepted(
        validated, REQUEST_ORDER, "ticket_id", store.next_id("ticket")
    )


def assign_booking_ids(
    store: Store, validated: replay.BookingVerdicts
) -> replay.BookingVerdicts:
    """Assign reservation ids to accepted holds and ticket ids to accepted purchases."""
    hold_outcomes = assign_reservation_ids(store, validated.holds)
    purchase_outcomes = assign_ticket_ids(
        store, replay.resolve_reservation_ids(validated.purchases, hold_outcomes)
    )
    return replay.BookingVerdicts(hold_outcomes, purchase_outcomes)


def build_hold_writes(store: Store, outcomes: DataFrame) -> list[Write]:
    """Build the table and ledger writes for validated hold requests with assigned ids."""
    append = Append("seat_reservation", holds.granted_reservations(outcomes))
    return [append, *Ledger(store, logs.HOLD).record(outcomes)]


def build_purchase_writes(store: Store, validated: DataFrame) -> list[Write]:
    """Build the table and ledger writes for validated purchases of stored reservations."""
    outcomes = assign_ticket_ids(store, validated)
    return [
        Rewrite(
            "seat_reservation",
            accepted_keys(outcomes, "reservation_id"),
            lambda existing: purchases.finalize_reservations(existing, outcomes),
        ),
        Append("ticket", purchases.issue_tickets(outcomes)),
        build_debit_write(outcomes),
        *Ledger(store, logs.BUY).record(outcomes),
    ]


def build_debit_write(purchase_outcomes: DataFrame) -> Write:
    """Build the write that debits accounts for their accepted purchases."""
    return Rewrite(
        "user_account",
        accepted_keys(purchase_outcomes, "user_id"),
        lambda existing: balances.debit_accounts(existing, purchase_outcomes),
    )
