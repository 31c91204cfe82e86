"""Jobs that seed a store with sample data."""

from datetime import datetime

from pyspark.sql import DataFrame

from railspark.jobs.bookings import build_debit_write
from railspark.jobs.scope import batch_job, booking_job
from railspark.operators import seeding
from railspark.operators.booking.balances import debit_accounts
from railspark.operators.booking.holds import granted_reservations
from railspark.operators.booking.purchases import finalize_reservations, issue_tickets
from railspark.plans.checkpoints import pin
from railspark.plans.numbering import number_accepted
from railspark.sources.snapshot import Snapshot, empty_table
from railspark.sources.store import Append, Replace, Store

SEEDED_BOOKINGS = "seeded_booking"
OPENING_BALANCES = "seeded_opening_balance"


@batch_job
def seed_timetable(
    store: Store, as_of: datetime, seed: int, travels: int = seeding.NUM_TRAVELS
) -> None:
    """Replace travels, routes and seats with data generated from the existing stations.

    The previous timetable's tickets and reservations are deleted.
    """
    store.publish(
        *_build_replace_writes(
            _generate_timetable(store.snapshot(), as_of, seed, travels)
        )
    )


@batch_job
def seed_accounts(
    store: Store, as_of: datetime, seed: int, accounts: int = seeding.NUM_ACCOUNTS
) -> None:
    """Append generated accounts and passenger profiles. Idempotent for the same arguments."""
    idempotency_key = f"seed_accounts {as_of} {seed} {accounts}"
    if store.mark(idempotency_key):
        return
    users = seeding.generate_users(
        store.spark, accounts, as_of, seed, store.next_id("user_account")
    )
    profiles = seeding.generate_profiles(
        users, as_of, seed, store.next_id("passenger_profile")
    )
    store.publish(
        Append("user_account", users),
        Append("passenger_profile", profiles),
        marks={idempotency_key: True},
    )


@booking_job
def seed_tickets(store: Store, as_of: datetime, seed: int) -> None:
    """Reserve and buy a random seat for every passenger without a ticket.

    `SEEDED_BOOKINGS` lists this run's booking attempts, with a `reason` for each rejection.
    """
    bookings = _generate_bookings(store, store.snapshot(), as_of, seed)
    store.publish(
        Append("ticket", issue_tickets(bookings)),
        Append("seat_reservation", _build_purchased_reservations(bookings)),
        build_debit_write(bookings),
        Replace(SEEDED_BOOKINGS, bookings),
    )


@booking_job
def rebuild_sample_database(
    store: Store,
    as_of: datetime,
    seed: int,
    travels: int = seeding.NUM_TRAVELS,
    accounts: int = seeding.NUM_ACCOUNTS,
) -> None:
    """Rewrite all eight tables in a single version. Idempotent for the same arguments.

    Stations, accounts and passengers are kept. The timetable is replaced, accounts are added,
    all existing and new accounts get more passengers, and every passenger tries to buy a ticket.
    `OPENING_BALANCES` stores the pre-booking balances for reconciling the debits.
    """
    idempotency_key = f"rebuild_sample_database {as_of} {seed} {travels} {accounts}"
    if store.mark(idempotency_key):
        return
    snapshot = store.snapshot()
    users = snapshot.user_account.unionByName(
        seeding.generate_users(
            store.spark, accounts, as_of, seed, store.next_id("user_account")
        )
    )
    profiles = snapshot.passenger_profile.unionByName(
        seeding.generate_profiles(
            users, as_of, seed, store.next_id("passenger_profile")
        )
    )
    tables = _generate_timetable(snapshot, as_of, seed, travels)
    tables |= {
        "station": snapshot.station,
        "user_account": users,
        "passenger_profile": profiles,
    }
    tables["travel_route"] = pin(tables["travel_route"])

    bookings = _generate_bookings(store, snapshot.replacing(**tables), as_of, seed)
    tables |= {
        "user_account": debit_accounts(users, bookings),
        "ticket": issue_tickets(bookings),
        "seat_reservation": _build_purchased_reservations(bookings),
        SEEDED_BOOKINGS: bookings,
        OPENING_BALANCES: users.select("user_id", "user_balance"),
    }
    store.publish(*_build_replace_writes(tables), marks={idempotency_key: True})


def _build_replace_writes(tables: dict[str, DataFrame]) -> list[Replace]:
    return [Replace(name, df) for name, df in tables.items()]


def _generate_timetable(
    snapshot: Snapshot, as_of: datetime, seed: int, num_travels: int
) -> dict[str, DataFrame]:
    travels = seeding.generate_travels(snapshot.spark, num_travels, as_of, seed)
    return {
        "travel": travels,
        "travel_route": seeding.generate_routes(travels, snapshot.station, seed),
        "seat": seeding.generate_seats(travels),
        "ticket": empty_table(snapshot.spark, "ticket"),
        "seat_reservation": empty_table(snapshot.spark, "seat_reservation"),
    }


def _generate_bookings(
    store: Store, snapshot: Snapshot, as_of: datetime, seed: int
) -> DataFrame:
    """Generate booking attempts, giving accepted ones a new `ticket_id` and `reservation_id`."""
    first_ticket_id = store.next_id("ticket")
    first_reservation_id = store.next_id("seat_reservation")
    attempts = seeding.assign_seats(snapshot, as_of, seed)
    bookings = number_accepted(attempts, ["profile_id"], "ticket_id", first_ticket_id)
    return bookings.withColumn(
        "reservation_id",
        bookings["ticket_id"] + (first_reservation_id - first_ticket_id),
    )


def _build_purchased_reservations(bookings: DataFrame) -> DataFrame:
    return finalize_reservations(granted_reservations(bookings), bookings)
