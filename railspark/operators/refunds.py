"""Refunds for paid tickets on travels cancelled by a service suspension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, zeroifnull

from railspark.functions.money import MONEY, MONEY_TOTAL
from railspark.functions.statuses import OPEN_STATUSES, is_paid
from railspark.functions.verdicts import first_failure, if_accepted, is_accepted
from railspark.operators.rules.tickets import check_tickets
from railspark.plans.checkpoints import pin
from railspark.plans.joins import hint_hash_join, prune_lookup
from railspark.sources.snapshot import Snapshot


def validate_refunds(
    travel_ids: DataFrame, snapshot: Snapshot, as_of: Column
) -> DataFrame:
    """Validate a refund for each paid ticket on the given travels.

    Returns `ticket_id`, `user_id`, `reason`, `refund` and `user_balance`.

    A refund updates the ticket, so the ticket must pass the same validation as a new one at
    `as_of`. The passenger's account must exist and have a non-null balance, but may be disabled.
    A null price gives a zero refund, and a negative price debits the account.
    """
    paid_tickets = pin(
        snapshot.ticket.filter(is_paid()).join(travel_ids, "travel_id", "left_semi")
    )
    profiles = prune_lookup(
        snapshot.passenger_profile, paid_tickets.select("profile_id")
    )
    accounts = prune_lookup(snapshot.user_account, profiles.select("user_id"))
    no_user_reason = first_failure(NO_USER=isnull("user_balance"))
    return (
        check_tickets(paid_tickets.withColumn("changed_at", as_of), snapshot)
        .join(profiles.join(accounts, "user_id", "left"), "profile_id", "left")
        .withColumn("reason", coalesce("reason", no_user_reason))
        .withColumn("refund", if_accepted(zeroifnull("ticket_price").cast(MONEY)))
        .select("ticket_id", "user_id", "reason", "refund", "user_balance")
    )


def credited_balances(refunds: DataFrame) -> DataFrame:
    """Compute `balance_after` for each refunded `user_id` by applying all accepted refunds."""
    new_balance = (F.max("user_balance") + F.sum("refund")).cast(MONEY_TOTAL)
    return (
        refunds.filter(is_accepted())
        .groupBy("user_id")
        .agg(new_balance.alias("balance_after"))
    )


def get_open_reservations(travel_ids: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return held and purchased reservations on the given travels, including holds past expiry."""
    seats = pin(
        snapshot.seat.join(travel_ids, "travel_id", "left_semi").select("seat_id")
    )
    is_open = col("status").isin(*OPEN_STATUSES)
    return snapshot.seat_reservation.filter(is_open).join(
        hint_hash_join(seats), "seat_id", "left_semi"
    )
