"""Batch lookups for a DataFrame of keys. Keys are matched exactly and may be duplicated or null.

For point lookups, `railspark.jobs.publishing` exposes each lookup as a SQL function. Single-table
lookups skip row groups using the Bloom filters in the store's files. The two account-to-ticket
lookups get the same skipping from the single-key variants at the end of this module.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, min_by

from railspark.functions.statuses import is_paid
from railspark.plans.joins import filter_by_keys, prepare_for_skew_join, semi_join
from railspark.sources.snapshot import Snapshot


def user_tickets(asked: DataFrame, shop: Snapshot) -> DataFrame:
    """Return the tickets of all passengers on accounts with a requested `user_email`."""
    accounts = semi_join(shop.user_account, asked.select("user_email"))
    passengers = shop.passenger_profile.join(accounts, "user_id")
    return shop.ticket.join(passengers, "profile_id").select(
        "user_email", "ticket_id", "departure_date", "ticket_price", "ticket_status"
    )


def travels_by_train(asked: DataFrame, shop: Snapshot) -> DataFrame:
    """Return all past and future travels for each requested `travel_train`."""
    return semi_join(shop.travel, asked.select("travel_train"))


def seat_reservations(asked: DataFrame, shop: Snapshot) -> DataFrame:
    """Return the reservations for each requested `seat_id`, regardless of status."""
    return semi_join(shop.seat_reservation, asked.select("seat_id")).select(
        "seat_id",
        "reservation_id",
        "profile_id",
        "status",
        "start_stop_number",
        "end_stop_number",
        "created_at",
        "expires_at",
    )


def user_balance(asked: DataFrame, shop: Snapshot) -> DataFrame:
    """Add the `user_balance` for each input row's `user_email`, or null if there is no match.

    If several accounts share an email, the one with the lowest id is used.
    """
    balances = shop.user_account.groupBy("user_email").agg(
        min_by("user_balance", "user_id").alias("user_balance")
    )
    return asked.join(prepare_for_skew_join(balances), "user_email", "left").select(
        *asked.columns, "user_balance"
    )


def paid_tickets(asked: DataFrame, shop: Snapshot) -> DataFrame:
    """Return the paid tickets for each requested `user_id`, ordered by account and departure."""
    passengers = semi_join(shop.passenger_profile, asked.select("user_id"))
    return (
        shop.ticket.filter(is_paid())
        .join(passengers, "profile_id")
        .select("user_id", *shop.ticket.columns)
        .orderBy("user_id", asc_nulls_last("departure_date"), "ticket_id")
    )


def get_tickets_by_email(shop: Snapshot, email: str) -> DataFrame:
    """Return the tickets for one email. Single-key variant of `user_tickets`."""
    accounts = shop.user_account.filter(col("user_email") == email).select("user_id")
    passengers = filter_by_keys(shop.passenger_profile, accounts)
    return filter_by_keys(shop.ticket, passengers.select("profile_id")).select(
        "ticket_id", "departure_date", "ticket_price", "ticket_status"
    )


def get_paid_tickets_by_account(shop: Snapshot, user_id: int) -> DataFrame:
    """Return the paid tickets for one account. Single-key variant of `paid_tickets`."""
    passengers = shop.passenger_profile.filter(col("user_id") == user_id)
    tickets = filter_by_keys(
        shop.ticket.filter(is_paid()), passengers.select("profile_id")
    )
    return tickets.orderBy(asc_nulls_last("departure_date"), "ticket_id")
