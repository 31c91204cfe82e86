"""Jobs that credit accounts: refunds for cancelled travels and customer deduplication."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from railspark.functions.money import BALANCE, MONEY
from railspark.functions.statuses import CANCELLED, REFUNDED
from railspark.functions.times import timestamp_ntz_lit
from railspark.functions.verdicts import if_accepted, is_accepted
from railspark.jobs.changes import accepted_keys
from railspark.jobs.scope import batch_job
from railspark.operators import duplicates, refunds
from railspark.plans.checkpoints import pin
from railspark.plans.joins import prepare_for_skew_join, semi_join
from railspark.sources.store import Append, Rewrite, Store, Write

ACCEPTED_REFUNDS = "refund_accepted"
REJECTED_REFUNDS = "refund_rejected"
# Audit tables mapping each id removed by a merge to the surviving id from that run.
MERGED_ACCOUNTS = "merged_account"
MERGED_PROFILES = "merged_profile"


@batch_job
def refund_cancelled_travels(store: Store, travels: DataFrame, as_of: datetime) -> None:
    """Refund paid tickets and cancel seat reservations for the given `travel_id`s.

    The timetable is unchanged and unknown travels are ignored. Refunds are recorded in
    `ACCEPTED_REFUNDS`. `REJECTED_REFUNDS` holds the latest outcome for tickets that remain paid,
    whose reservations are still cancelled. Refunded tickets are no longer paid, so reruns do not
    credit them again.
    """
    snapshot = store.snapshot()
    travel_ids = pin(
        semi_join(snapshot.travel.select("travel_id"), travels.select("travel_id"))
    )
    validated = pin(
        refunds.validate_refunds(travel_ids, snapshot, timestamp_ntz_lit(as_of))
    )
    balances = pin(refunds.credited_balances(validated))
    cancelled = refunds.get_open_reservations(travel_ids, snapshot)
    cancelled = pin(cancelled.select("reservation_id", "ticket_id"))
    outcomes = (
        validated.join(balances, "user_id", "left")
        .join(
            prepare_for_skew_join(cancelled.groupBy("ticket_id").count()),
            "ticket_id",
            "left",
        )
        .select(
            *["ticket_id", "user_id", "reason", "refund"],
            if_accepted("balance_after").alias("balance_after"),
            zeroifnull("count").alias("cancelled_reservations"),
        )
    )
    rejected = outcomes.filter(~is_accepted())
    store.publish(
        _set_status(
            "ticket", accepted_keys(validated, "ticket_id"), "ticket_status", REFUNDED
        ),
        _set_status(
            "seat_reservation", cancelled.select("reservation_id"), "status", CANCELLED
        ),
        _set_balances(store, balances.select("user_id"), balances),
        Append(ACCEPTED_REFUNDS, outcomes.filter(is_accepted())),
        (
            Rewrite(REJECTED_REFUNDS, validated.select("ticket_id"), lambda _: rejected)
            if store.has(REJECTED_REFUNDS)
            else Append(REJECTED_REFUNDS, rejected)
        ),
    )


@batch_job
def merge_duplicate_customers(store: Store) -> None:
    """Merge duplicate accounts by email, then duplicate profiles by name within each account.

    Balances, profiles, tickets and reservations are reassigned to the surviving records, whose
    other columns are unchanged. Removed ids are recorded in `MERGED_ACCOUNTS` and
    `MERGED_PROFILES`. No duplicates remain afterwards, so the job is idempotent.
    """
    snapshot = store.snapshot()
    accounts = pin(duplicates.find_duplicate_accounts(snapshot))
    profiles = pin(duplicates.find_changed_profiles(snapshot, accounts))
    surviving_accounts = accounts.filter("user_id = kept_user_id").select(
        "user_id", "balance_after"
    )
    reassigned_profiles = profiles.filter("profile_id = kept_profile_id")
    removed_profiles = profiles.filter("profile_id != kept_profile_id").drop(
        "kept_user_id"
    )

    def remap_user_ids(existing: DataFrame) -> DataFrame:
        return existing.join(reassigned_profiles, "profile_id").withColumn(
            "user_id", col("kept_user_id")
        )

    def remap_profile_ids(existing: DataFrame) -> DataFrame:
        return existing.join(removed_profiles, "profile_id").withColumn(
            "profile_id", col("kept_profile_id")
        )

    store.publish(
        _set_balances(store, accounts.select("user_id"), surviving_accounts),
        Rewrite("passenger_profile", profiles.select("profile_id"), remap_user_ids),
        Rewrite("ticket", removed_profiles.select("profile_id"), remap_profile_ids),
        Rewrite(
            "seat_reservation", removed_profiles.select("profile_id"), remap_profile_ids
        ),
        Append(
            MERGED_ACCOUNTS,
            accounts.filter("user_id != kept_user_id").drop("balance_after"),
        ),
        Append(MERGED_PROFILES, removed_profiles),
    )


def _set_status(table: str, keys: DataFrame, column: str, status: str) -> Write:
    return Rewrite(
        table, keys, lambda existing: existing.withColumn(column, lit(status))
    )


def _set_balances(store: Store, user_ids: DataFrame, balances: DataFrame) -> Write:
    """Build a write that sets these accounts to `balance_after`, deleting any not in `balances`.

    If a balance would overflow its type, the column is widened so that no money is lost.
    """
    balance, schema = col("balance_after"), None
    if not balances.filter(
        balance.isNotNull() & balance.try_cast(MONEY).isNull()
    ).isEmpty():
        dtypes = dict(store.read("user_account").dtypes) | {"user_balance": BALANCE}
        schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())

    def update_balances(existing: DataFrame) -> DataFrame:
        return existing.join(balances, "user_id").withColumn("user_balance", balance)

    return Rewrite("user_account", user_ids, update_balances, schema)
