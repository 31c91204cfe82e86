"""Find duplicate customers: accounts sharing an email, and profiles sharing an account and name.

Emails and names are matched exactly, and null or blank values never match. The record with the
lowest id in each group survives. Groups are only aggregated and joined, so there is no limit on
the number of accounts per email.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from railspark.functions.names import is_blank
from railspark.plans.joins import prepare_for_skew_join
from railspark.sources.snapshot import Snapshot

_NAME_COLUMNS = ["profile_first_name", "profile_last_name"]


def find_duplicate_accounts(snapshot: Snapshot) -> DataFrame:
    """Return each `user_id` with a duplicate email, mapped to the surviving `kept_user_id`.

    `balance_after` is the survivor's merged balance: the group's sum, or null if all are null.
    """
    accounts = snapshot.user_account.filter(~is_blank("user_email"))
    total_balance = F.sum("user_balance").alias("balance_after")
    return _find_duplicate_groups(
        accounts, "user_id", ["user_email"], total_balance
    ).select("user_id", "kept_user_id", "balance_after")


def find_changed_profiles(
    snapshot: Snapshot, duplicate_accounts: DataFrame
) -> DataFrame:
    """Return each reassigned or merged `profile_id` with its `kept_profile_id` and `kept_user_id`.

    `duplicate_accounts` is the output of `find_duplicate_accounts`. Profiles without a matching
    account never change.
    """
    account_mapping = snapshot.user_account.join(
        duplicate_accounts, "user_id", "left"
    ).select("user_id", coalesce("kept_user_id", "user_id").alias("kept_user_id"))
    profiles = snapshot.passenger_profile.join(
        prepare_for_skew_join(account_mapping), "user_id"
    )
    named_profiles = profiles.filter(
        ~is_blank(_NAME_COLUMNS[0]) & ~is_blank(_NAME_COLUMNS[1])
    )
    duplicate_profiles = _find_duplicate_groups(
        named_profiles, "profile_id", ["kept_user_id", *_NAME_COLUMNS]
    )
    surviving_id = coalesce("kept_profile_id", "profile_id")
    return (
        profiles.join(
            duplicate_profiles.select("profile_id", "kept_profile_id"),
            "profile_id",
            "left",
        )
        .filter(
            (surviving_id != col("profile_id"))
            | (col("kept_user_id") != col("user_id"))
        )
        .select("profile_id", surviving_id.alias("kept_profile_id"), "kept_user_id")
    )


def _find_duplicate_groups(
    df: DataFrame, key: str, match_columns: list[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate rows with their group's minimum `key` as `kept_<key>` and `aggregates`."""
    groups = df.groupBy(match_columns).agg(
        F.min(key).alias(f"kept_{key}"), count("*").alias("members"), *aggregates
    )
    return df.join(
        prepare_for_skew_join(groups.filter(col("members") > 1)), match_columns
    )
