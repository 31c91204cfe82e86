"""Validation rules for reservations.

Holds require a valid expiry, expired holds cannot be purchased, and a final status cannot
transition to another status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from railspark.functions.statuses import (
    EXPIRED,
    FINAL_STATUSES,
    HELD,
    PURCHASED,
    is_held,
)
from railspark.functions.times import add_minutes
from railspark.functions.turns import change_order_key
from railspark.functions.verdicts import first_failure, is_accepted, is_true
from railspark.plans.groups import Groups, WindowPass, preceding_max, preceding_min
from railspark.plans.joins import prune_lookup
from railspark.sources.snapshot import Snapshot

# Default duration of a directly inserted hold with no expiry, and the minimum it must exceed.
DEFAULT_HOLD_MINUTES = 15
MIN_HOLD_MINUTES = 1


def check_new_holds(inserts: DataFrame) -> DataFrame:
    """Validate reservation inserts, defaulting `expires_at` for holds. Other statuses pass."""
    is_hold = col("new_status") == HELD
    default_expiry = when(is_hold, add_minutes("changed_at", DEFAULT_HOLD_MINUTES))
    expires_too_soon = col("expires_at") <= add_minutes("changed_at", MIN_HOLD_MINUTES)
    return inserts.withColumn(
        "expires_at", coalesce("expires_at", default_expiry)
    ).withColumn("reason", first_failure(EXPIRY_TOO_SOON=is_hold & expires_too_soon))


def inserted_reservations(validated: DataFrame) -> DataFrame:
    """Build reservation rows from accepted inserts, which must already have a `reservation_id`."""
    return validated.filter(is_accepted()).select(
        "reservation_id",
        "seat_id",
        "profile_id",
        col("new_status").alias("status"),
        "start_stop_number",
        "end_stop_number",
        col("changed_at").alias("created_at"),
        "expires_at",
        lit(None).cast("bigint").alias("ticket_id"),
    )


def check_status_changes(
    changes: DataFrame, snapshot: Snapshot, order_key: Column | None = None
) -> DataFrame:
    """Validate status changes, adding `old_status` and `reason`.

    `order_key` overrides the default change order. The status before each change is derived from
    running aggregates instead of replaying the changes:

    * A null status is always accepted, so it resets a final status.
    * After the last null, the first final status was accepted and remains in effect.
    * Otherwise, the only possible rejection is a purchase from HELD after expiry. The status is
      therefore HELD if the last change other than a late purchase set it to HELD, and the previous
      change's status if not.
    """
    order_key = change_order_key() if order_key is None else order_key
    stored = prune_lookup(
        snapshot.seat_reservation, changes.select("reservation_id")
    ).select("reservation_id", struct("status", "expires_at").alias("stored"))
    new_status = col("new_status")
    stored_status = col("stored.status")
    change = struct(order_key.alias("turn"), new_status.alias("status"))
    is_late_purchase = is_true(
        (new_status == PURCHASED) & (col("stored.expires_at") < col("changed_at"))
    )
    history = Groups(changes, "reservation_id").accumulate(
        changes.join(stored, "reservation_id", "left"),
        [order_key],
        WindowPass(
            last_null=preceding_max(when(new_status.isNull(), order_key)),
            last_other=preceding_max(when(~is_late_purchase, change)),
            previous=preceding_max(change),
        ),
        WindowPass(
            per=["last_null"],
            first_final=preceding_min(when(new_status.isin(*FINAL_STATUSES), change)),
        ),
    )

    def status_after(change_col: str) -> Column:
        return when(col(change_col).isNull(), stored_status).otherwise(
            col(change_col)["status"]
        )

    derived_status = (
        when(
            col("last_null").isNull() & stored_status.isin(*FINAL_STATUSES),
            stored_status,
        )
        .when(col("first_final").isNotNull(), col("first_final.status"))
        .when(status_after("last_other") == HELD, HELD)
        .otherwise(status_after("previous"))
    )
    old_status = col("old_status")
    reason = first_failure(
        NO_RESERVATION=col("stored").isNull(),
        HOLD_EXPIRED=(old_status == HELD) & is_late_purchase,
        STATUS_FINAL=old_status.isin(*FINAL_STATUSES) & (new_status != old_status),
    )
    return history.withColumn(
        "old_status", when(col("stored").isNotNull(), derived_status)
    ).select(*changes.columns, "old_status", reason.alias("reason"))


def is_expired(as_of: Column) -> Column:
    """Return whether a hold has expired. It can still be purchased at exactly `expires_at`."""
    return is_true(is_held() & (col("expires_at") < as_of))


def expire_lapsed_holds(reservations: DataFrame, as_of: Column) -> DataFrame:
    """Mark holds past their expiry as EXPIRED so that searches treat their seats as available."""
    return reservations.withColumn(
        "status", when(is_expired(as_of), EXPIRED).otherwise(col("status"))
    )
