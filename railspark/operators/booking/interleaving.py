"""Replay bookings interleaved with direct changes in event-time order.

The dependencies are acyclic, so no sequential simulation is needed:

1. Route changes and reservation inserts have no dependencies.
2. A purchase can only affect the verdict on a status change made after the hold expires, when the
   hold can neither block a seat nor be purchased. Validating status changes without purchases is
   therefore enough to determine when each reservation is available for sale.
3. Bookings are settled against those timelines.
4. The status changes are revalidated with the sales included.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, when

from railspark.functions.statuses import HELD, PURCHASED
from railspark.functions.turns import (
    change_order_key,
    request_order_key,
    order_key_before,
)
from railspark.functions.verdicts import is_accepted
from railspark.operators.booking.purchases import lot
from railspark.operators.booking.replay import (
    BookingVerdicts,
    build_purchase_attempts,
    settle_holds_and_purchases,
    stored_claims,
)
from railspark.operators.rules.reservations import check_status_changes
from railspark.operators.rules.tickets import with_route_facts_as_of
from railspark.plans.as_of import with_latest_event
from railspark.plans.checkpoints import pin
from railspark.plans.groups import Groups, WindowPass, preceding_max
from railspark.sources.snapshot import Snapshot


def replay_with_changes(
    requests: BookingVerdicts,
    snapshot: Snapshot,
    stop_events: DataFrame,
    insert_verdicts: DataFrame,
    status_changes: DataFrame,
) -> BookingVerdicts:
    """Settle each booking against all direct changes accepted before it."""
    accepted_changes = check_status_changes(status_changes, snapshot).filter(
        is_accepted()
    )
    accepted_changes = pin(
        Groups(status_changes, "reservation_id").accumulate(
            accepted_changes.select(
                "reservation_id", change_order_key().alias("turn"), "new_status"
            ),
            ["turn"],
            WindowPass(previous=preceding_max(col("turn"))),
        )
    )
    attempts = with_route_facts_as_of(
        build_purchase_attempts(*requests, snapshot), request_order_key(), stop_events
    )
    existing_claims = _claims_from_status_changes(
        stored_claims(requests.holds, snapshot), accepted_changes, snapshot
    ).unionByName(_inserted_claims(insert_verdicts), allowMissingColumns=True)
    return settle_holds_and_purchases(
        requests.holds, _with_status_as_of(attempts, accepted_changes), existing_claims
    )


def check_status_changes_with_sales(
    status_changes: DataFrame, sales: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Validate status changes, interleaving accepted sales as rows with a null `change_id`."""
    sale_events = sales.filter(is_accepted()).select(
        "reservation_id",
        col("requested_at").alias("changed_at"),
        lit(PURCHASED).alias("new_status"),
        request_order_key().alias("turn"),
    )
    events = status_changes.withColumn("turn", change_order_key())
    events = events.unionByName(sale_events, allowMissingColumns=True)
    return check_status_changes(events, snapshot, col("turn")).drop("turn")


def _with_status_as_of(attempts: DataFrame, accepted_changes: DataFrame) -> DataFrame:
    """Update each attempt's `status` and `lot` from the latest preceding status change."""
    events = accepted_changes.select("reservation_id", "turn", "new_status")
    status = when(col("last").isNull(), col("status")).otherwise(col("last.new_status"))
    return (
        with_latest_event(
            attempts, request_order_key(), events, ["reservation_id"], "last"
        )
        .withColumn("status", status)
        .withColumn("lot", col("lot").withField("change", col("last.turn.id")))
        .drop("last")
    )


def _claims_from_status_changes(
    existing_claims: DataFrame, accepted_changes: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Build claims for stored reservations. A change to HELD starts one; any change ends one."""
    renewed_claims = (
        accepted_changes.filter(col("new_status") == HELD)
        .join(snapshot.seat_reservation, "reservation_id")
        .filter(col("expires_at") > col("turn.at"))
        .select(
            "seat_id",
            "turn",
            order_key_before(col("expires_at")).alias("until"),
            lot("reservation_id", change="turn.id"),
        )
    )
    claim_ends = accepted_changes.select(
        lot("reservation_id", change="previous.id"), col("turn").alias("changed")
    )
    return (
        existing_claims.unionByName(renewed_claims)
        .join(claim_ends, "lot", "left")
        .withColumn("until", least("until", "changed"))
        .drop("changed")
    )


def _inserted_claims(insert_verdicts: DataFrame) -> DataFrame:
    """Build claims for directly inserted holds. No request in the same logs can know their ids."""
    return insert_verdicts.filter(is_accepted() & (col("new_status") == HELD)).select(
        "seat_id",
        change_order_key().alias("turn"),
        order_key_before(col("expires_at")).alias("until"),
    )
