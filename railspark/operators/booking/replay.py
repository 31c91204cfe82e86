"""Replay interleaved holds and purchases. A sale debits the payer and frees its seat immediately."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit

from railspark.functions.statuses import HELD, is_held
from railspark.functions.turns import (
    initial_order_key,
    request_order_key,
    order_key_before,
)
from railspark.operators.booking.holds import (
    grant_claims,
    hold_expiry,
    hold_verdicts,
    live_holds,
    requested_claims,
    group_claims_by_seat,
    with_conflict_groups,
)
from railspark.operators.booking.purchases import (
    OFFER_COLUMNS,
    lot,
    purchase_verdicts,
    sale_turns,
    settle_attempts,
    stored_attempts,
    with_purchase_facts,
)
from railspark.operators.narrowing import prune_for_purchases
from railspark.plans.checkpoints import pin
from railspark.plans.groups import Groups
from railspark.plans.joins import semi_join
from railspark.sources.snapshot import Snapshot


class BookingVerdicts(NamedTuple):
    """Verdicts for hold requests and purchase requests."""

    holds: DataFrame
    purchases: DataFrame


def replay_bookings(
    holds: DataFrame, purchases: DataFrame, snapshot: Snapshot
) -> BookingVerdicts:
    """Settle hold and purchase requests together.

    A purchase targets its stored `reservation_id` or, if that is null, the reservation created by
    the request in `holds` that its `hold_request_id` references.
    """
    return settle_holds_and_purchases(
        holds,
        build_purchase_attempts(holds, purchases, snapshot),
        stored_claims(holds, snapshot),
    )


def build_purchase_attempts(
    holds: DataFrame, purchases: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Build enriched attempts for stored reservations and new holds, treating holds as granted."""
    snapshot = prune_for_purchases(snapshot, purchases, holds)
    targets_new_hold = (
        col("reservation_id").isNull() & col("hold_request_id").isNotNull()
    )
    candidate_holds = holds.withColumns(
        {"status": lit(HELD), "expires_at": hold_expiry()}
    ).select(
        col("request_id").alias("hold_request_id"),
        *OFFER_COLUMNS,
        request_order_key().alias("held_from")
    )
    new_hold_attempts = (
        purchases.filter(targets_new_hold)
        .join(candidate_holds, "hold_request_id", "left")
        .select("*", (col("held_from") < request_order_key()).alias("found"))
        .select("*", lot(hold="hold_request_id"))
        .drop("held_from")
    )
    reservation_attempts = stored_attempts(
        purchases.filter(~targets_new_hold), snapshot
    )
    return with_purchase_facts(
        reservation_attempts.unionByName(new_hold_attempts), snapshot
    )


def stored_claims(holds: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Build a claim, with its `lot` key, for each stored hold that could block a request."""
    return live_holds(holds, snapshot.seat_reservation.filter(is_held())).select(
        "seat_id",
        initial_order_key().alias("turn"),
        order_key_before(col("expires_at")).alias("until"),
        lot("reservation_id"),
    )


def settle_holds_and_purchases(
    holds: DataFrame, attempts: DataFrame, existing_claims: DataFrame
) -> BookingVerdicts:
    """Settle holds and enriched attempts, recomputing a conflict group whenever its sales change.

    Once each lot's sale time is known, every claim ends at the earlier of its sale and its expiry,
    and seats are granted with the same logic as without purchases. A sale only shortens a claim,
    so conflict groups are identified once, and a seat's other groups never need recomputing.
    """
    new_claims = requested_claims(holds).select("*", lot(hold="request_id"))
    existing_claims = existing_claims.filter(col("seat_id").isNotNull())
    claims = new_claims.unionByName(existing_claims, allowMissingColumns=True)
    seat_groups = group_claims_by_seat(claims)
    claims = pin(with_conflict_groups(claims, seat_groups))

    def compute_grants(
        candidate_claims: DataFrame, estimates: DataFrame, groups: Groups
    ) -> DataFrame:
        truncated_claims = candidate_claims.join(
            sale_turns(estimates), "lot", "left"
        ).select(
            "seat_id", "turn", least("until", "sold_at").alias("until"), "request_id"
        )
        return grant_claims(truncated_claims, groups)

    def compute_affected_grants(estimates: DataFrame) -> DataFrame:
        conflicting_claims = semi_join(claims, estimates.select("reach.contest"))
        return compute_grants(
            conflicting_claims, estimates, seat_groups.within(conflicting_claims)
        )

    attempts_with_groups = attempts.join(claims.select("lot", "contest"), "lot", "left")
    settled_attempts = settle_attempts(attempts_with_groups, compute_affected_grants)
    granted_ids = compute_grants(claims, settled_attempts, seat_groups)
    return BookingVerdicts(
        hold_verdicts(holds, granted_ids), purchase_verdicts(settled_attempts)
    )


def resolve_reservation_ids(
    purchases: DataFrame, hold_outcomes: DataFrame
) -> DataFrame:
    """Fill in each purchase's missing `reservation_id` with the id assigned to its hold request."""
    new_reservations = hold_outcomes.select(
        col("request_id").alias("hold_request_id"),
        col("reservation_id").alias("created"),
    )
    return (
        purchases.join(new_reservations, "hold_request_id", "left")
        .withColumn("reservation_id", coalesce("reservation_id", "created"))
        .select(purchases.columns)
    )
