"""Prune a snapshot to the rows that a small batch of requests can reference.

Pruning does not affect results. It allows a minute of requests to be validated against years of
data without shuffling that data, and is a no-op when the batch is large or the tables are small.
"""

from pyspark.sql import DataFrame

from railspark.plans.joins import prune_lookup
from railspark.sources.snapshot import Snapshot


def prune_for_tickets(snapshot: Snapshot, tickets: DataFrame) -> Snapshot:
    """Prune the snapshot by the `travel_id` and `seat_id` values in `tickets`."""
    seats = prune_lookup(snapshot.seat, tickets.select("seat_id"))
    return _prune_for_travels(snapshot, tickets).replacing(seat=seats)


def prune_for_purchases(
    snapshot: Snapshot, purchases: DataFrame, holds: DataFrame | None = None
) -> Snapshot:
    """Prune the snapshot for purchases of stored reservations and of `holds` in the same batch."""
    reservations = prune_lookup(
        snapshot.seat_reservation, purchases.select("reservation_id")
    )
    seat_ids = reservations.select("seat_id")
    if holds is not None:
        seat_ids = seat_ids.union(holds.select("seat_id"))
    seats = prune_lookup(snapshot.seat, seat_ids)
    return _prune_for_travels(snapshot, seats).replacing(
        seat_reservation=reservations,
        seat=seats,
        user_account=prune_lookup(snapshot.user_account, purchases.select("user_id")),
    )


def _prune_for_travels(snapshot: Snapshot, df: DataFrame) -> Snapshot:
    travel_ids = df.select("travel_id")
    return snapshot.replacing(
        travel=prune_lookup(snapshot.travel, travel_ids),
        travel_route=prune_lookup(snapshot.travel_route, travel_ids),
    )
