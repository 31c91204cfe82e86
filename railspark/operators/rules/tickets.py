"""Validation rules for tickets.

Both stops must exist, the end stop must follow the start, and the train must not have departed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from railspark.functions.turns import change_order_key
from railspark.functions.verdicts import first_failure, is_accepted
from railspark.operators.narrowing import prune_for_tickets
from railspark.operators.stops import SEGMENT_COLUMNS, join_segment_stops
from railspark.plans.as_of import with_latest_event
from railspark.plans.joins import prune_lookup, hint_shuffle_if_large
from railspark.sources.snapshot import Snapshot

BATCH_REFUSED = "BATCH_REFUSED"


def with_route_facts(segments: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add `has_start`, `has_end`, the start stop's `departure_offset` and `travel_departure`."""
    departures = hint_shuffle_if_large(
        snapshot.travel.select("travel_id", "travel_departure")
    )
    return join_segment_stops(
        segments.join(departures, "travel_id", "left"),
        snapshot.travel_route,
        start={"has_start": lit(True), "departure_offset": "departure_offset"},
        end={"has_end": lit(True)},
        how="left",
    ).fillna({"has_start": False, "has_end": False})


def with_route_facts_as_of(
    segments: DataFrame, order_key: Column, stop_events: DataFrame
) -> DataFrame:
    """Update route attributes from the latest stop events before each row's `order_key`."""
    for stop_col, event_col in (
        ("start_stop_number", "at_start"),
        ("end_stop_number", "at_end"),
    ):
        events = stop_events.select(
            "travel_id",
            col("travel_stop_number").alias(stop_col),
            "turn",
            "present",
            "departure_offset",
        )
        segments = with_latest_event(
            segments, order_key, events, ["travel_id", stop_col], event_col
        )
    stored_offset = when(col("at_start").isNull(), col("departure_offset"))
    return segments.withColumns(
        {
            "has_start": coalesce("at_start.present", "has_start"),
            "has_end": coalesce("at_end.present", "has_end"),
            "departure_offset": stored_offset.otherwise(
                col("at_start.departure_offset")
            ),
        }
    ).drop("at_start", "at_end")


def route_rules(as_of: Column) -> dict[str, Column]:
    """Return the failure conditions for `with_route_facts` output, in order of precedence."""
    return {
        "START_MISSING": ~col("has_start"),
        "END_MISSING": ~col("has_end"),
        "STOP_ORDER": col("end_stop_number") <= col("start_stop_number"),
        "DEPARTED": col("travel_departure") < as_of,
    }


def check_tickets(
    changes: DataFrame, snapshot: Snapshot, stop_events: DataFrame | None = None
) -> DataFrame:
    """Validate each ticket independently. An unknown seat or departure time is accepted.

    If `stop_events` is given, routes are evaluated as of each change instead of as stored.
    """
    snapshot = prune_for_tickets(snapshot, changes)
    seats = snapshot.seat.select("seat_id", col("travel_id").alias("seat_travel_id"))
    enriched = with_route_facts(
        changes.join(hint_shuffle_if_large(seats), "seat_id", "left"), snapshot
    )
    if stop_events is not None:
        enriched = with_route_facts_as_of(enriched, change_order_key(), stop_events)
    reason = first_failure(
        **route_rules(col("changed_at")),
        SEAT_MISMATCH=col("seat_travel_id") != col("travel_id"),
    )
    return enriched.select(*changes.columns, reason.alias("reason"))


def check_ticket_updates(
    updates: DataFrame, snapshot: Snapshot, stop_events: DataFrame | None = None
) -> DataFrame:
    """Validate status updates with the rules for new tickets, rejecting any after departure.

    Adds the ticket's `travel_id` as well as the `reason`.
    """
    stored = snapshot.ticket.select(
        "ticket_id", *SEGMENT_COLUMNS, "seat_id", lit(True).alias("stored")
    )
    stored = prune_lookup(stored, updates.select("ticket_id"))
    snapshot = prune_for_tickets(snapshot, stored)
    validated = check_tickets(
        updates.join(stored, "ticket_id", "left"), snapshot, stop_events
    )
    reason = when(col("stored"), col("reason")).otherwise("NO_TICKET")
    return validated.select(*updates.columns, "travel_id", reason.alias("reason"))


def reject_failed_batches(
    validated: DataFrame, prior_rejections: DataFrame | None
) -> DataFrame:
    """Reject the valid rows of any batch with a current or prior rejection (strict mode)."""
    failed_batches = validated.filter(~is_accepted()).select("batch_id")
    if prior_rejections is not None:
        failed_batches = failed_batches.union(prior_rejections.select("batch_id"))
    failed_batches = failed_batches.distinct().select(
        struct("batch_id").alias("failed_batch")
    )
    batch_reason = when(col("failed_batch").isNotNull(), BATCH_REFUSED)
    return (
        validated.join(
            failed_batches, struct("batch_id") == col("failed_batch"), "left"
        )
        .withColumn("reason", coalesce("reason", batch_reason))
        .drop("failed_batch")
    )


def summarize_batches(validated: DataFrame) -> DataFrame:
    """Return each batch's total, invalid and appended row counts, and its first failure."""
    is_invalid = col("reason") != BATCH_REFUSED
    first_invalid = F.min(when(is_invalid, struct("changed_at", "change_id", "reason")))
    return validated.groupBy("batch_id").agg(
        count("*").alias("batch_rows"),
        count_if(is_invalid).alias("failed_rows"),
        first_invalid["change_id"].alias("first_failed_change_id"),
        first_invalid["reason"].alias("first_reason"),
        count_if(is_accepted()).alias("appended_rows"),
    )


def inserted_tickets(validated: DataFrame) -> DataFrame:
    """Build ticket rows from accepted inserts, which must already have a `ticket_id`."""
    return validated.filter(is_accepted()).select(
        "ticket_id",
        *SEGMENT_COLUMNS,
        "profile_id",
        "seat_id",
        col("price").alias("ticket_price"),
        "departure_date",
        col("changed_at").alias("ticket_created_at"),
        col("new_status").alias("ticket_status"),
    )
