"""Find paid tickets that no longer match the timetable, and the customers to notify.

The route rules only validate stop numbering. They allow a stop to be removed, moved or retimed
while tickets still reference it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from railspark.functions.statuses import is_paid
from railspark.functions.verdicts import first_failure
from railspark.operators.rules.routes import apply_route_changes, check_route_changes
from railspark.operators.rules.tickets import with_route_facts
from railspark.operators.stops import boarding_time, join_segment_stops
from railspark.plans.checkpoints import pin
from railspark.plans.joins import semi_join
from railspark.sources.snapshot import Snapshot


def find_outdated_tickets(snapshot: Snapshot) -> DataFrame:
    """Return paid tickets with a missing stop or a boarding time that differs from the timetable."""
    scheduled_departure = boarding_time()
    finding = first_failure(
        START_REMOVED=~col("has_start"),
        END_REMOVED=~col("has_end"),
        LEAVES_EARLIER=scheduled_departure < col("departure_date"),
        LEAVES_LATER=scheduled_departure > col("departure_date"),
    )
    contacts = snapshot.passenger_profile.join(snapshot.user_account, "user_id")
    return (
        with_route_facts(snapshot.ticket.filter(is_paid()), snapshot)
        .filter(finding.isNotNull())
        .join(contacts, "profile_id", "left")
        .select(
            "ticket_id",
            "travel_id",
            "user_email",
            finding.alias("finding"),
            "departure_date",
            scheduled_departure.alias("scheduled_departure"),
        )
    )


def route_change_impact(changes: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return paid tickets whose start or end stop would be affected by the valid route changes.

    A stop is REMOVED if its number no longer exists, REPLACED if the number maps to a different
    station, and RETIMED if its departure offset (start stop) or arrival offset (end stop) changes.
    """
    current_routes = semi_join(snapshot.travel_route, changes.select("travel_id"))
    join_keys = ["travel_id", "travel_stop_number"]
    updated_routes = apply_route_changes(
        current_routes, check_route_changes(changes, snapshot)
    )
    stops = current_routes.join(
        updated_routes.select(*join_keys, struct("*").alias("new")), join_keys, "left"
    )

    def has_changed(column: str) -> Column:
        return ~col(column).eqNullSafe(col("new")[column])

    effects = {
        name: first_failure(
            REMOVED=col("new").isNull(),
            REPLACED=has_changed("travel_station_stop_id"),
            RETIMED=has_changed(offset_column),
        )
        for name, offset_column in (
            ("start_effect", "departure_offset"),
            ("end_effect", "arrival_offset"),
        )
    }
    is_affected = coalesce(*effects).isNotNull()
    affected_stops = pin(
        stops.withColumns(effects).filter(is_affected).select(*join_keys, *effects)
    )
    tickets = semi_join(
        snapshot.ticket.filter(is_paid()), affected_stops.select("travel_id")
    )
    start_columns, end_columns = ({name: name} for name in effects)
    return (
        join_segment_stops(
            tickets, affected_stops, start_columns, end_columns, how="left"
        )
        .filter(is_affected)
        .select("ticket_id", "travel_id", "profile_id", *effects)
    )
