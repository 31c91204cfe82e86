"""Copies of the tickets and routes, bucketed by `travel_id` for frequently run reports.

Joining each ticket to its departure and arrival stops shuffles the largest table twice. Here each
travel is one row with a map from stop number to station, in the same bucket as its tickets. Both
endpoints can then be resolved with a single bucketed join and no shuffle.

The bucketed tables record their source store version. Travels modified since then are read from
the store instead, so results are always current and only the affected travels are recomputed.
"""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    map_from_entries,
    struct,
    try_element_at,
)

from railspark.operators.views import TICKET_DETAILS
from railspark.plans.checkpoints import pin
from railspark.sources.catalog import get_table_properties, register_bucketed
from railspark.sources.snapshot import Snapshot
from railspark.sources.store import Store

BUCKETED_TICKET_TABLE = "bucketed_ticket"
BUCKETED_TRAVEL_TABLE = "bucketed_travel"

_SOURCE_TABLES = ("ticket", "travel", "travel_route", "station")
_STORE_PROPERTY = "railspark.store"
_VERSION_PROPERTY = "railspark.version"


def bucket_by_travel(store: Store, buckets: int) -> None:
    """Create the bucketed ticket and travel catalog tables from the current store version."""
    snapshot = store.snapshot()
    properties = {_STORE_PROPERTY: store.root, _VERSION_PROPERTY: str(store.version)}
    for name, df in (
        (BUCKETED_TICKET_TABLE, snapshot.ticket),
        (BUCKETED_TRAVEL_TABLE, _travels_with_stops(snapshot)),
    ):
        path = f"{store.root}/_{name}/{uuid4().hex}"
        register_bucketed(df, name, path, "travel_id", buckets, properties)


def get_tickets_with_endpoints(store: Store) -> DataFrame:
    """Return tickets whose stops exist, joined to their travel and departure and arrival stations.

    Falls back to reading the store if it has no bucketed tables or a source table was overwritten.
    """
    snapshot = store.snapshot()
    version = _get_bucketed_version(store)
    changes = None if version is None else _changes_since(store, version)
    if changes is None:
        return _join_endpoints(snapshot.ticket, _travels_with_stops(snapshot))
    tickets = store.spark.table(BUCKETED_TICKET_TABLE)
    travels = store.spark.table(BUCKETED_TRAVEL_TABLE)
    if not changes:
        return _join_endpoints(tickets, travels)

    affected_ids = pin(_get_affected_travels(changes, snapshot))
    affected_snapshot = snapshot.replacing(
        ticket=snapshot.ticket.join(affected_ids, "travel_id", "left_semi"),
        travel=snapshot.travel.join(affected_ids, "travel_id", "left_semi"),
        travel_route=snapshot.travel_route.join(affected_ids, "travel_id", "left_semi"),
    )
    unaffected = _join_endpoints(
        tickets, travels.join(affected_ids, "travel_id", "left_anti")
    )
    return unaffected.unionByName(
        _join_endpoints(
            affected_snapshot.ticket, _travels_with_stops(affected_snapshot)
        )
    )


def ticket_details(store: Store) -> DataFrame:
    """Compute the rows of the `v_ticket_details` view using `get_tickets_with_endpoints`."""
    snapshot = store.snapshot()
    return (
        get_tickets_with_endpoints(store)
        .join(snapshot.seat.select("seat_id", "seat_number"), "seat_id", "left")
        .join(
            snapshot.passenger_profile.join(snapshot.user_account, "user_id"),
            "profile_id",
        )
        .select(TICKET_DETAILS.rows(snapshot).columns)
    )


def _travels_with_stops(snapshot: Snapshot) -> DataFrame:
    stop = struct("travel_stop_number", struct("station_name", "station_city"))
    routes = (
        snapshot.travel_route.join(
            snapshot.station, expr("travel_station_stop_id = station_id")
        )
        .groupBy("travel_id")
        .agg(map_from_entries(collect_list(stop)).alias("stops"))
    )
    return snapshot.travel.join(routes, "travel_id")


def _join_endpoints(tickets: DataFrame, travels: DataFrame) -> DataFrame:
    joined = tickets.join(travels, "travel_id")
    for endpoint, stop_col in (
        ("departure", "start_stop_number"),
        ("arrival", "end_stop_number"),
    ):
        stop = try_element_at("stops", stop_col)
        joined = joined.filter(stop.isNotNull()).withColumns(
            {
                f"{endpoint}_station": stop["station_name"],
                f"{endpoint}_city": stop["station_city"],
            }
        )
    return joined.drop("stops")


def _get_bucketed_version(store: Store) -> int | None:
    """Return the older bucketed table's version, as a job may have stopped between the writes."""
    table_properties = [
        get_table_properties(store.spark, name)
        for name in (BUCKETED_TICKET_TABLE, BUCKETED_TRAVEL_TABLE)
    ]
    if any(
        properties.get(_STORE_PROPERTY) != store.root for properties in table_properties
    ):
        return None
    versions = [int(properties[_VERSION_PROPERTY]) for properties in table_properties]
    return min(versions) if max(versions) <= store.version else None


def _changes_since(store: Store, version: int) -> dict[str, DataFrame] | None:
    """Return added and removed rows per table since `version`, or None if any are unavailable."""
    modified_tables = [
        table for table in _SOURCE_TABLES if store.last_written(table) > version
    ]
    changes = {table: store.changed_since(table, version) for table in modified_tables}
    return None if any(df is None for df in changes.values()) else changes


def _get_affected_travels(
    changes: dict[str, DataFrame], snapshot: Snapshot
) -> DataFrame:
    """Return the affected travel ids. A station change affects every travel that stops there."""
    join_condition = expr("travel_station_stop_id = station_id")
    affected_dfs = [
        (
            snapshot.travel_route.join(df, join_condition, "left_semi")
            if table == "station"
            else df
        )
        for table, df in changes.items()
    ]
    return reduce(
        DataFrame.union, (df.select("travel_id") for df in affected_dfs)
    ).distinct()
