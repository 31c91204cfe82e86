"""Enumerate rides and valid searches for brute-force reference checks."""

from collections import defaultdict
from itertools import combinations
from typing import Any, NamedTuple

from tests.support.model import Model
from tests.support.tables import Rows, index_by, load, add_minutes


class Ride(NamedTuple):
    travel: int
    start: int
    end: int
    source: int | None
    target: int | None
    boards: Any
    arrives: Any
    fare: Any
    date: Any


def all_rides(model: Model) -> list[Ride]:
    rides = []
    for travel_id, route in model.routes.items():
        departure = model.departures.get(travel_id)
        for (start, start_stop), (end, end_stop) in combinations(
            sorted(route.items()), 2
        ):
            prices = (start_stop["travel_price"], end_stop["travel_price"])
            ride = Ride(
                travel_id,
                start,
                end,
                start_stop["travel_station_stop_id"],
                end_stop["travel_station_stop_id"],
                add_minutes(departure, start_stop["departure_offset"]),
                add_minutes(departure, end_stop["arrival_offset"]),
                None if None in prices else prices[1] - prices[0],
                departure and departure.date(),
            )
            rides.append(ride)
    return rides


def valid_searches(folder: str) -> Rows:
    """Return valid searches with their matching station IDs in `origins` and `destinations`."""
    ids_by_name = defaultdict(set)
    for station in load(folder, "station"):
        ids_by_name[station["station_name"].lower()].add(station["station_id"])
    searches = []
    for search in index_by(load(folder, "lookup_request"), "request_id").values():
        from_name, to_name = (
            (search[column] or "").lower() for column in ("from_name", "to_name")
        )
        has_valid_date = (
            search["travel_date"]
            and search["travel_date"] >= search["requested_at"].date()
        )
        has_valid_names = (
            from_name.strip(" ") and to_name.strip(" ") and from_name != to_name
        )
        if search["request_kind"] == "SEARCH" and has_valid_names and has_valid_date:
            stations = {
                "origins": frozenset(ids_by_name[from_name]),
                "destinations": frozenset(ids_by_name[to_name]),
            }
            searches.append(search | stations)
    return searches
