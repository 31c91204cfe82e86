"""Test the graph algorithms against a reference that relaxes every edge until convergence."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from railspark.queries import network
from tests.support.model import Model
from tests.support.tables import assert_same_rows, at, load, write_tables
from tests.support.timetable import all_rides


class Graph:
    def __init__(self, folder):
        self.model = Model(folder)
        self.stations = {station["station_id"] for station in load(folder, "station")}
        self.rides = [
            r for r in all_rides(self.model) if {r.source, r.target} <= self.stations
        ]
        stop_counts = Counter(
            stop["travel_station_stop_id"] for stop in load(folder, "travel_route")
        )
        self.origin = min(
            self.stations, key=lambda station: (-stop_counts[station], station)
        )

    def least(self, initial_cost, cost_fn):
        best, previous = {self.origin: initial_cost}, None
        while best != previous:
            previous = dict(best)
            for ride in self.rides:
                cost = cost_fn(best[ride.source], ride) if ride.source in best else None
                if cost is not None:
                    best[ride.target] = min(cost, best.get(ride.target, cost))
        return best

    def rows(self, **columns):
        return [
            {"station_id": station, "origin_id": self.origin}
            | {name: values.get(station) for name, values in columns.items()}
            for station in self.stations
        ]


def check_fewest_trains(spark, folder):
    graph = Graph(folder)
    min_rides = graph.least(0, lambda count, _: count + 1)
    assert_same_rows(network.fewest_trains(spark, folder), graph.rows(trains=min_rides))


def check_cheapest_fares(spark, folder):
    graph = Graph(folder)
    graph.rides = [
        ride for ride in graph.rides if ride.fare is not None and ride.fare >= 0
    ]
    min_fares = graph.least(Decimal("0.00"), lambda total, ride: total + ride.fare)
    rides_by_fare_desc = sorted(graph.rides, key=lambda ride: -ride.fare)
    direct_fares = {
        ride.target: ride.fare
        for ride in rides_by_fare_desc
        if ride.source == graph.origin
    }
    expected = graph.rows(cheapest_fare=min_fares, direct_fare=direct_fares)
    assert_same_rows(network.cheapest_fares(spark, folder), expected)


def check_earliest_arrivals(spark, folder):
    graph = Graph(folder)
    graph.rides = [ride for ride in graph.rides if ride.boards and ride.arrives]
    arrivals = graph.least(
        at(0), lambda now, r: r.arrives if now <= r.boards <= r.arrives else None
    )
    assert_same_rows(
        network.earliest_arrivals(spark, folder), graph.rows(earliest_arrival=arrivals)
    )


def check_components(spark, folder):
    graph = Graph(folder)
    components = {station: {station} for station in graph.stations}
    for ride in graph.rides:
        if components[ride.source] is not components[ride.target]:
            merged = components[ride.source] | components[ride.target]
            components.update(dict.fromkeys(merged, merged))
    expected = [
        {
            "station_id": station,
            "component_id": min(members),
            "component_size": len(members),
        }
        for station, members in components.items()
    ]
    assert_same_rows(network.network_components(spark, folder), expected)


CHECKS = [
    check_fewest_trains,
    check_cheapest_fares,
    check_earliest_arrivals,
    check_components,
]


@pytest.mark.parametrize("check", CHECKS)
def test_matches_reference_on_timetable(spark, folder, check):
    check(spark, folder)


@pytest.mark.parametrize("check", CHECKS)
def test_matches_reference_on_long_path_graph(spark, tmp_path, check):
    length = 300 if check is check_components else 14
    stations = random.Random(3).sample(range(2, length + 2), length)
    stations[1] = 1
    stops = [
        (
            travel,
            stop + 1,
            stations[travel + stop],
            0,
            Decimal(3 * stop),
            10 * stop,
            10 * stop,
        )
        for travel in range(length - 1)
        for stop in (0, 1)
        if travel != length - 3
    ]
    folder = write_tables(
        tmp_path,
        station=[(station, str(station)) for station in stations],
        travel=[(travel, at(10 * travel)) for travel in range(length)],
        travel_route=stops,
    )
    check(spark, folder)


def test_station_rank_matches_reference_pagerank(spark, folder):
    graph = Graph(folder)
    edge_weights = Counter()
    out_weights = Counter()
    for ticket in graph.model.tickets.values():
        route = graph.model.routes[ticket["travel_id"]]
        src, dst = (
            route.get(ticket[f"{end}_stop_number"], {}).get("travel_station_stop_id")
            for end in ("start", "end")
        )
        if (
            ticket["ticket_status"] == "PAID"
            and src != dst
            and {src, dst} <= graph.stations
        ):
            edge_weights[src, dst] += 1
            out_weights[src] += 1
    num_stations = len(graph.stations)
    scores = dict.fromkeys(graph.stations, 1 / num_stations)
    for _ in range(20):
        dangling_share = (
            sum(score for station, score in scores.items() if not out_weights[station])
            / num_stations
        )
        contribs = dict.fromkeys(scores, dangling_share)
        for (src, dst), weight in edge_weights.items():
            contribs[dst] += scores[src] * weight / out_weights[src]
        scores = {
            station: 0.15 / num_stations + 0.85 * contrib
            for station, contrib in contribs.items()
        }
    expected = [
        {"station_id": station, "score": score} for station, score in scores.items()
    ]
    assert_same_rows(network.station_rank(spark, folder), expected)
