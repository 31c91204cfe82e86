"""Tests for the timetable feed: grouping runs into trips, CSV round trips and atomic overwrite."""

import csv

import pytest

from railspark import Snapshot
from railspark.jobs.feed import export_timetable_feed, read_feed
from railspark.operators.feed import trip_stops
from tests.support.stores import run_with_crash_before_publish
from tests.support.tables import at, write_tables

MINUTES_PER_DAY = 24 * 60
EDGE_CASE_NAMES = [
    "",
    " ",
    " a,b ",
    '"',
    '""',
    'a "b"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "a\\",
    "\\N",
    "#Łą",
]


def test_groups_runs_into_trips_and_reports_skipped_travels(spark, tmp_path):
    departures = [
        at(850),
        at(850 + MINUTES_PER_DAY),
        at(850.5 + MINUTES_PER_DAY),
        at(851),
        None,
        *[at(0)] * 3,
    ]
    stops = {
        n: [(1, 1, None, None, None, 0), (3, 2, n, None, 120, None)] for n in range(8)
    }
    stops[5].pop()
    stops[6].append((4, 99))
    stops[7].append((4, 1, None, None, None, -1))
    source = write_tables(
        tmp_path / "source",
        station=[(1, "A"), (2, "B"), (3, "Unserved")],
        travel=list(enumerate(departures)),
        travel_route=[
            (travel_id, *stop) for travel_id, route in stops.items() for stop in route
        ],
    )
    export_timetable_feed(Snapshot.open(spark, source), f"{tmp_path}/feed")
    feed = read_feed(spark, f"{tmp_path}/feed")
    assert sorted(trip_stops(feed).collect()) == [
        (0, 1, None, 1, "A", None, "23:10", ["2025-02-10", "2025-02-11"], 3),
        (0, 3, None, 2, "B", "25:10", None, ["2025-02-10", "2025-02-11"], 3),
        (3, 1, None, 1, "A", None, "23:11", ["2025-02-10"], 1),
        (3, 3, None, 2, "B", "25:11", None, ["2025-02-10"], 1),
    ]
    assert feed.stations.count() == 2
    assert dict(feed.skipped_travels.collect()) == {
        4: "NO_DEPARTURE",
        5: "TOO_FEW_STOPS",
        6: "UNKNOWN_STATION",
        7: "NEGATIVE_OFFSET",
    }


def test_edge_case_names_round_trip_through_spark_and_python_csv(spark, tmp_path):
    trains = list(enumerate([*EDGE_CASE_NAMES, None]))
    source = write_tables(
        tmp_path / "source",
        station=[
            (station_id, name, name) for station_id, name in enumerate(EDGE_CASE_NAMES)
        ],
        travel=[(travel_id, at(0), None, train) for travel_id, train in trains],
        travel_route=[
            (n, stop, n % len(EDGE_CASE_NAMES)) for n, _ in trains for stop in (1, 2)
        ],
    )
    export_timetable_feed(Snapshot.open(spark, source), f"{tmp_path}/feed")
    feed = read_feed(spark, f"{tmp_path}/feed")
    assert sorted(feed.trips.drop("runs").collect()) == trains
    assert sorted(feed.stations.collect()) == [
        (n, name, name) for n, name in enumerate(EDGE_CASE_NAMES)
    ]

    names = {}
    for path in tmp_path.glob("feed/*/stations/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            names |= {
                int(row["station_id"]): row["station_name"]
                for row in csv.DictReader(file)
            }
    assert names == dict(enumerate(EDGE_CASE_NAMES))


def test_rerun_overwrites_all_tables_atomically(spark, messy, tmp_path, monkeypatch):
    target = f"{tmp_path}/feed"
    empty_snapshot = Snapshot.open(spark, write_tables(tmp_path / "empty"))
    with pytest.raises(FileNotFoundError):
        read_feed(spark, target)
    export_timetable_feed(Snapshot.open(spark, messy), target)
    run_with_crash_before_publish(
        monkeypatch, lambda: export_timetable_feed(empty_snapshot, target)
    )
    assert not any(table.isEmpty() for table in read_feed(spark, target))
    export_timetable_feed(empty_snapshot, target)
    assert all(table.isEmpty() for table in read_feed(spark, target))
