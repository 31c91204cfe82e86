"""Test double-sold seat detection and seat reassignment."""

import random
from collections import Counter
from itertools import combinations

import pytest

from railspark import Snapshot
from railspark.operators.audits import find_double_sold_seats
from railspark.queries.audits import repack_seat_assignments
from tests.support.model import Model
from tests.support.tables import index_by, load, collect_rows, write_tables


@pytest.fixture(scope="module")
def oversold(spark, tmp_path_factory):
    """Write tables for one travel whose three seats were each sold many times."""
    rng = random.Random(1)
    sales = [
        (
            reservation_id,
            rng.randint(1, 3),
            1,
            "PURCHASED",
            *sorted(rng.sample(range(1, 7), 2)),
        )
        for reservation_id in range(200)
    ]
    seats = [(seat, 1) for seat in (1, 2, 3)]
    return write_tables(
        tmp_path_factory.mktemp("oversold"), seat=seats, seat_reservation=sales
    )


def get_stop_range(sale):
    return range(sale["start_stop_number"], sale["end_stop_number"])


def assert_optimal_seat_packing(spark, folder):
    model = Model(folder)
    sales = {
        reservation_id: (travel, get_stop_range(sale))
        for reservation_id, sale in model.reservations.items()
        if sale["status"] == "PURCHASED"
        and (travel := model.travel_of.get(sale["seat_id"])) is not None
        and None not in (sale["start_stop_number"], sale["end_stop_number"])
        and get_stop_range(sale)
    }
    peak_occupancy = Counter()
    capacity = Counter(model.travel_of.values())
    occupancy = Counter(
        (travel, stop) for travel, stops in sales.values() for stop in stops
    )
    for (travel, _), passengers in occupancy.items():
        peak_occupancy[travel] = max(peak_occupancy[travel], passengers)

    rows = collect_rows(repack_seat_assignments(spark, folder))
    assert sorted(row["reservation_id"] for row in rows) == sorted(sales)
    assignment_counts = Counter()
    for row in rows:
        travel, stops = sales[row["reservation_id"]]
        assert row["travel_id"] == travel
        assert 1 <= row["seat_slot"] <= row["seats_needed"] == peak_occupancy[travel]
        assert row["overbooked"] == (peak_occupancy[travel] > capacity[travel])
        assignment_counts.update((travel, row["seat_slot"], stop) for stop in stops)
    assert set(assignment_counts.values()) == {1}


def test_repacking_uses_the_fewest_seats(spark, folder):
    assert_optimal_seat_packing(spark, folder)


def test_repacking_handles_skewed_travel(spark, oversold, hot_keys):
    assert_optimal_seat_packing(spark, oversold)


def test_salting_finds_each_double_sale_once(spark, oversold):
    sales = index_by(load(oversold, "seat_reservation"), "reservation_id")
    expected = [
        (first_id, second_id)
        for (first_id, a), (second_id, b) in combinations(sorted(sales.items()), 2)
        if a["seat_id"] == b["seat_id"]
        and set(get_stop_range(a)) & set(get_stop_range(b))
    ]
    rows = find_double_sold_seats(
        Snapshot.open(spark, oversold), sales_per_lane=3
    ).collect()
    assert sorted(row[:2] for row in rows) == expected
