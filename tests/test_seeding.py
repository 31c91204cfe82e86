"""Test that seed data has the expected shape, satisfies business rules, and is reproducible."""

from collections import Counter, defaultdict

import pytest

from railspark import Store
from railspark.jobs import seeding as jobs
from railspark.operators import seeding
from railspark.queries import seeding as queries
from railspark.queries.inputs import AS_OF
from railspark.sources.schemas import ID_COLUMNS, SNAPSHOT_SCHEMAS
from tests.support.model import SEAT_CLAIM_COLUMNS, Model
from tests.support.tables import (
    assert_same_rows,
    at,
    index_by,
    load,
    only,
    collect_rows,
    write_tables,
)


def test_seed_timetable(spark, folder):
    stations = index_by(load(folder, "station"), "station_id")
    routes = defaultdict(dict)
    for row in collect_rows(queries.seed_timetable(spark, folder)):
        travel_id = row["travel_id"]
        stop_number = row["travel_stop_number"]
        routes[travel_id][row["travel_station_stop_id"]] = stop_number
        assert row["travel_departure"] == at(60 * travel_id)
        assert 60 <= row["travel_duration"] <= 240
        assert row["travel_train"].removesuffix(str(travel_id)) in (
            "IC 31",
            "EIC ",
            "EIP ",
        )
        assert (row["arrival_offset"], row["departure_offset"]) == (
            15 * stop_number - 15,
            15 * stop_number - 10,
        )
        assert 20 <= row["travel_distance"] <= 499
        assert 20 <= row["travel_price"] <= 220
        assert row["seat_count"] == 92
    assert sorted(routes) == list(range(1, len(load(folder, "travel")) + 1))
    for route in routes.values():
        assert route.keys() <= stations.keys()
        assert sorted(route.values()) == list(range(1, 8))


def test_route_permutations_are_uniform_with_few_stations(spark):
    stations = spark.createDataFrame([(10,), (20,), (35,)], "station_id bigint")
    travels = seeding.generate_travels(spark, 6000, AS_OF, seed=1)
    routes = defaultdict(tuple)
    for stop in sorted(seeding.generate_routes(travels, stations, seed=1).collect()):
        routes[stop.travel_id] += (stop.travel_station_stop_id,)
    permutation_counts = Counter(routes.values())
    assert [sorted(permutation) for permutation in permutation_counts] == [
        [10, 20, 35]
    ] * 6
    assert all(900 < count < 1100 for count in permutation_counts.values())


def test_seed_accounts(spark, tmp_path):
    folder = write_tables(tmp_path, user_account=[(7 * i,) for i in range(4000)])
    rows = collect_rows(queries.seed_accounts(spark, folder))
    assert sorted(row["user_id"] for row in rows) == list(range(1, 4001))
    for row in rows:
        assert row["user_email"] == f"user{row['user_id']}@example.org"
        assert (row["user_role"], row["user_enabled"]) == ("USER", True)
        assert row["user_created_at"] == at(60 * row["user_id"])
        assert row["profile_created_at"] == at(60)
        assert row["profile_names"] == sorted(set(row["profile_names"]))
        assert 0 <= row["user_balance"] <= 1000
    assert 480 < sum(row["user_balance"] for row in rows) / 4000 < 520
    profile_histogram = Counter(len(row["profile_names"]) for row in rows)
    proportions = [profile_histogram[num_profiles] / 4000 for num_profiles in (1, 2, 3)]
    assert proportions == pytest.approx([1 / 81, 24 / 81, 56 / 81], abs=0.025)


def test_seed_accounts_is_idempotent(messy, open_store):
    for _ in range(2):
        jobs.seed_accounts(open_store(messy), AS_OF, seed=1, accounts=5)
    users = collect_rows(open_store().read("user_account"))
    assert (
        len(index_by(users, "user_id"))
        == len(users)
        == len(load(messy, "user_account")) + 5
    )


def assert_booked_in_order(initial_folder: str, store: Store):
    """Assert that the seeded bookings and the resulting tables match the reference model."""
    model = Model(initial_folder)
    profiles = index_by(load(initial_folder, "passenger_profile"), "profile_id")
    bookings = sorted(
        collect_rows(store.read(jobs.SEEDED_BOOKINGS)),
        key=lambda row: row["profile_id"],
    )
    ticket_holders = {ticket["profile_id"] for ticket in model.tickets.values()}
    assert [booking["profile_id"] for booking in bookings] == sorted(
        profiles.keys() - ticket_holders
    )
    assert {booking["reason"] is None for booking in bookings} == {True, False}

    id_map = {}
    for booking in bookings:
        route = model.routes[booking["travel_id"]]
        profile_id = booking["profile_id"]
        assert (
            model.travel_of[booking["seat_id"]]
            == booking["travel_id"]
            in model.departures
        )
        assert (
            1 <= booking["start_stop_number"] < booking["end_stop_number"] <= max(route)
        )
        call = only([booking], *SEAT_CLAIM_COLUMNS)[0] | {
            "now": AS_OF,
            "entry_id": profile_id,
        }
        payment = {
            "hold_request_id": profile_id,
            "user_id": profiles[profile_id]["user_id"],
        }
        _, sale = model.run(
            [call | {"action": "hold"}, call | payment | {"action": "purchase"}]
        )
        assert booking["ticket_price"] == sale.get("ticket_price")
        if sale["reason"]:
            model.reservations.pop(("hold", profile_id), {}).update(status=None)
        id_map |= {
            ("hold", profile_id): booking["reservation_id"],
            ("purchase", profile_id): booking["ticket_id"],
        }

    for table, rows in (
        ("ticket", model.tickets),
        ("seat_reservation", model.reservations),
    ):
        expected = [
            {name: id_map.get(v, v) for name, v in row.items()} for row in rows.values()
        ]
        assert len(index_by(expected, ID_COLUMNS[table])) == len(expected)
        assert_same_rows(store.read(table), expected)
    assert_same_rows(store.read("user_account"), list(model.accounts.values()))


def test_seed_tickets(folder, open_store):
    store = open_store(folder)
    jobs.seed_tickets(store, AS_OF, seed=4)
    assert_booked_in_order(folder, store)


def test_rebuild_books_every_passenger_on_new_timetable(messy, open_store, tmp_path):
    store = open_store(messy)
    jobs.rebuild_sample_database(store, AS_OF, seed=3, travels=6, accounts=9)
    tables = {name: collect_rows(store.read(name)) for name in SNAPSHOT_SCHEMAS}
    for name, key in ID_COLUMNS.items():
        assert len(index_by(tables[name], key)) == len(tables[name])
    opening_balances = index_by(
        collect_rows(store.read(jobs.OPENING_BALANCES)), "user_id"
    )
    accounts = [
        user | opening_balances[user["user_id"]] for user in tables["user_account"]
    ]
    tables |= {"ticket": [], "seat_reservation": [], "user_account": accounts}
    assert_booked_in_order(write_tables(tmp_path / "before", **tables), store)


def test_rebuild_is_deterministic_for_same_seed(spark, messy, tmp_path, request):
    def rebuild(name, seed):
        store = Store(spark, str(tmp_path / name), messy)
        jobs.rebuild_sample_database(store, AS_OF, seed, travels=12, accounts=20)
        return {
            table: Counter(store.read(table).collect()) for table in SNAPSHOT_SCHEMAS
        }

    baseline = rebuild("first", seed=1)
    assert rebuild("first", seed=1) == baseline
    assert rebuild("other seed", seed=2)["ticket"] != baseline["ticket"]
    request.getfixturevalue("hot_keys")
    assert rebuild("split finely", seed=1) == baseline


def test_rebuild_summary_metrics(spark, folder):
    (row,) = collect_rows(queries.rebuild_sample_database(spark, folder))
    num_travels, num_accounts, num_profiles = (
        len(load(folder, table))
        for table in ("travel", "user_account", "passenger_profile")
    )
    assert [row["travels"], row["route_stops"], row["seats"]] == [
        n * num_travels for n in (1, 7, 92)
    ]
    assert row["accounts"] == 2 * num_accounts
    assert row["accounts"] <= row["profiles"] - num_profiles <= 3 * row["accounts"]
    assert 0 < row["tickets"] == row["reservations"] <= row["profiles"]
    assert 0 < row["ticket_total"] == row["debited_total"]
