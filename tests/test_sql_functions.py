"""Test that SQL functions over a store reflect its bookings, for both single and bulk calls."""

import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from railspark import read_table
from railspark.jobs import bookings, function_calls, partitioning, publishing
from railspark.queries.lookups import publish_functions
from tests.support.metrics import AQE_DISABLED_CONF, get_operator_row_counts
from tests.support.model import Model, calls
from tests.support.tables import (
    Rows,
    assert_same_rows,
    at,
    index_by,
    load,
    write_tables,
)
from tests.support.timetable import all_rides, valid_searches

pytestmark = pytest.mark.usefixtures("own_database")


def expected_lookups_after_bookings(folder: str) -> Rows:
    """Apply all bookings to the reference model, then evaluate each lookup independently."""
    model = Model(folder)
    model.run(calls(folder, "hold", "purchase"))
    owners = {
        row["profile_id"]: row["user_id"] for row in load(folder, "passenger_profile")
    }
    trains = [travel["travel_train"] for travel in load(folder, "travel")]
    searches_by_id = index_by(valid_searches(folder), "request_id")
    rides = all_rides(model)

    def find_user_ids(email):
        user_ids = (
            user_id
            for user_id, row in model.accounts.items()
            if row["user_email"] == email
        )
        return [] if email is None else sorted(user_ids)

    def summarize_tickets(user_ids, paid_only):
        tickets = [
            t
            for t in model.tickets.values()
            if owners.get(t["profile_id"]) in user_ids - {None}
        ]
        tickets = [t for t in tickets if t["ticket_status"] == "PAID" or not paid_only]
        prices = [t["ticket_price"] for t in tickets if t["ticket_price"] is not None]
        return len(tickets), sum(prices) if prices else None, None

    def has_conflict(reservation, ride):
        start = reservation["start_stop_number"]
        end = reservation["end_stop_number"]
        is_active = reservation["status"] in ("HELD", "PURCHASED") and None not in (
            start,
            end,
        )
        return is_active and start < ride.end and end > ride.start

    def summarize_connections(search):
        matches = [r for r in rides if r.source in search["origins"]]
        matches = [r for r in matches if r.target in search["destinations"]]
        matches = [r for r in matches if r.date == search["travel_date"]]
        available_seats = sum(
            not any(
                has_conflict(reservation, ride)
                for reservation in model.on_seat[seat_id]
            )
            for ride in matches
            for seat_id, travel_id in model.travel_of.items()
            if travel_id == ride.travel
        )
        return len(matches), None, available_seats

    def evaluate_lookup(request):
        match request["request_kind"]:
            case "SEARCH":
                search = searches_by_id.get(request["request_id"])
                return summarize_connections(search) if search else (None, None, None)
            case "USER_BALANCE":
                user_ids = find_user_ids(request["user_email"])
                return (
                    1,
                    model.accounts[user_ids[0]]["user_balance"] if user_ids else None,
                    None,
                )
            case "USER_TICKETS":
                return summarize_tickets(
                    set(find_user_ids(request["user_email"])), paid_only=False
                )
            case "PAID_TICKETS":
                return summarize_tickets({request["user_id"]}, paid_only=True)
            case "TRAIN_TRAVELS":
                train = request["travel_train"]
                return 0 if train is None else trains.count(train), None, None
            case "SEAT_RESERVATIONS":
                seat_id = request["seat_id"]
                return 0 if seat_id is None else len(model.on_seat[seat_id]), None, None

    columns = ("request_id", "request_kind", "row_count", "amount", "available_seats")
    return [
        dict(zip(columns, (request_id, request["request_kind"], *metrics)))
        for request_id, request in index_by(
            load(folder, "lookup_request"), "request_id"
        ).items()
        if (metrics := evaluate_lookup(request))
    ]


@pytest.fixture
def one_seat(spark, open_store, tmp_path):
    source = write_tables(
        tmp_path / "source",
        travel=[(1, at(10**8))],
        travel_route=[(1, 1), (1, 3)],
        seat=[(5, 1)],
        user_account=[(1, "a@example.org", "USER", Decimal(50)), (2, "b@example.org")],
        passenger_profile=[(7, 1)],
    )
    return open_store(source)


def test_lookups_reflect_all_bookings(spark, folder):
    assert_same_rows(
        publish_functions(spark, folder), expected_lookups_after_bookings(folder)
    )


def test_rerun_replaces_functions_without_duplicating_bookings(
    spark, messy, open_store
):
    for _ in range(2):
        publishing.publish_lookups(spark, open_store(messy))
        bookings.replay_bookings(
            open_store(messy), read_table(spark, messy, "booking_request")
        )
    result_df = function_calls.summarize_answers(
        read_table(spark, messy, "lookup_request")
    )
    assert_same_rows(result_df, expected_lookups_after_bookings(messy))


def test_bulk_calls_use_equi_joins(spark, messy, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    publishing.publish_lookups(spark, messy)
    function_calls.summarize_answers(
        read_table(spark, messy, "lookup_request")
    ).explain()
    assert not re.search("Cartesian|Broadcast|Python", capsys.readouterr().out)


def test_bulk_calls_join_only_searched_stops(spark, tmp_path, configure):
    """All 30 travels have 20 stops and 20 seats, and depart from the same hub (station 0)."""
    configure(AQE_DISABLED_CONF)
    stops = [
        (travel, n + 1, n and 100 * travel + n)
        for travel in range(30)
        for n in range(20)
    ]
    folder = write_tables(
        tmp_path,
        station=[(station, f"S{station}") for station in {stop[2] for stop in stops}],
        travel=[(travel, at(60)) for travel in range(30)],
        travel_route=stops,
        seat=[(seat_id, seat_id // 20) for seat_id in range(600)],
        lookup_request=[
            (station, at(0), at(0), "SEARCH", "S0", f"S{station}", at(0).date())
            for _, stop_number, station in stops
            if stop_number > 18
        ],
    )
    publishing.publish_lookups(spark, folder)
    connections_df = spark.sql(
        "SELECT * FROM {log}, LATERAL fn_find_connections(from_name, to_name, travel_date, day)",
        log=read_table(spark, folder, "lookup_request").withColumnRenamed(
            "requested_at", "day"
        ),
    )
    assert max(get_operator_row_counts(connections_df, "Join")) <= len(stops)
    assert [row.available_seats for row in connections_df.collect()] == [20] * 60


def test_invalid_search_raises_on_empty_timetable(spark, tmp_path):
    publishing.publish_lookups(spark, write_tables(tmp_path))
    lateral_prefix = "VALUES ('a'), ('') AS log(name), LATERAL"
    for reason, call in (
        ("DATE_NULL", "fn_find_connections('a', 'b', NULL)"),
        ("FROM_BLANK", "fn_find_connections(NULL, 'b', NULL)"),
        (
            "TO_BLANK",
            f"{lateral_prefix} fn_find_connections('b', name, DATE '2999-01-01')",
        ),
    ):
        with pytest.raises(PySparkException, match=f"invalid search: {reason}"):
            spark.sql(f"SELECT * FROM {call}").collect()


def test_catalog_describes_every_function(spark, messy):
    publishing.publish_lookups(spark, messy)
    for signature, description, _ in (
        *publishing.LOOKUP_FUNCTIONS,
        publishing.SEARCH_FUNCTION,
    ):
        lines = spark.sql(
            f"DESCRIBE FUNCTION EXTENDED {signature.partition('(')[0]}"
        ).collect()
        assert any(description in line for (line,) in lines)


def test_single_booking_is_visible_in_functions_and_views(spark, one_seat, open_store):
    publishing.publish_lookups(spark, one_seat)
    publishing.publish_views(spark, one_seat)

    hold = bookings.reserve_seat(
        one_seat, 5, profile_id=7, start_stop=1, end_stop=3, at=at(0)
    )
    assert hold == (1, 5, 7, "HELD", 1, 3, at(0), at(10), None)
    with pytest.raises(bookings.BookingRejectedError, match="SEAT_HELD"):
        bookings.reserve_seat(
            one_seat, 5, profile_id=7, start_stop=1, end_stop=3, at=at(1)
        )
    (ticket_id,) = {
        bookings.buy_ticket(
            open_store(), 1, hold.reservation_id, at=at(minute), request_id=3
        )
        for minute in (2, 3)
    }

    paid_df = spark.sql(
        "SELECT ticket_id, seat_id FROM find_paid_tickets_by_user_id(1)"
    )
    assert paid_df.collect() == [(ticket_id, 5)]
    assert spark.sql("SELECT get_user_balance('a@example.org')").first()[0] == 30
    assert spark.sql("SELECT status FROM query_a2").collect() == [("PURCHASED",)]


def test_writes_are_visible_regardless_of_current_database(
    spark, one_seat, own_database
):
    publishing.publish_lookups(spark, one_seat)
    spark.catalog.setCurrentDatabase("default")
    partitioning.partition_by_date(one_seat)
    bookings.reserve_seat(one_seat, 5, profile_id=7, start_stop=1, end_stop=3)
    spark.catalog.setCurrentDatabase(own_database)
    assert spark.sql("SELECT status FROM get_seat_reservations(5)").collect() == [
        ("HELD",)
    ]
    assert spark.table("shop_seat").collect() == [(5, 1, None)]
