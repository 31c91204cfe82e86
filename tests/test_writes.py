"""Test that the log replay jobs match a reference model that applies calls sequentially."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, collect_list

from railspark import read_table
from railspark.functions.times import timestamp_ntz_lit
from railspark.jobs import bookings, changes, roll_forward
from railspark.operators.booking.holds import (
    requested_claims,
    group_claims_by_seat,
    with_conflict_groups,
)
from railspark.operators.rules.routes import check_route_changes
from railspark.plans.groups import MAX_GROUP_ROWS_SETTING
from railspark.plans.timeline import Timeline
from railspark.queries import bookings as booking_queries
from railspark.queries import changes as change_queries
from railspark.sources import logs
from railspark.sources.files import Folder
from railspark.sources.ledger import Ledger
from railspark.sources.snapshot import Snapshot
from tests.support.metrics import (
    SMALL_ROW_GROUPS_CONF,
    AQE_DISABLED_CONF,
    count_rows_scanned,
)
from tests.support.model import Model, calls
from tests.support.stores import assert_same_tables
from tests.support.tables import (
    assert_same_rows,
    at,
    load,
    only,
    collect_rows,
    write_tables,
)

JOBS = {
    "reserve_seats": (bookings.reserve_seats, [logs.HOLD]),
    "buy_tickets": (bookings.buy_tickets, [logs.BUY_STORED]),
    "replay_bookings": (bookings.replay_bookings, [logs.HOLD, logs.BUY]),
    "append_tickets": (changes.append_tickets, [logs.TICKET_INSERT]),
    "merge_ticket_updates": (changes.merge_ticket_updates, [logs.TICKET_UPDATE]),
    "append_reservations": (changes.append_reservations, [logs.RESERVATION_INSERT]),
    "merge_reservation_statuses": (
        changes.merge_reservation_statuses,
        [logs.STATUS_CHANGE],
    ),
    "apply_route_changes": (changes.apply_route_changes, [logs.ROUTE_CHANGE]),
}


def run_reference_model(folder, *kinds):
    """Replay calls of the given kinds and return the resulting model and call outcomes."""
    logged_calls = calls(folder, *(kind.name for kind in kinds))
    if logs.BUY_STORED in kinds:
        logged_calls = [
            call for call in logged_calls if call["hold_request_id"] is None
        ]
    model = Model(folder)
    return model, model.run(logged_calls)


def assert_store_matches(store, folder, kinds):
    model, outcomes = run_reference_model(folder, *kinds)
    for kind in kinds:
        columns = [kind.log.id_column, "reason"]
        expected = [outcome for outcome in outcomes if outcome["action"] == kind.name]
        assert_same_rows(
            Ledger(store, kind).outcomes().select(columns), only(expected, *columns)
        )
    assert_same_tables(store, model)


def assert_new_ids(rows, id_column, existing_rows):
    """Assert that accepted rows have new, unique IDs and rejected rows have none."""
    assert all((row[id_column] is None) == bool(row["reason"]) for row in rows)
    ids = [row[id_column] for row in rows + existing_rows if row[id_column] is not None]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("name", JOBS)
def test_job_with_hot_keys(spark, messy, open_store, hot_keys, name):
    job, kinds = JOBS[name]
    store = open_store(messy)
    job(store, read_table(spark, messy, kinds[0].log.table))
    assert_store_matches(store, messy, kinds)


@pytest.mark.parametrize("name", JOBS)
def test_job_with_pruned_tables(spark, messy, open_store, large_tables, name):
    job, kinds = JOBS[name]
    store = open_store(messy)
    job(store, read_table(spark, messy, kinds[0].log.table))
    assert_store_matches(store, messy, kinds)


@pytest.mark.parametrize("name", JOBS)
def test_job_applies_entries_exactly_once(spark, messy, open_store, monkeypatch, name):
    """Apply part of the log, fail a run just before it commits, then retry with the full log."""
    job, kinds = JOBS[name]
    log = read_table(spark, messy, kinds[0].log.table)
    job(
        open_store(messy),
        log.filter(col(kinds[0].log.time_column) < timestamp_ntz_lit(at(12))),
    )

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "create_text", raise_connection_error)
        job(open_store(), log)
    assert open_store().version == 1

    job(open_store(), log)
    assert_store_matches(open_store(), messy, kinds)


def test_roll_forward_matches_reference_model(spark, folder, open_store):
    store = open_store(folder)
    log_dfs = [
        read_table(spark, folder, table) for table in ("booking_request", "row_change")
    ]
    roll_forward.replay_all_writes(store, *log_dfs)
    model, outcomes = run_reference_model(folder)
    columns = ["action", "entry_id", "reason"]
    assert_same_rows(
        roll_forward.read_journal(store).select(columns), only(outcomes, *columns)
    )
    assert_same_tables(store, model)


def test_roll_forward_is_idempotent(spark, messy, open_store):
    log_dfs = [
        read_table(spark, messy, table) for table in ("booking_request", "row_change")
    ]
    for _ in range(2):
        roll_forward.replay_all_writes(open_store(messy), *log_dfs)
    assert_store_matches(open_store(), messy, roll_forward.WRITE_KINDS)


def test_synthetic_logs_cover_every_rejection_reason(messy):
    _, outcomes = run_reference_model(messy)
    assert {outcome["reason"] for outcome in outcomes} == {
        None,
        *("NO_SEAT", "SEAT_HELD"),
        *(
            "NO_RESERVATION",
            "ALREADY_PROCESSED",
            "HOLD_EXPIRED",
            "NO_USER",
            "INSUFFICIENT_FUNDS",
        ),
        *(
            "NO_TICKET",
            "START_MISSING",
            "END_MISSING",
            "STOP_ORDER",
            "DEPARTED",
            "SEAT_MISMATCH",
        ),
        *("EXPIRY_TOO_SOON", "STATUS_FINAL"),
        *(
            "UNKNOWN_KIND",
            "KEY_NULL",
            "NO_STOP",
            "NOT_LAST",
            "FIRST_NOT_ONE",
            "NOT_NEXT",
        ),
    }


def test_reserve_seats(spark, folder):
    rows = collect_rows(booking_queries.reserve_seats(spark, folder))
    expected = [
        outcome
        | (
            {}
            if outcome["reason"]
            else {"status": "HELD", "created_at": outcome["now"]}
        )
        for outcome in run_reference_model(folder, logs.HOLD)[1]
    ]
    columns = ["request_id", "seat_id", "reason", "status", "created_at", "expires_at"]
    assert_same_rows(only(rows, *columns), only(expected, *columns))
    assert_new_ids(rows, "reservation_id", load(folder, "seat_reservation"))


def test_buy_tickets(spark, folder):
    rows = collect_rows(booking_queries.buy_tickets(spark, folder))
    columns = [
        "request_id",
        "reason",
        "ticket_price",
        "balance_after",
        "departure_date",
    ]
    assert_same_rows(
        only(rows, *columns),
        only(run_reference_model(folder, logs.BUY_STORED)[1], *columns),
    )
    assert_new_ids(rows, "ticket_id", load(folder, "ticket"))


def test_replay_bookings(spark, folder):
    result_df = booking_queries.replay_bookings(spark, folder)
    _, outcomes = run_reference_model(folder, logs.HOLD, logs.BUY)
    expected = [
        outcome | {"accepted": outcome["reason"] is None} for outcome in outcomes
    ]
    assert_same_rows(result_df, only(expected, *result_df.columns))


def test_append_tickets(spark, folder):
    rows = collect_rows(change_queries.append_tickets(spark, folder))
    model, outcomes = run_reference_model(folder, logs.TICKET_INSERT)
    expected = [
        o | model.tickets.get(("ticket_insert", o["change_id"]), {}) for o in outcomes
    ]
    columns = [
        "change_id",
        "reason",
        "ticket_price",
        "ticket_status",
        "ticket_created_at",
    ]
    assert_same_rows(only(rows, *columns), only(expected, *columns))
    assert_new_ids(rows, "ticket_id", load(folder, "ticket"))


def test_strict_mode_appends_only_fully_valid_batches(spark, messy, open_store):
    _, outcomes = run_reference_model(messy, logs.TICKET_INSERT)
    rejected_batch_ids = {
        outcome["batch_id"] for outcome in outcomes if outcome["reason"]
    }
    model = Model(messy)
    assert model.run(
        [call for call in outcomes if call["batch_id"] not in rejected_batch_ids]
    )

    for _ in range(2):
        store = open_store(messy)
        changes.append_tickets(
            store, read_table(spark, messy, "row_change"), strict=True
        )
    quarantined = [
        {
            "change_id": outcome["change_id"],
            "reason": outcome["reason"] or "BATCH_REFUSED",
        }
        for outcome in outcomes
        if outcome["batch_id"] in rejected_batch_ids
    ]
    rejected_df = Ledger(store, logs.TICKET_INSERT).rejected()
    assert_same_rows(rejected_df.select("change_id", "reason"), quarantined)
    assert_same_tables(store, model)


def test_append_reservations(spark, folder):
    rows = collect_rows(change_queries.append_reservations(spark, folder))
    _, outcomes = run_reference_model(folder, logs.RESERVATION_INSERT)
    expected = [outcome | {"status": outcome["new_status"]} for outcome in outcomes]
    columns = ["change_id", "seat_id", "status", "expires_at", "reason"]
    assert_same_rows(only(rows, *columns), only(expected, *columns))
    assert_new_ids(rows, "reservation_id", load(folder, "seat_reservation"))


def test_status_changes(spark, folder):
    model, outcomes = run_reference_model(folder, logs.STATUS_CHANGE)
    result_df = change_queries.check_status_changes(spark, folder)
    assert_same_rows(result_df, only(outcomes, *result_df.columns))

    counts = Counter((o["reservation_id"], o["reason"] is None) for o in outcomes)
    expected = [
        {
            "reservation_id": reservation_id,
            "status": reservation["status"],
            "accepted_changes": counts[reservation_id, True],
            "rejected_changes": counts[reservation_id, False],
        }
        for reservation_id, reservation in model.reservations.items()
    ]
    assert_same_rows(change_queries.merge_reservation_statuses(spark, folder), expected)


def test_route_changes(spark, folder):
    model, outcomes = run_reference_model(folder, logs.ROUTE_CHANGE)
    result_df = change_queries.check_route_changes(spark, folder)
    expected = [outcome for outcome in outcomes if outcome["reason"] != "UNKNOWN_KIND"]
    assert_same_rows(result_df, only(expected, *result_df.columns))

    stops = [stop for route in model.routes.values() for stop in route.values()]
    assert_same_rows(change_queries.apply_route_changes(spark, folder), stops)


def test_route_change_impact(spark, folder):
    before, (after, _) = Model(folder), run_reference_model(folder, logs.ROUTE_CHANGE)

    def classify_change(travel_id, stop_number, offset_column):
        old, new = (
            model.routes[travel_id].get(stop_number) for model in (before, after)
        )
        if not old or not new:
            return old and "REMOVED"
        if old["travel_station_stop_id"] != new["travel_station_stop_id"]:
            return "REPLACED"
        return "RETIMED" if old[offset_column] != new[offset_column] else None

    paid_tickets = [
        ticket
        for ticket in before.tickets.values()
        if ticket["ticket_status"] == "PAID"
    ]
    for ticket in paid_tickets:
        for endpoint, offset_column in (
            ("start", "departure_offset"),
            ("end", "arrival_offset"),
        ):
            stop_number = ticket[f"{endpoint}_stop_number"]
            ticket[f"{endpoint}_effect"] = classify_change(
                ticket["travel_id"], stop_number, offset_column
            )
    affected = [
        ticket
        for ticket in paid_tickets
        if ticket["start_effect"] or ticket["end_effect"]
    ]
    result_df = change_queries.route_change_impact(spark, folder)
    assert affected
    assert_same_rows(result_df, only(affected, *result_df.columns))


def test_rejection_propagates_through_chain_of_dependent_purchases(spark, tmp_path):
    """Each account can afford one ticket and requests the previous account's hold, then its own."""
    purchases = [
        (user_id, hold_id)
        for user_id in range(1, 13)
        for hold_id in (user_id - 1, user_id)
    ]
    folder = write_tables(
        tmp_path,
        travel_route=[(1, 1), (1, 2)],
        seat=[(1, 1)],
        user_account=[(user_id, None, None, Decimal(10)) for user_id in range(1, 13)],
        seat_reservation=[(hold_id, 1, 1, "HELD", 1, 2) for hold_id in range(1, 13)],
        booking_request=[
            (request_id, at(0), at(0), "BUY", None, None, None, None, *purchase)
            for request_id, purchase in enumerate(purchases)
        ],
    )
    outcomes = sorted(booking_queries.buy_tickets(spark, folder).collect())
    assert [row.reason is None for row in outcomes] == [
        user_id == hold_id for user_id, hold_id in purchases
    ]


def test_later_passes_reprocess_only_affected_rows(spark, tmp_path, monkeypatch):
    dependency_chain = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (3, 4), (4, 4)]
    purchases = dependency_chain + [(i, i) for i in range(5, 500)]
    folder = write_tables(
        tmp_path,
        travel_route=[(1, 1), (1, 2)],
        seat=[(1, 1)],
        user_account=[(user_id, None, None, Decimal(10)) for user_id in range(500)],
        seat_reservation=[(hold_id, 1, 1, "HELD", 1, 2) for hold_id in range(500)],
        booking_request=[
            (n, at(0), at(0), "BUY", *[None] * 4, *purchase)
            for n, purchase in enumerate(purchases)
        ],
    )
    reprocessed_ids = []

    def spy_resumed(*args, original=Timeline.resumed):
        reprocessed_ids.extend(row.request_id for row in original(*args).collect())
        return original(*args)

    monkeypatch.setattr(Timeline, "resumed", spy_resumed)
    outcomes = sorted(booking_queries.buy_tickets(spark, folder).collect())
    assert [row.reason is None for row in outcomes] == [
        user_id == hold_id for user_id, hold_id in purchases
    ]
    assert max(reprocessed_ids) < len(dependency_chain)


@pytest.fixture
def later_passes(monkeypatch, configure):
    """Record the reprocessed request IDs and scanned row count for each pass after the first."""
    configure(AQE_DISABLED_CONF | SMALL_ROW_GROUPS_CONF)
    reprocessed_ids, rows_scanned = [], []

    def spy_resumed(*args, original=Timeline.resumed):
        reprocessed_ids.extend(row.request_id for row in original(*args).collect())
        rows_scanned.append(count_rows_scanned(original(*args)))
        return original(*args)

    monkeypatch.setattr(Timeline, "resumed", spy_resumed)
    return reprocessed_ids, rows_scanned


def test_late_correction_skips_earlier_rows_of_hot_account(
    spark, tmp_path, later_passes
):
    """Account 2 cannot afford its second hold, so the high-volume account 1 buys it instead."""
    num_early = 3000
    purchases = [(1, hold_id) for hold_id in range(num_early)]
    purchases += [
        (2, num_early),
        (2, num_early + 1),
        (1, num_early + 1),
        (1, num_early + 2),
        (3, num_early + 2),
    ]
    balances = {1: 10 * num_early + 15, 2: 10, 3: 10}
    folder = write_tables(
        tmp_path,
        travel_route=[(1, 1), (1, 2)],
        seat=[(1, 1)],
        user_account=[
            (user_id, None, None, Decimal(balance))
            for user_id, balance in balances.items()
        ],
        seat_reservation=[
            (hold_id, 1, 1, "HELD", 1, 2) for hold_id in range(num_early + 3)
        ],
        booking_request=[
            (n, at(n), at(n), "BUY", *[None] * 4, *purchase)
            for n, purchase in enumerate(purchases)
        ],
    )
    reprocessed_ids, rows_scanned = later_passes
    columns = ["request_id", "reason", "balance_after"]
    outcomes = booking_queries.buy_tickets(spark, folder).select(columns)
    assert_same_rows(
        outcomes, only(run_reference_model(folder, logs.BUY_STORED)[1], *columns)
    )
    assert set(reprocessed_ids) == set(range(num_early + 1, num_early + 5))
    assert max(rows_scanned) < num_early / 10


def test_late_correction_skips_other_conflict_groups_of_same_seat(
    spark, tmp_path, open_store, later_passes
):
    """Account 1 repeatedly buys the same seat. Account 2 then fails to pay for its second hold,
    which stays active and blocks the next request. A request an hour later is unaffected.
    """
    num_early = 1500
    attempts = [(20 * i, 1) for i in range(num_early)]
    attempts += [
        (20 * num_early + minute, user_id)
        for minute, user_id in [(0, 2), (20, 2), (23, 1), (80, 1)]
    ]
    log = []
    for minute, user_id in attempts:
        hold_request_id = len(log)
        hold_time = at(minute)
        buy_time = at(minute + 1)
        log.append((hold_request_id, hold_time, hold_time, "HOLD", 1, 1, 1, 2))
        log.append(
            (
                hold_request_id + 1,
                buy_time,
                buy_time,
                "BUY",
                *[None] * 4,
                user_id,
                None,
                hold_request_id,
            )
        )
    folder = write_tables(
        tmp_path / "tables",
        travel_route=[(1, 1), (1, 2)],
        seat=[(1, 1)],
        user_account=[
            (1, None, None, Decimal(10 * num_early + 20)),
            (2, None, None, Decimal(10)),
        ],
        booking_request=log,
    )
    store = open_store(folder)
    bookings.replay_bookings(store, read_table(spark, folder, "booking_request"))
    assert_store_matches(store, folder, [logs.HOLD, logs.BUY])
    reprocessed_ids, rows_scanned = later_passes
    assert set(reprocessed_ids) == {
        2 * num_early + 3,
        2 * num_early + 5,
        2 * num_early + 7,
    }
    assert max(rows_scanned) < num_early / 5


@pytest.mark.parametrize("max_rows", ["20", "100000"])
def test_overlapping_claims_form_conflict_groups(spark, configure, max_rows):
    """A hold that expires at minute 10 does not overlap a request made at minute 10."""
    configure({MAX_GROUP_ROWS_SETTING: max_rows})
    groups = [(1, [0, 0, 6, 12]), (1, [22]), (1, [40, 49]), (2, [6]), (2, [16, 17])]
    rows = [
        (group_id, seat_id, at(time))
        for group_id, (seat_id, times) in enumerate(groups)
        for time in times
    ]
    requests = spark.createDataFrame(
        [(request_id, *row) for request_id, row in enumerate(rows)],
        "request_id long, run int, seat_id long, requested_at timestamp_ntz",
    )
    claims = requested_claims(requests)
    result_df = with_conflict_groups(claims, group_claims_by_seat(claims)).join(
        requests, "request_id"
    )
    members = (
        result_df.groupBy("contest")
        .agg(collect_list("run").alias("runs"))
        .select("runs")
    )
    expected = [[group_id] * len(times) for group_id, (_, times) in enumerate(groups)]
    assert sorted(row.runs for row in members.collect()) == expected


def test_long_route_with_stop_number_gaps(spark, tmp_path, configure):
    configure({MAX_GROUP_ROWS_SETTING: "5000"})
    edits = [("INSERT", None, stop_number) for stop_number in range(1, 3001)]
    edits += [
        ("UPDATE", old_stop, 3001 + i)
        for i, old_stop in enumerate([1, 7, 9, 8, 8, 3000])
    ]
    edits += [("DELETE", stop_number, None) for stop_number in range(3006, 0, -1)] + [
        ("INSERT", None, 2)
    ]
    base_row = {
        "changed_at": at(0),
        "received_at": at(0),
        "target_table": "travel_route",
    }
    columns = (
        "change_id",
        "travel_id",
        "change_kind",
        "old_stop_number",
        "new_stop_number",
    )
    log = [
        base_row | dict(zip(columns, (change_id, 1, *edit)))
        for change_id, edit in enumerate(edits)
    ]
    folder = write_tables(tmp_path, row_change=log)
    result_df = change_queries.check_route_changes(spark, folder).select(
        "change_id", "reason"
    )
    assert_same_rows(
        result_df,
        only(run_reference_model(folder, logs.ROUTE_CHANGE)[1], "change_id", "reason"),
    )


def test_route_with_many_changes_is_validated_in_batches(spark, messy, configure):
    configure({MAX_GROUP_ROWS_SETTING: "150"})
    edits = logs.ROUTE_CHANGE.entries(read_table(spark, messy, "row_change"))
    result_df = check_route_changes(edits, Snapshot.open(spark, messy), wave_rows=25)
    _, outcomes = run_reference_model(messy, logs.ROUTE_CHANGE)
    assert_same_rows(
        result_df.select("change_id", "reason"), only(outcomes, "change_id", "reason")
    )
