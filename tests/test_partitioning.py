"""Test that partitioning by departure date preserves all rows and enables partition pruning."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from railspark import Store, read_table
from railspark.functions.times import timestamp_ntz_lit
from railspark.jobs import changes, housekeeping, publishing, searches, summaries
from railspark.jobs.partitioning import partition_by_date, read_day
from railspark.queries.upkeep import partition_snapshot
from railspark.sources.schemas import TIMETABLE_TABLES
from railspark.sources.store import Append, Delete, Rewrite
from railspark.sources.stored_table import MAX_OUTDATED_ROWS_SETTING
from tests.support.stores import run_with_crash_before_publish
from tests.support.tables import assert_same_rows, at, load, collect_rows, write_tables

TODAY, TOMORROW = at(0).date(), at(1440).date()


@pytest.fixture
def two_days(spark, tmp_path) -> str:
    """Write tables where travel 1 departs at 23:59, 2 at midnight, and 3 has a null departure."""
    return write_tables(
        tmp_path / "source",
        station=[(1, "A"), (2, "B")],
        travel=[(1, at(899)), (2, at(900)), (3, None)],
        travel_route=[
            (1, 1, 1),
            (1, 2, 2, 9, None, 120),
            (2, 1, 1),
            (2, 2, 2),
            (9, 1, 1),
        ],
        seat=[(10, 1), (11, 1), (20, 2), (30, 3), (40, None)],
        ticket=[(1, 1, 7, 20, 1, 2, None, at(5000))],
        seat_reservation=[
            (1, 10, 7, "HELD", 1, 2, at(0), at(10)),
            (2, 20),
            (3, 99),
            (4, None),
        ],
        lookup_request=[(1, at(0), at(0), "SEARCH", "a", "b", TODAY)],
    )


def corrupt_next_day_partition(root: Path, table: str = "*") -> None:
    files = list(root.glob(f"{table}/*/travel_date={TOMORROW}/*.parquet"))
    assert files
    for file in files:
        file.write_text(
            "Deliberately broken for the test, so that opening this file fails."
        )


def test_rows_are_partitioned_by_travel_date(spark, two_days):
    counts = partition_snapshot(spark, two_days).collect()
    assert {(table, day): row_count for table, day, row_count in counts} == {
        ("travel", TODAY): 1,
        ("travel", TOMORROW): 1,
        ("travel", None): 1,
        ("travel_route", TODAY): 2,
        ("travel_route", TOMORROW): 2,
        ("travel_route", None): 1,
        ("seat", TODAY): 2,
        ("seat", TOMORROW): 1,
        ("seat", None): 2,
        ("ticket", TODAY): 1,
        ("seat_reservation", TODAY): 1,
        ("seat_reservation", TOMORROW): 1,
        ("seat_reservation", None): 2,
    }


def test_read_day_and_search_prune_other_partitions(
    spark, two_days, open_store, tmp_path
):
    store = open_store(two_days)
    partition_by_date(store)
    housekeeping.expire_lapsed_holds(store, at(11))
    batch_dir = write_tables(
        tmp_path / "later", seat_reservation=[(5, 11, 7, "HELD", 1, 2), (6, 20)]
    )
    store.publish(
        Append("seat_reservation", read_table(spark, batch_dir, "seat_reservation"))
    )
    corrupt_next_day_partition(tmp_path / "store")

    snapshot = read_day(store, TODAY)
    assert [len(snapshot.table(table).collect()) for table in TIMETABLE_TABLES] == [
        1,
        2,
        2,
        1,
        2,
    ]
    reservations_df = snapshot.seat_reservation.select("reservation_id", "status")
    assert sorted(reservations_df.collect()) == [(1, "EXPIRED"), (5, "HELD")]
    searches.answer_searches(store, read_table(spark, two_days, "lookup_request"))
    connections_df = store.read(searches.CONNECTIONS)
    assert connections_df.select("travel_id", "available_seats").collect() == [(1, 1)]


def test_delete_preserves_partition_of_other_rows_in_same_file(
    spark, two_days, open_store
):
    store = open_store(two_days)
    partition_by_date(store)
    store.publish(Delete("seat", [spark.range(10, 31, 20).toDF("seat_id")]))
    seats_df = open_store().read_partitions("seat").select("seat_id", "travel_date")
    assert sorted(seats_df.collect()) == [(11, TODAY), (20, TOMORROW), (40, None)]
    assert open_store().read("seat").count() == 3


def test_purge_drops_partition_without_reading_it_or_rewriting_others(
    spark, two_days, open_store, tmp_path
):
    store = open_store(two_days)
    partition_by_date(store)
    partition_files = set(tmp_path.glob("store/*/*/travel_date=*/*"))
    for table in ("travel_route", "seat_reservation"):
        corrupt_next_day_partition(tmp_path / "store", table)
    housekeeping.purge_travels(open_store(), spark.range(2, 3).toDF("travel_id"))
    row_counts = [len(open_store().read(table).collect()) for table in TIMETABLE_TABLES]
    assert row_counts == [
        2,
        3,
        4,
        0,
        3,
    ], "the ticket of today has a seat of tomorrow, so it goes too"
    assert set(tmp_path.glob("store/*/*/travel_date=*/*")) == partition_files


def test_rescheduled_travel_keeps_rows_when_old_partition_is_purged(
    spark, open_store, tmp_path
):
    travels = [(1, at(0)), (2, at(1))]
    seats = [(10, 1), (20, 2)]
    store = open_store(write_tables(tmp_path / "source", travel=travels, seat=seats))
    partition_by_date(store)
    updates = {"travel_departure": timestamp_ntz_lit(at(1440))}
    store.publish(
        Rewrite("travel", col("travel_id") == 2, lambda df: df.withColumns(updates))
    )
    housekeeping.purge_travels(store, spark.range(1, 2).toDF("travel_id"))
    assert store.read("seat").collect() == [(20, 2, None)]


def test_revenue_updates_incrementally_after_partition_purge(
    spark, messy, tmp_path, own_database
):
    unpartitioned, partitioned = (
        Store(spark, f"{tmp_path}/{name}", messy) for name in ("flat", "dated")
    )
    partition_by_date(partitioned)
    summaries.materialize(partitioned, summaries.TRAVEL_REVENUE)
    for store in (unpartitioned, partitioned):
        has_departed = col("travel_departure") < timestamp_ntz_lit(at(200))
        housekeeping.purge_travels(store, store.read("travel").filter(has_departed))
    assert partitioned.dates("seat") == {TODAY, TOMORROW}
    for table in TIMETABLE_TABLES:
        assert_same_rows(
            partitioned.read(table), collect_rows(unpartitioned.read(table))
        )
    summaries.update_travel_revenue(partitioned)
    assert (
        partitioned.changed_since("travel_revenue", partitioned.version - 1) is not None
    )
    recomputed_df = summaries.TRAVEL_REVENUE.compute(unpartitioned.snapshot())
    assert_same_rows(partitioned.read("travel_revenue"), collect_rows(recomputed_df))


def test_large_merge_rewrites_only_affected_partitions(
    two_days, open_store, configure, tmp_path
):
    configure({MAX_OUTDATED_ROWS_SETTING: "0"})
    store = open_store(two_days)
    partition_by_date(store)
    updates = {"seat_number": lit(7)}
    store.publish(
        Rewrite("seat", col("seat_id") == 10, lambda df: df.withColumns(updates))
    )
    assert sorted(store.read("seat").collect())[:3] == [
        (10, 1, 7),
        (11, 1, None),
        (20, 2, None),
    ]
    version_counts = [
        len(list(tmp_path.glob(f"store/seat/*/*={day}"))) for day in (TODAY, TOMORROW)
    ]
    assert version_counts == [2, 1]


def test_sql_reads_only_requested_partitions(
    spark, two_days, open_store, tmp_path, own_database
):
    store = open_store(two_days)
    partition_by_date(store)
    publishing.publish_lookups(spark, store)
    batch_dir = write_tables(
        tmp_path / "later", seat_reservation=[(5, 11, 7, "HELD", 1, 2), (6, 20)]
    )
    store.publish(
        Append("seat_reservation", read_table(spark, batch_dir, "seat_reservation"))
    )
    dates = spark.sql(
        "SELECT reservation_id, travel_date FROM dated_seat_reservation"
    ).collect()
    assert dict(dates) == {
        1: TODAY,
        2: TOMORROW,
        3: None,
        4: None,
        5: TODAY,
        6: TOMORROW,
    }
    corrupt_next_day_partition(tmp_path / "store")

    search = f"fn_find_connections('a', 'b', DATE '{TODAY}', TIMESTAMP_NTZ '{TODAY}')"
    assert spark.sql(f"SELECT travel_id, available_seats FROM {search}").collect() == [
        (1, 0)
    ]
    seats_on_searched_dates_df = spark.sql(
        "SELECT seat_id FROM dated_seat JOIN {log} USING (travel_date) WHERE from_name = 'a'",
        log=read_table(spark, two_days, "lookup_request").drop("seat_id"),
    )
    assert sorted(seats_on_searched_dates_df.collect()) == [(10,), (11,)]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_lateral_join_reads_only_searched_partitions(
    spark,
    two_days,
    open_store,
    tmp_path,
    own_database,
    configure,
    capsys,
    broadcast_limit,
):
    """Without a broadcast, Spark prunes partitions if the requests are under half the table's size."""
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    store = open_store(two_days)
    partition_by_date(store)
    publishing.publish_lookups(spark, store)
    corrupt_next_day_partition(tmp_path / "store")
    connections_df = spark.sql(f"""
        SELECT request_id, travel_id, available_seats
        FROM VALUES (1, 'a', 'b', DATE '{TODAY}'), (2, 'a', 'b', DATE '2999-01-01')
            AS log(request_id, origin, target, day),
            LATERAL fn_find_connections(origin, target, day, TIMESTAMP_NTZ '{TODAY}')
        """)
    connections_df.explain("cost")
    optimized_plan = capsys.readouterr().out.partition("== Physical Plan ==")[0]
    assert (
        len(optimized_plan.splitlines()) < 1000
    ), "no pruning query may hold the joins before it"
    assert connections_df.collect() == [(1, 1, 1)]


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, open_store, configure, tmp_path
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    store = open_store(write_tables(tmp_path / "source", travel=[(1, at(0))]))
    seats_df = spark.range(100_000, numPartitions=8)
    store.publish(
        Append(
            "seat", seats_df.selectExpr("id seat_id", "1 travel_id", "1 seat_number")
        )
    )
    partition_by_date(store)
    assert len(store.read_partitions("seat").inputFiles()) > 2


def test_partitioning_is_atomic_and_idempotent(messy, open_store, monkeypatch):
    run_with_crash_before_publish(
        monkeypatch, lambda: partition_by_date(open_store(messy))
    )
    assert all(
        open_store(messy).read_partitions(table) is None for table in TIMETABLE_TABLES
    )

    for _ in range(2):
        partition_by_date(open_store(messy))
    for table in TIMETABLE_TABLES:
        assert_same_rows(open_store().read(table), load(messy, table))


def test_jobs_give_the_same_results_on_partitioned_tables(spark, messy, tmp_path):
    unpartitioned, partitioned = (
        Store(spark, f"{tmp_path}/{name}", messy) for name in ("flat", "dated")
    )
    partitioned.next_id("ticket")
    partition_by_date(partitioned)
    change_log_df = read_table(spark, messy, "row_change")
    for store in (unpartitioned, partitioned):
        changes.append_tickets(store, change_log_df)
        changes.merge_reservation_statuses(store, change_log_df)
        housekeeping.purge_travels(store, spark.range(1, 3).toDF("travel_id"))
        searches.answer_searches(store, read_table(spark, messy, "lookup_request"))
    for table in (*TIMETABLE_TABLES, searches.CONNECTIONS):
        assert partitioned.read(table).dtypes == unpartitioned.read(table).dtypes
        assert_same_rows(
            partitioned.read(table), collect_rows(unpartitioned.read(table))
        )
