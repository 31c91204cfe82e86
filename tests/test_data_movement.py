"""Test that large tables are not collected to the driver or shuffled unnecessarily."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from railspark import read_table
from railspark.plans.joins import (
    ADAPTIVE_BROADCAST_THRESHOLD_SETTING,
    BROADCAST_THRESHOLD_SETTING,
    prune_lookup,
    small_broadcasts,
)
from railspark.queries import all_queries
from railspark.sources.store import Append, Rewrite
from railspark.sources.stored_table import MAX_OUTDATED_ROWS_SETTING
from tests.support.messy import generate_messy_tables
from tests.support.metrics import AQE_DISABLED_CONF, get_operator_input_paths
from tests.support.tables import at, write_tables

PADDING_IDS = range(100_000, 120_000)
# Above the on-disk size of the padded tables, but below the in-memory size of their keys.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "150k"}
# Sized so that both the files and the keys alone fit within the default broadcast threshold.
LARGE_ID_RANGE = range(100_000, 310_000)


@pytest.fixture(scope="module")
def padded(spark, tmp_path_factory):
    """Dataset with many seat and stop rows but a small on-disk size."""
    tables = generate_messy_tables(seed=2)
    tables["seat"] += [(n, PADDING_IDS.start) for n in PADDING_IDS]
    tables["travel_route"] += [(n // 10, n % 10) for n in PADDING_IDS]
    return write_tables(tmp_path_factory.mktemp("padded"), **tables)


@pytest.fixture
def fed_into(spark, configure, monkeypatch):
    """Return a query runner that lists an operator's input paths for all writes and the result."""

    def collect_input_paths(operator, query_name, folder):
        paths = []

        def parquet_spy(writer, path, original=DataFrameWriter.parquet):
            paths.extend(get_operator_input_paths(writer._df, operator))
            original(writer, path)

        configure(AQE_DISABLED_CONF)
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        result_df = all_queries()[query_name](spark, folder)
        return paths + get_operator_input_paths(result_df, operator)

    return collect_input_paths


def estimated_bytes(df):
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@pytest.mark.parametrize(
    "name",
    [
        "buy_tickets",
        "replay_bookings",
        "seed_tickets",
        "replay_all_writes",
        "materialize_popular_connections",
    ],
)
def test_large_seat_and_route_tables_in_small_files_are_not_broadcast(
    padded, configure, fed_into, own_database, name
):
    configure(LOW_BROADCAST_THRESHOLD_CONF)
    broadcast_paths = fed_into("BroadcastExchange", name, padded)
    assert broadcast_paths
    assert not [
        path
        for path in broadcast_paths
        if path.endswith(("seat.parquet", "route.parquet"))
    ]


def max_broadcast_rows(spark, configure, monkeypatch, job):
    """Return the row count of the largest table broadcast by any write in `job`."""
    row_counts = [0]

    def parquet_spy(writer, path, original=DataFrameWriter.parquet):
        for paths in filter(
            None, get_operator_input_paths(writer._df, "BroadcastExchange")
        ):
            row_counts.append(
                spark.read.schema("unread INT").parquet(*paths.split()).count()
            )
        original(writer, path)

    configure(AQE_DISABLED_CONF)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    job()
    return max(row_counts)


def test_large_booking_log_is_not_broadcast(spark, tmp_path, configure, monkeypatch):
    holds = [(n, at(n % 97), at(n % 97), "HOLD", n, 1, 1, 2) for n in LARGE_ID_RANGE]
    folder = write_tables(tmp_path, booking_request=holds)
    replay = partial(all_queries()["replay_bookings"], spark, folder)
    assert max_broadcast_rows(spark, configure, monkeypatch, replay) < len(holds)


def test_seeding_does_not_broadcast_large_travel_table(
    spark, tmp_path, configure, monkeypatch
):
    tables = generate_messy_tables(seed=2)
    tables["travel"] += [(n, at(0)) for n in LARGE_ID_RANGE]
    seed_tickets = partial(
        all_queries()["seed_tickets"], spark, write_tables(tmp_path, **tables)
    )
    assert (
        0
        < max_broadcast_rows(spark, configure, monkeypatch, seed_tickets)
        < len(LARGE_ID_RANGE)
    )


def test_popular_connections_does_not_broadcast_large_lookup_tables(
    spark, tmp_path, configure, monkeypatch, own_database
):
    tables = generate_messy_tables(seed=2)
    tables["travel_route"] += [(n // 10, n % 10) for n in LARGE_ID_RANGE]
    tables["station"] += [(n, f"S{n}") for n in LARGE_ID_RANGE]
    query = all_queries()["materialize_popular_connections"]
    materialize = partial(query, spark, write_tables(tmp_path, **tables))
    assert max_broadcast_rows(spark, configure, monkeypatch, materialize) < len(
        LARGE_ID_RANGE
    )


@pytest.mark.parametrize(
    "given, within", [("-1", "-1"), ("1k", "1024"), ("10m", "524288")]
)
def test_broadcast_thresholds_are_capped_and_restored(spark, configure, given, within):
    configure({BROADCAST_THRESHOLD_SETTING: given})
    with small_broadcasts(spark), small_broadcasts(spark):
        assert spark.conf.get(BROADCAST_THRESHOLD_SETTING) == within
    assert spark.conf.get(BROADCAST_THRESHOLD_SETTING) == given
    assert spark.conf.get(ADAPTIVE_BROADCAST_THRESHOLD_SETTING, None) is None


def test_lookup_pruning_is_skipped_for_many_keys_in_small_files(
    spark, padded, configure
):
    configure(LOW_BROADCAST_THRESHOLD_CONF)
    travels_df = spark.range(1_000_000).toDF("travel_id")
    assert (
        prune_lookup(travels_df, read_table(spark, padded, "seat").select("travel_id"))
        is travels_df
    )


def test_stored_table_size_estimate_matches_source_files(spark, padded, open_store):
    stored_df = open_store(padded).read("seat")
    source_df = read_table(spark, padded, "seat")
    assert estimated_bytes(stored_df) == estimated_bytes(source_df)


def test_published_view_size_is_not_underestimated(
    spark, padded, open_store, own_database
):
    store = open_store(padded)
    source_df = read_table(spark, padded, "seat")
    store.publish(Append("seat", source_df.limit(1)))
    store.register("seat", "seats", "All seats.")
    assert estimated_bytes(spark.table("seats")) >= estimated_bytes(source_df)


def test_reconciliation_shuffles_tickets_once(messy, configure, fed_into):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_paths = fed_into("Exchange", "reconcile_tickets", messy)
    assert sum(path.endswith("ticket.parquet") for path in shuffle_paths) == 1


@pytest.mark.parametrize("name", ["earliest_arrivals", "cheapest_fares"])
def test_stops_are_not_rebroadcast_on_each_iteration(spark, tmp_path, fed_into, name):
    folder = write_tables(
        tmp_path,
        station=[(n, f"S{n}") for n in range(7)],
        travel=[(n, at(60 * n)) for n in range(6)],
        travel_route=[
            (n, s, n + s, 0, Decimal(s), s, s) for n in range(6) for s in (0, 1)
        ],
    )
    intermediate_paths = [
        path
        for path in fed_into("BroadcastExchange", name, folder)
        if folder not in path
    ]
    assert len(intermediate_paths) == len(set(intermediate_paths))


def test_large_refund_does_not_sort_stored_reservations(messy, configure, fed_into):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MAX_OUTDATED_ROWS_SETTING: "0"}
    )
    sort_paths = fed_into("Sort", "refund_cancelled_travels", messy)
    assert not [
        path for path in sort_paths if path.endswith("seat_reservation.parquet")
    ]


@pytest.mark.parametrize("limit", [0, 100])
def test_masks_exclude_only_changed_rows(
    spark, open_store, configure, monkeypatch, limit
):
    monkeypatch.setattr("railspark.sources.masks.MAX_BROADCAST_MASKS", limit)
    configure({MAX_OUTDATED_ROWS_SETTING: "0"})
    store, id_col = open_store(), col("id")
    store.publish(Append("a", spark.range(20_000, numPartitions=2)))
    store.publish(
        Rewrite("a", id_col % 7 == 0, lambda df: df.withColumn("id", -id_col))
    )
    expected = sorted(n if n % 7 else -n for n in range(20_000))
    assert sorted(row.id for row in store.read("a").collect()) == expected


def test_purge_does_not_sort_stored_tickets_or_reservations(messy, configure, fed_into):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sort_paths = fed_into("Sort", "purge_travels", messy)
    assert not [
        p
        for p in sort_paths
        if p.endswith(("ticket.parquet", "seat_reservation.parquet"))
    ]
