"""Test that the physical query plans scale to large tables."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from railspark import Snapshot, read_table
from railspark.jobs import bucketing
from railspark.queries import all_queries
from tests.support.tables import assert_same_rows, at, collect_rows, write_tables

READ_ONLY_MODULES = ("reports", "lookups", "search", "audits", "analytics")
WRITE_QUERY_PREFIXES = ("refresh", "publish")
READ_ONLY_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__.endswith(READ_ONLY_MODULES)
    and not name.startswith(WRITE_QUERY_PREFIXES)
]
JOBS = [
    "append_tickets",
    "apply_route_changes",
    "merge_reservation_statuses",
    "buy_tickets",
]


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or stored during a test."""
    plans = []

    def record_and_write(writer, path, original=DataFrameWriter.parquet):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", READ_ONLY_QUERIES + JOBS)
def test_only_equi_joins_no_forced_broadcast_and_no_python_udfs(
    spark, messy, explain, no_broadcasts, written_plans, name
):
    result_df = all_queries()[name](spark, messy)
    for plan in written_plans + [explain(result_df)] * (name in READ_ONLY_QUERIES):
        assert not re.search(
            r"(\(\d+\)|-) \w*(Cartesian|Broadcast|Python|Pandas|Arrow)", plan
        )


def test_route_change_log_is_scanned_once(spark, messy, configure, written_plans):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    all_queries()["check_route_changes"](spark, messy)
    assert "".join(written_plans).count("row_change.parquet") == 1


def test_bucketed_ticket_endpoint_join_avoids_shuffle(
    spark, messy, open_store, explain, no_broadcasts, own_database
):
    store = open_store(messy)
    for num_buckets in (2, 3):
        bucketing.bucket_by_travel(store, num_buckets)
    assert "Exchange" not in explain(bucketing.get_tickets_with_endpoints(store))
    expected = collect_rows(all_queries()["ticket_details"](spark, messy))
    assert_same_rows(bucketing.ticket_details(store), expected)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, messy, explain):
    plan = explain(all_queries()["travel_revenue"](spark, messy))
    assert "EqualTo(ticket_status,PAID)" in plan
    assert (
        "struct<travel_id:bigint,ticket_price:decimal(10,2),ticket_status:string>"
        in plan
    )
    assert "GreaterThan(expires_at" in explain(
        all_queries()["active_reservations"](spark, messy)
    )


@pytest.fixture(scope="module")
def one_big_customer(spark, tmp_path_factory):
    """Write skewed tables where half of the tickets, reservations and lookup requests have key 0."""
    keys = list(enumerate(n % 2 * n for n in range(20_000)))
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        user_account=[(n, f"u{n}") for n, _ in keys],
        passenger_profile=[(n, n) for n, _ in keys],
        station=[(1, "Hub")],
        travel=[(n,) for n in range(500)],
        travel_route=[(n, stop, 1) for n in range(500) for stop in (1, 2)],
        seat=[(n, 1) for n, _ in keys],
        ticket=[(n, n % 500, key, None, 1, 2, Decimal(n)) for n, key in keys],
        seat_reservation=[
            (n, key, 1, "PURCHASED", 1, 2, at(n), at(n), key) for n, key in keys
        ],
        lookup_request=[
            (
                2 * n + offset,
                at(0),
                at(0),
                request_type,
                None,
                None,
                None,
                f"u{key}",
                None,
                key,
            )
            for n, key in keys
            for offset, request_type in enumerate(["USER_BALANCE", "SEAT_RESERVATIONS"])
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "tickets_with_users",
        "ticket_details",
        "user_balance",
        "seat_reservations",
        "reconcile_tickets",
    ],
)
def test_aqe_splits_skewed_join(
    spark, one_big_customer, explain, configure, no_broadcasts, name
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.files.maxPartitionBytes": "64k",
        }
    )
    result_df = all_queries()[name](spark, one_big_customer)
    result_df.collect()
    assert "skew=true" in explain(result_df)
