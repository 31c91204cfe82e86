"""Tests for catalog objects: views, SQL lookup functions and materialized summaries."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from railspark import Snapshot, Store, read_table
from railspark.jobs import bookings, housekeeping, publishing, summaries
from railspark.operators import lookups, revenue
from railspark.operators.views import VIEWS
from railspark.queries import reports
from railspark.queries.inputs import AS_OF
from railspark.sources.schemas import LOOKUP_COLUMNS
from railspark.sources.snapshot import empty_table
from railspark.sources.store import Replace
from tests.support.metrics import (
    SMALL_ROW_GROUPS_CONF,
    AQE_DISABLED_CONF,
    count_rows_scanned,
)
from tests.support.tables import (
    assert_same_rows,
    at,
    index_by,
    load,
    collect_rows,
    count_rows_written,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("own_database")


def test_views_have_descriptions_and_are_replaced_on_republish(spark, folder, tmp_path):
    empty_source = write_tables(tmp_path / "it's empty")
    assert [
        row.row_count for row in reports.publish_views(spark, empty_source).collect()
    ].count(0) == 10

    views_by_name = index_by(
        collect_rows(reports.publish_views(spark, folder)), "view_name"
    )
    assert len(views_by_name) == 11
    for view in VIEWS:
        expected = collect_rows(view.rows(Snapshot.open(spark, folder), AS_OF))
        assert_same_rows(spark.sql(f"SELECT * FROM {view.name}"), expected)
        metadata = spark.catalog.getTable(view.name)
        assert metadata.tableType == "VIEW"
        assert (
            metadata.description
            == views_by_name[view.name]["description"]
            == view.description
        )
        assert views_by_name[view.name]["row_count"] == len(expected)


def test_views_default_to_current_timestamp(spark, tmp_path):
    holds = [
        (1, 1, 1, "HELD", 1, 2, at(0), at(10)),
        (2, 1, 1, "HELD", 1, 2, at(0), at(10**8)),
    ]
    folder = write_tables(
        tmp_path, travel=[(1,)], seat=[(1, 1)], seat_reservation=holds
    )
    publishing.publish_views(spark, folder)
    assert spark.table("v_seat_occupancy").first().active_holds == 1


def test_temp_views_reflect_store_and_are_session_scoped(spark, messy, tmp_path):
    session = spark.newSession()
    store = Store(session, str(tmp_path), messy)
    housekeeping.purge_travels(store)
    publishing.register_views(store.snapshot(), AS_OF)
    assert session.sql("SELECT * FROM query_a5").collect() == [(0, None)]
    assert not spark.catalog.tableExists("query_a5")


def test_publish_does_not_overwrite_unrelated_table(spark, messy):
    spark.range(3).write.saveAsTable("shop_station")
    with pytest.raises(ValueError, match="shop_station"):
        publishing.publish_views(spark, messy)
    assert spark.table("shop_station").count() == 3


@pytest.mark.parametrize(
    ("function", "lookup", "column", "key"),
    [
        ("get_user_tickets", lookups.user_tickets, "user_email", "'u1@example.org'"),
        ("get_travels_by_train", lookups.travels_by_train, "travel_train", "'A 1'"),
        ("get_seat_reservations", lookups.seat_reservations, "seat_id", "1"),
        ("find_paid_tickets_by_user_id", lookups.paid_tickets, "user_id", "1"),
    ],
)
def test_sql_point_lookup_matches_batch_lookup(
    spark, messy, function, lookup, column, key
):
    publishing.publish_lookups(spark, messy)
    actual_df = spark.sql(f"SELECT * FROM {function}({key})")
    expected_df = lookup(
        spark.sql(f"SELECT {key} AS {column}"), Snapshot.open(spark, messy)
    )
    assert not actual_df.isEmpty()
    assert_same_rows(actual_df, collect_rows(expected_df.select(actual_df.columns)))


def test_point_lookup_skips_most_row_groups(spark, open_store, configure):
    """Keys are scattered, so min/max statistics alone cannot prune any row group."""
    configure(AQE_DISABLED_CONF | SMALL_ROW_GROUPS_CONF)
    store, row_count = open_store(), 10_007
    scattered_key = col("id") * 4001 % row_count

    def make_replacement(table):
        schema = empty_table(spark, table).schema
        values = {schema.names[0]: col("id"), LOOKUP_COLUMNS[table][0]: scattered_key}
        values["ticket_status"] = "PAID"
        columns = [lit(values.get(name)).alias(name) for name in schema.names]
        return Replace(table, spark.range(row_count, numPartitions=1).select(columns))

    store.publish(*map(make_replacement, LOOKUP_COLUMNS))
    publishing.publish_lookups(spark, store)
    for result_df in (
        spark.sql("SELECT * FROM get_seat_reservations(5000)"),
        spark.sql("SELECT * FROM get_travels_by_train('5000')"),
        spark.sql("SELECT * FROM shop_user_account WHERE user_email = '5000'"),
        lookups.get_tickets_by_email(store.snapshot(), "5000"),
        lookups.get_paid_tickets_by_account(store.snapshot(), 5000),
    ):
        assert 0 < count_rows_scanned(result_df) < row_count / 5
        assert len(result_df.collect()) == 1


@pytest.mark.parametrize("listed", [0, 1000])
def test_account_ticket_lookups_are_independent_of_key_list_limit(
    spark, messy, monkeypatch, listed
):
    monkeypatch.setattr("railspark.plans.joins.MAX_LISTED_KEYS", listed)
    snapshot = Snapshot.open(spark, messy)
    keys_df = spark.sql("SELECT 1 AS user_id, 'u1@example.org' AS user_email")
    for actual_df, expected_df in (
        (
            lookups.get_tickets_by_email(snapshot, "u1@example.org"),
            lookups.user_tickets(keys_df, snapshot),
        ),
        (
            lookups.get_paid_tickets_by_account(snapshot, 1),
            lookups.paid_tickets(keys_df, snapshot),
        ),
    ):
        assert_same_rows(actual_df, collect_rows(expected_df.select(actual_df.columns)))


def test_sql_balance_lookup_by_email(spark, tmp_path):
    accounts = [
        (1, "a@example.org", "USER", None),
        (2, "a@example.org", "USER", Decimal(5)),
        (3, "A@example.org", "USER", Decimal(7)),
    ]
    publishing.publish_lookups(spark, write_tables(tmp_path, user_account=accounts))
    for email, balance in (
        ("a@example.org", None),
        ("A@example.org", 7),
        ("unknown", None),
    ):
        assert spark.sql("SELECT get_user_balance(?)", [email]).first()[0] == balance


@pytest.mark.parametrize(
    "summary", summaries.SUMMARIES, ids=lambda summary: summary.table
)
def test_materialize_sets_description_sorts_and_overwrites(
    spark, messy, open_store, summary
):
    store = open_store(messy)
    summaries.materialize(store, summary)
    summary_df = spark.table(summary.table).select(*summary.layout)
    assert spark.catalog.getTable(summary.table).description == summary.description
    assert summary_df.collect() == summary_df.orderBy(*summary.layout).collect() != []

    housekeeping.purge_travels(store)
    summaries.materialize(store, summary)
    assert spark.table(summary.table).isEmpty()


def test_refresh_recomputes_only_affected_travels_and_is_idempotent(
    spark, messy, open_store
):
    store = open_store(messy)
    table = summaries.TRAVEL_REVENUE.table
    baseline = revenue.travel_revenue(store.snapshot())
    store.publish(
        Replace(table, baseline.withColumn("tickets_sold", -baseline.tickets_sold - 1))
    )
    changes_df = read_table(spark, messy, "row_change")
    summaries.refresh_travel_revenue(store, changes_df)
    expected = index_by(
        collect_rows(revenue.travel_revenue(store.snapshot())), "travel_id"
    )
    summaries.refresh_travel_revenue(open_store(), changes_df)

    rows = collect_rows(spark.table(table))
    baseline = index_by(collect_rows(baseline), "travel_id")
    assert len(rows) == len(expected)
    assert {row["tickets_sold"] < 0 for row in rows} == {True, False}
    for row in rows:
        is_unchanged = row["tickets_sold"] < 0
        assert (baseline[row["travel_id"]] if is_unchanged else row) == expected[
            row["travel_id"]
        ]


def test_incremental_update_applies_purchases_and_purges_without_rewriting_other_travels(
    spark, messy, open_store, tmp_path
):
    store = open_store(messy)
    table = summaries.TRAVEL_REVENUE.table
    summaries.materialize(store, summaries.TRAVEL_REVENUE)
    bookings.buy_tickets(store, read_table(spark, messy, "booking_request"))
    summaries.update_travel_revenue(store)
    travels_df = store.read("travel")
    purchases_df = store.read("purchase_accepted").select("travel_id")
    assert (
        count_rows_written(tmp_path / "store" / table)
        == travels_df.count() + 2 * purchases_df.distinct().count()
    )
    assert_same_rows(
        spark.table(table), collect_rows(revenue.travel_revenue(store.snapshot()))
    )

    for purge_ids_df in (spark.range(1, 3).toDF("travel_id"), None):
        housekeeping.purge_travels(store, purge_ids_df)
        summaries.update_travel_revenue(store)
        assert_same_rows(
            spark.table(table), collect_rows(revenue.travel_revenue(store.snapshot()))
        )
