"""Test that the store commits a job's tables atomically and avoids unnecessary rewrites."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from railspark import Snapshot, Store, read_table
from railspark.functions.times import timestamp_ntz_lit
from railspark.jobs import bookings, changes, housekeeping
from railspark.queries.inputs import AS_OF
from railspark.sources.schemas import SNAPSHOT_SCHEMAS, TIMETABLE_TABLES
from railspark.sources.store import Append, Delete, Replace
from railspark.sources.stored_table import MAX_OUTDATED_ROWS_SETTING
from tests.support.tables import (
    assert_same_rows,
    index_by,
    load,
    collect_rows,
    count_rows_written,
)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, text string"
    ).coalesce(1)


def test_failed_write_publishes_no_tables(open_store, notes):
    store = open_store()
    store.publish(Append("a", notes((1, "old"))), Append("b", notes((1, "old"))))
    failing_df = notes((2, "new")).withColumn("key", col("text").cast("int"))
    with pytest.raises(PySparkException):
        store.publish(
            Replace("a", notes((2, "new"))),
            Append("b", failing_df),
            marks={"done": True},
        )
    for reader in (store, open_store()):
        assert reader.read("a").collect() == reader.read("b").collect() == [(1, "old")]
        assert reader.mark("done") is None


def test_concurrent_writer_is_rejected(open_store, notes):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.publish(Append("a", notes((1, "first"))))
    with pytest.raises(FileExistsError):
        second_writer.publish(Append("a", notes((1, "second"))))
    assert open_store().read("a").collect() == [(1, "first")]


@pytest.mark.parametrize(("limit", "copied"), [("100", 0), ("1", 1)])
def test_upsert_rewrites_unchanged_rows_only_above_outdated_row_limit(
    spark, tmp_path, notes, configure, limit, copied
):
    configure({MAX_OUTDATED_ROWS_SETTING: limit})
    store = Store(spark, str(tmp_path / "a folder with 100% ódd name"))
    store.publish(Append("a", notes((1, "kept"), (2, "kept"))))
    store.publish(Append("a", notes((3, "kept"), (4, "old"), (None, "old"))))
    store.publish(
        store.upsert("a", notes((4, "new"), (None, "new"), (5, "new")), "key")
    )
    assert count_rows_written(tmp_path) == 5 + 2 + 3 + copied
    changed = sorted(row.text for row in store.changed_since("a", 2).collect())
    assert changed == ["new", "new", "new", "old", "old"]

    store.publish(Delete("a", [notes((5, "")).select("key")]))
    assert store.changed_since("a", 2) is None
    assert sorted(store.read("a").collect(), key=str) == [
        (1, "kept"),
        (2, "kept"),
        (3, "kept"),
        (4, "new"),
        (None, "new"),
    ]


def test_purchases_write_two_rows_per_updated_reservation(
    spark, messy, open_store, tmp_path
):
    store = open_store(messy)
    bookings.buy_tickets(store, read_table(spark, messy, "booking_request"))
    num_purchases = store.read("purchase_accepted").count()
    assert (
        count_rows_written(tmp_path / "store" / "seat_reservation")
        == 2 * num_purchases
        > 0
    )


def test_partitioned_source_supports_append_merge_and_purge(spark, messy, tmp_path):
    partition_columns = {"seat_reservation": ["status"], "ticket": ["travel_id"]}
    for table in SNAPSHOT_SCHEMAS:
        writer = read_table(spark, messy, table).write.partitionBy(
            partition_columns.get(table, [])
        )
        writer.parquet(f"{tmp_path}/source/{table}.parquet")
    unpartitioned = Store(spark, f"{tmp_path}/flat", messy)
    partitioned = Store(spark, f"{tmp_path}/partitioned", f"{tmp_path}/source")
    for store in (unpartitioned, partitioned):
        changes.append_reservations(store, read_table(spark, messy, "row_change"))
        changes.merge_reservation_statuses(
            store, read_table(spark, messy, "row_change")
        )
        housekeeping.purge_travels(store, spark.range(1, 3).toDF("travel_id"))
    for table in partition_columns:
        assert partitioned.read(table).columns == unpartitioned.read(table).columns
        assert_same_rows(
            partitioned.read(table), collect_rows(unpartitioned.read(table))
        )


def test_purge_preserves_existing_snapshot_and_source_files(spark, messy, open_store):
    def read_source_files():
        return {path: path.read_bytes() for path in Path(messy).iterdir()}

    store = open_store(messy)
    original_files = read_source_files()
    snapshot = store.snapshot()
    housekeeping.purge_travels(store)
    assert all(store.read(table).isEmpty() for table in TIMETABLE_TABLES)
    assert_same_rows(snapshot.ticket, load(messy, "ticket"))
    assert_same_rows(store.read("station"), load(messy, "station"))
    assert open_store().next_id("ticket") > max(
        index_by(load(messy, "ticket"), "ticket_id")
    )
    assert read_source_files() == original_files


def test_purge_is_idempotent(spark, messy, open_store):
    """Travel 999 is referenced but does not exist, so purging it deletes nothing."""
    deleted_ids = {"travel_id": {1, 3}, "seat_id": set(), "ticket_id": set()}
    expected = {}
    for table in TIMETABLE_TABLES:
        rows = load(messy, table)
        expected[table] = [
            r
            for r in rows
            if not any(r.get(c) in ids for c, ids in deleted_ids.items())
        ]
        if (key := f"{table}_id") in deleted_ids:
            deleted_ids[key] = (
                index_by(rows, key).keys() - index_by(expected[table], key).keys()
            )
    purge_ids_df = spark.createDataFrame(
        [(1,), (3,), (3,), (999,), (None,)], "travel_id bigint"
    )
    for _ in range(2):
        housekeeping.purge_travels(open_store(messy), purge_ids_df)
        for table, rows in expected.items():
            assert_same_rows(open_store().read(table), rows)


def test_purge_writes_only_retained_rows_and_lists_no_files_in_manifest(
    spark, messy, open_store, tmp_path
):
    store = open_store(messy)
    housekeeping.purge_travels(store, spark.range(1, 30).toDF("travel_id"))
    for table in ("travel_route", "seat", "seat_reservation"):
        assert (
            count_rows_written(tmp_path / "store" / table)
            == store.read(table).count()
            > 0
        )
    (manifest,) = (tmp_path / "store" / "_versions").glob("*.json")
    assert (
        "part-" not in manifest.read_text()
        and "seat.parquet" not in manifest.read_text()
    )


@pytest.mark.parametrize(
    ("limit", "writes"), [(3, 9), pytest.param(16, 100, marks=pytest.mark.exhaustive)]
)
def test_small_writes_are_compacted(spark, open_store, monkeypatch, limit, writes):
    monkeypatch.setattr("railspark.sources.store.MAX_FOLDERS", limit)
    monkeypatch.setattr("railspark.sources.store.MAX_CHANGES", 6)
    store = open_store()
    base_df = spark.range(20_000, numPartitions=1)
    store.publish(Append("a", base_df.withColumn("revised", lit(False))))
    (base_file,) = store.read("a").inputFiles()
    for i in range(writes):
        updates_df = spark.range(i, i + 2, numPartitions=1)
        store.publish(
            store.upsert("a", updates_df.withColumn("revised", lit(True)), "id")
        )
        files = store.read("a").inputFiles()
        assert (
            base_file in files
            and len({Path(file).parent for file in files}) <= 2 * limit
        )
    counts = dict(open_store().read("a").groupBy("revised").count().collect())
    assert counts == {True: writes + 1, False: 20_000 - writes - 1}
    assert store.changed_since("a", 1) is None
    assert store.changed_since("a", store.version - 3).count() == 3 * 4


def test_hold_expiry_is_idempotent_and_updates_only_status(messy, open_store):
    expected = [
        (
            row | {"status": "EXPIRED"}
            if row["status"] == "HELD" and (row["expires_at"] or AS_OF) < AS_OF
            else row
        )
        for row in load(messy, "seat_reservation")
    ]
    for _ in range(2):
        housekeeping.expire_lapsed_holds(open_store(messy), AS_OF)
        assert_same_rows(open_store().read("seat_reservation"), expected)


def test_compaction_and_export_preserve_all_rows(spark, messy, open_store, tmp_path):
    store = open_store(messy)
    upcoming_df = store.read("travel").filter(
        col("travel_departure") > timestamp_ntz_lit(AS_OF)
    )
    store.publish(
        Append(
            "travel", upcoming_df.withColumn("travel_id", upcoming_df.travel_id + 1000)
        )
    )
    rows = collect_rows(store.read("travel"))
    housekeeping.compact(store, "travel")
    assert len(store.read("travel").inputFiles()) == 1
    housekeeping.export_snapshot(store, str(tmp_path / "export"))
    assert_same_rows(Snapshot.open(spark, str(tmp_path / "export")).travel, rows)
