"""Test that reports over bucketed tables reflect writes made to the store after bucketing."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from railspark import Store, read_table
from railspark.jobs import bucketing, housekeeping
from railspark.sources.store import Append, Rewrite
from tests.support.metrics import AQE_DISABLED_CONF, get_operator_row_counts
from tests.support.tables import at, write_tables

pytestmark = pytest.mark.usefixtures("own_database")

TRAVELS = range(1, 8)
INITIAL_STATE = {
    travel_id: ("old", "A", "B") for travel_id in TRAVELS if travel_id != 5
}


@pytest.fixture
def store(open_store, tmp_path) -> Store:
    """Bucketed store with one ticket per travel (same ID). Travel 5 ends at an unknown station."""
    stops = [(n, 1, 1) for n in TRAVELS] + [(n, 2, 3 if n == 5 else 2) for n in TRAVELS]
    source = write_tables(
        tmp_path / "source",
        station=[(1, "A"), (2, "B")],
        travel=[(n, at(0), 60, "old") for n in TRAVELS],
        travel_route=stops,
        ticket=[(n, n, 1, None, 1, 2) for n in TRAVELS],
    )
    bucketed_store = open_store(source)
    bucketing.bucket_by_travel(bucketed_store, 2)
    return bucketed_store


def rides(store):
    columns = ["ticket_id", "travel_train", "departure_station", "arrival_station"]
    rows = bucketing.get_tickets_with_endpoints(store).select(columns).collect()
    assert len({row.ticket_id for row in rows}) == len(rows)
    return {row.ticket_id: row[1:] for row in rows}


def make_update(table, condition, **values):
    literals = {name: lit(value) for name, value in values.items()}
    return Rewrite(table, expr(condition), lambda df: df.withColumns(literals))


def test_reflects_later_writes_and_rejoins_only_changed_travels(
    spark, store, tmp_path, configure, capsys
):
    new_source = write_tables(tmp_path / "later", station=[(3, "C")])
    store.publish(
        make_update("ticket", "ticket_id = 1", travel_id=2),
        make_update("travel", "travel_id = 2", travel_train="new"),
        make_update("travel_route", "travel_id = 3", travel_station_stop_id=1),
        Append("station", read_table(spark, new_source, "station")),
    )
    housekeeping.purge_travels(store, spark.range(4, 5).toDF("travel_id"))
    changed = {1: ("new", "A", "B"), 2: ("new", "A", "B"), 3: ("old", "A", "A")}
    assert rides(store) == changed | {
        5: ("old", "A", "C"),
        6: INITIAL_STATE[6],
        7: INITIAL_STATE[7],
    }

    configure(AQE_DISABLED_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tickets_df = bucketing.get_tickets_with_endpoints(store)
    assert (
        max(get_operator_row_counts(tickets_df, "ObjectHashAggregate")) <= 2 * 4
    ), "the stops of four travels"
    tickets_df.explain("formatted")
    assert re.findall(r"Bucketed: (\w+)", capsys.readouterr().out) == ["true", "true"]


def test_results_are_correct_after_partial_rebucketing(store, monkeypatch):
    store.publish(make_update("travel", "travel_id = 2", travel_train="new"))

    def register_tickets_only(df, name, *args, original=bucketing.register_bucketed):
        if name == bucketing.BUCKETED_TICKET_TABLE:
            original(df, name, *args)

    monkeypatch.setattr(bucketing, "register_bucketed", register_tickets_only)
    bucketing.bucket_by_travel(store, 2)
    assert rides(store) == INITIAL_STATE | {2: ("new", "A", "B")}


def test_ignores_bucketed_tables_from_another_store_or_after_compaction(
    spark, store, tmp_path
):
    assert rides(Store(spark, str(tmp_path / "another"))) == {}
    store.publish(make_update("travel", "travel_id = 2", travel_train="new"))
    housekeeping.compact(store, "travel")
    assert rides(store) == INITIAL_STATE | {2: ("new", "A", "B")}
