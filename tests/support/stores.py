"""Helpers for comparing a store with the reference model and simulating job crashes."""

from collections.abc import Callable

import pytest

from railspark import Store
from railspark.sources import logs
from railspark.sources.files import Folder
from railspark.sources.ledger import Ledger
from tests.support.model import Model
from tests.support.tables import assert_same_rows, collect_rows


def assert_same_tables(store: Store, model: Model) -> None:
    """Assert that the four tables events modify match the model, mapping new IDs to events."""
    id_mappings = {
        "ticket_id": _map_ids_to_events(
            store, "ticket_id", logs.BUY, logs.TICKET_INSERT
        ),
        "reservation_id": _map_ids_to_events(
            store, "reservation_id", logs.HOLD, logs.RESERVATION_INSERT
        ),
    }

    def read_with_mapped_ids(table: str) -> list[dict]:
        return [
            {
                column: id_mappings.get(column, {}).get(value, value)
                for column, value in row.items()
            }
            for row in collect_rows(store.read(table))
        ]

    stops = [stop for route in model.routes.values() for stop in route.values()]
    assert_same_rows(read_with_mapped_ids("ticket"), list(model.tickets.values()))
    assert_same_rows(
        read_with_mapped_ids("seat_reservation"), list(model.reservations.values())
    )
    assert_same_rows(store.read("user_account"), list(model.accounts.values()))
    assert_same_rows(store.read("travel_route"), stops)


def _map_ids_to_events(
    store: Store, id_column: str, *event_types: logs.EventType
) -> dict[int, tuple[str, int]]:
    return {
        row[id_column]: (event_type.name, row[event_type.log.id_column])
        for event_type in event_types
        if Ledger(store, event_type).started
        for row in collect_rows(Ledger(store, event_type).accepted())
    }


def run_with_crash_before_publish(
    monkeypatch: pytest.MonkeyPatch, job: Callable[[], None]
) -> None:
    """Run a job, simulating a crash after its data is written but before it is committed."""

    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", crash)
        job()
