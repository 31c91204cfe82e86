"""Event types in the three event logs, and the filters that select them."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class EventLog:
    """A table of events. Rows with the same ID are duplicates of one event."""

    table: str
    id_column: str
    time_column: str


@dataclass(frozen=True)
class EventType:
    """The events in a log that match a SQL `condition`. `arguments` lists their payload columns."""

    name: str
    log: EventLog
    condition: str
    arguments: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [
            self.log.id_column,
            self.log.time_column,
            "received_at",
            *self.arguments,
        ]

    def rows(self, log: DataFrame) -> DataFrame:
        """Return events of this type, including duplicates. Also supports streaming DataFrames."""
        return log.filter(self.condition).select(self.columns)

    def entries(self, log: DataFrame) -> DataFrame:
        """Return the deduplicated events of this type."""
        return self.rows(log).distinct()


LOOKUPS = EventLog("lookup_request", "request_id", "requested_at")
BOOKINGS = EventLog("booking_request", "request_id", "requested_at")
CHANGES = EventLog("row_change", "change_id", "changed_at")

_SEAT_CLAIM_COLUMNS = ("seat_id", "profile_id", "start_stop_number", "end_stop_number")


def _request_event_type(
    name: str, log: EventLog, request_kind: str, *payload_columns: str
) -> EventType:
    return EventType(name, log, f"request_kind = '{request_kind}'", payload_columns)


def _change_event_type(
    name: str, table: str, change_kind: str, *payload_columns: str
) -> EventType:
    condition = f"target_table = '{table}' AND change_kind = '{change_kind}'"
    return EventType(name, CHANGES, condition, payload_columns)


SEARCH = _request_event_type(
    "search", LOOKUPS, "SEARCH", "from_name", "to_name", "travel_date"
)
USER_TICKETS = _request_event_type(
    "user_tickets", LOOKUPS, "USER_TICKETS", "user_email"
)
USER_BALANCE = _request_event_type(
    "user_balance", LOOKUPS, "USER_BALANCE", "user_email"
)
TRAIN_TRAVELS = _request_event_type(
    "train_travels", LOOKUPS, "TRAIN_TRAVELS", "travel_train"
)
SEAT_RESERVATIONS = _request_event_type(
    "seat_reservations", LOOKUPS, "SEAT_RESERVATIONS", "seat_id"
)
PAID_TICKETS = _request_event_type("paid_tickets", LOOKUPS, "PAID_TICKETS", "user_id")

HOLD = _request_event_type("hold", BOOKINGS, "HOLD", *_SEAT_CLAIM_COLUMNS)
BUY = _request_event_type(
    "purchase", BOOKINGS, "BUY", "user_id", "reservation_id", "hold_request_id"
)
BUY_STORED = replace(BUY, condition=f"{BUY.condition} AND hold_request_id IS NULL")

TICKET_INSERT = _change_event_type(
    "ticket_insert",
    "ticket",
    "INSERT",
    "batch_id",
    "travel_id",
    *_SEAT_CLAIM_COLUMNS,
    "price",
    "departure_date",
    "new_status",
)
TICKET_UPDATE = _change_event_type(
    "ticket_update", "ticket", "UPDATE", "ticket_id", "new_status"
)
RESERVATION_INSERT = _change_event_type(
    "reservation_insert",
    "seat_reservation",
    "INSERT",
    *_SEAT_CLAIM_COLUMNS,
    "new_status",
    "expires_at",
)
STATUS_CHANGE = _change_event_type(
    "status_change", "seat_reservation", "UPDATE", "reservation_id", "new_status"
)
ROUTE_CHANGE = EventType(
    "route_change",
    CHANGES,
    "target_table = 'travel_route'",
    (
        "change_kind",
        "travel_id",
        "old_stop_number",
        "new_stop_number",
        "station_id",
        "travel_distance",
        "price",
        "arrival_offset",
        "departure_offset",
    ),
)
