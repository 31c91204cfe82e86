"""The shop in plain dictionaries, taking one call at a time. The parallel jobs must agree."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from tests.support.tables import Rows, index_by, load, only, add_minutes

SEAT_CLAIM_COLUMNS = ("seat_id", "profile_id", "start_stop_number", "end_stop_number")

_ACTIONS = {
    ("ticket", "INSERT"): "ticket_insert",
    ("ticket", "UPDATE"): "ticket_update",
    ("seat_reservation", "INSERT"): "reservation_insert",
    ("seat_reservation", "UPDATE"): "status_change",
}


def calls(folder: str, *actions: str) -> Rows:
    """The distinct calls of both write logs in turn order, with `action`, `now` and `entry_id`."""
    found = []
    for row in index_by(load(folder, "booking_request"), "request_id").values():
        action = {"HOLD": "hold", "BUY": "purchase"}.get(row["request_kind"])
        found.append((row["requested_at"], 0, row["request_id"], action, row))
    for row in index_by(load(folder, "row_change"), "change_id").values():
        table = row["target_table"]
        kind = row["change_kind"]
        action = (
            "route_change" if table == "travel_route" else _ACTIONS.get((table, kind))
        )
        found.append((row["changed_at"], 1, row["change_id"], action, row))
    return [
        row | {"action": action, "now": now, "entry_id": entry_id}
        for now, _, entry_id, action, row in sorted(found, key=lambda call: call[:3])
        if action and (action in actions or not actions)
    ]


def is_late(call: dict) -> bool:
    return call["received_at"] > add_minutes(call["now"], 5)


def _is_before(earlier, later) -> bool:
    return earlier is not None and later is not None and earlier < later


class Model:
    """New rows are kept under `(action, entry_id)` instead of a number."""

    def __init__(self, folder: str):
        self.tickets = index_by(load(folder, "ticket"), "ticket_id")
        self.reservations = index_by(load(folder, "seat_reservation"), "reservation_id")
        self.accounts = index_by(load(folder, "user_account"), "user_id")
        self.departures = {
            t["travel_id"]: t["travel_departure"] for t in load(folder, "travel")
        }
        self.travel_of = {
            seat["seat_id"]: seat["travel_id"] for seat in load(folder, "seat")
        }
        self.routes = defaultdict(dict)
        for stop in load(folder, "travel_route"):
            self.routes[stop["travel_id"]][stop["travel_stop_number"]] = stop
        self.on_seat = defaultdict(list)
        for reservation in self.reservations.values():
            self.on_seat[reservation["seat_id"]].append(reservation)

    def run(self, sequence: Rows, refuse_late: bool = False) -> Rows:
        """Each call with its `reason`, and with whatever else its action notes on it."""
        outcomes = [dict(call) for call in sequence]
        for call in outcomes:
            late = refuse_late and is_late(call)
            call["reason"] = "LATE" if late else getattr(self, call["action"])(call)
        return outcomes

    def seat_is_held(self, seat_id: int, now: datetime) -> bool:
        claims = self.on_seat[seat_id]
        return any(
            r["status"] == "HELD" and _is_before(now, r["expires_at"]) for r in claims
        )

    def ticket_fault(self, ticket: dict, now: datetime) -> str | None:
        travel, start, end = (ticket[c] for c in ("travel_id", *SEAT_CLAIM_COLUMNS[2:]))
        if start not in self.routes[travel]:
            return "START_MISSING"
        if end not in self.routes[travel]:
            return "END_MISSING"
        if end <= start:
            return "STOP_ORDER"
        if _is_before(self.departures.get(travel), now):
            return "DEPARTED"
        if self.travel_of.get(ticket["seat_id"]) not in (None, travel):
            return "SEAT_MISMATCH"
        return None

    def hold(self, call: dict) -> str | None:
        if call["seat_id"] is None:
            return "NO_SEAT"
        if self.seat_is_held(call["seat_id"], call["now"]):
            return "SEAT_HELD"
        call["expires_at"] = add_minutes(call["now"], 10)
        return self._reserve(call, "HELD")

    def purchase(self, call: dict) -> str | None:
        hold = call["hold_request_id"]
        held = self.reservations.get(
            call["reservation_id"] if hold is None else ("hold", hold)
        )
        account = self.accounts.get(call["user_id"], {})
        if held is None:
            return "NO_RESERVATION"
        if held["status"] not in ("HELD", None):
            return "ALREADY_PROCESSED"
        if _is_before(held["expires_at"], call["now"]):
            return "HOLD_EXPIRED"
        if account.get("user_balance") is None:
            return "NO_USER"
        start = held["start_stop_number"]
        end = held["end_stop_number"]
        price = None if None in (start, end) else Decimal("10.00") * (end - start)
        if _is_before(account["user_balance"], price):
            return "INSUFFICIENT_FUNDS"
        travel = self.travel_of.get(held["seat_id"])
        ticket = {column: held[column] for column in SEAT_CLAIM_COLUMNS} | {
            "travel_id": travel
        }
        if fault := self.ticket_fault(ticket, call["now"]):
            return fault
        account["user_balance"] -= price
        boards = add_minutes(
            self.departures.get(travel), self.routes[travel][start]["departure_offset"]
        )
        call["balance_after"] = account["user_balance"]
        call.update(ticket_price=price, departure_date=boards)
        held.update(status="PURCHASED", ticket_id=("purchase", call["entry_id"]))
        return self._issue(call | ticket, price, "PAID")

    def ticket_insert(self, call: dict) -> str | None:
        fault = self.ticket_fault(call, call["now"])
        return fault or self._issue(call, call["price"], call["new_status"])

    def ticket_update(self, call: dict) -> str | None:
        ticket = self.tickets.get(call["ticket_id"])
        fault = self.ticket_fault(ticket, call["now"]) if ticket else "NO_TICKET"
        return fault or ticket.update(ticket_status=call["new_status"])

    def reservation_insert(self, call: dict) -> str | None:
        if call["new_status"] == "HELD":
            call["expires_at"] = call["expires_at"] or add_minutes(call["now"], 15)
            if call["expires_at"] <= add_minutes(call["now"], 1):
                return "EXPIRY_TOO_SOON"
        return self._reserve(call, call["new_status"])

    def status_change(self, call: dict) -> str | None:
        stored = self.reservations.get(call["reservation_id"])
        if stored is None:
            return "NO_RESERVATION"
        old, new = stored["status"], call["new_status"]
        call["old_status"] = old
        if (old, new) == ("HELD", "PURCHASED") and _is_before(
            stored["expires_at"], call["now"]
        ):
            return "HOLD_EXPIRED"
        if old in ("EXPIRED", "CANCELLED") and new not in (old, None):
            return "STATUS_FINAL"
        return stored.update(status=new)

    def route_change(self, call: dict) -> str | None:
        kind = call["change_kind"]
        old = call["old_stop_number"]
        new = call["new_stop_number"]
        needed = {"INSERT": [new], "UPDATE": [old, new], "DELETE": [old]}.get(kind)
        if needed is None:
            return "UNKNOWN_KIND"
        if None in (call["travel_id"], *needed):
            return "KEY_NULL"
        stops = dict(self.routes[call["travel_id"]])
        if kind != "INSERT" and not stops.pop(old, None):
            return "NO_STOP"
        if kind == "DELETE" and any(number > old for number in stops):
            return "NOT_LAST"
        if kind != "DELETE":
            if new != max(stops, default=0) + 1:
                return "NOT_NEXT" if stops else "FIRST_NOT_ONE"
            kept = (
                "travel_id",
                "travel_distance",
                "arrival_offset",
                "departure_offset",
            )
            stops[new] = only([call], *kept)[0] | {
                "travel_stop_number": new,
                "travel_station_stop_id": call["station_id"],
                "travel_price": call["price"],
            }
        self.routes[call["travel_id"]] = stops
        return None

    def _reserve(self, call: dict, status: str | None) -> None:
        key = (call["action"], call["entry_id"])
        row = only([call], *SEAT_CLAIM_COLUMNS, "expires_at")[0]
        row.update(
            reservation_id=key, status=status, created_at=call["now"], ticket_id=None
        )
        self.reservations[key] = row
        self.on_seat[row["seat_id"]].append(row)

    def _issue(self, call: dict, price: Decimal | None, status: str | None) -> None:
        key = (call["action"], call["entry_id"])
        self.tickets[key] = only(
            [call], *SEAT_CLAIM_COLUMNS, "travel_id", "departure_date"
        )[0] | {
            "ticket_id": key,
            "ticket_price": price,
            "ticket_created_at": call["now"],
            "ticket_status": status,
        }
