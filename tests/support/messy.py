"""Generate a small synthetic ticket shop dataset with far more dirty data than a real one.

Keys have low cardinality, so requests often conflict. Timestamps fall on whole minutes, so ties
and exact boundaries are common. Nulls and dangling foreign keys appear wherever they are allowed.
"""

import json
import random
from decimal import Decimal

from tests.support.tables import Rows, at, add_minutes

STATION_NAMES = [
    "Hub",
    "Łąka",
    "ŁĄKA",
    "Dale",
    "Dale ",
    "Fen",
    "Moor",
    " ",
    "Isle",
    "Cove",
    "Lone",
]
TRAVELS = 40
SEATS = 70
USERS = 12
PROFILES = 40
TICKETS = 400
RESERVATIONS = 160
MINUTES_PER_DAY = 24 * 60


class _MessyRandom(random.Random):
    def often(self, value, *alternatives):
        """Return `value`, or occasionally None or one of `alternatives`."""
        return value if self.random() > 0.06 else self.choice([None, *alternatives])

    def id_of(self, count: int) -> int | None:
        """Return a random foreign key, occasionally null or dangling. ID 1 is a hot key."""
        return self.often(1 if self.random() < 0.2 else self.randint(1, count), 999)

    def money(self, low: int, high: int) -> Decimal:
        return Decimal(self.randint(low * 100, high * 100)).scaleb(-2)

    def segment(self) -> dict:
        start = self.randint(1, 3)
        end = start + self.choice([1, 1, 1, 1, 2, 2, 3, 0, -1])
        return {"start_stop_number": start, "end_stop_number": end}

    def claim(self) -> dict:
        stops = {name: self.often(number) for name, number in self.segment().items()}
        return {
            "seat_id": self.id_of(SEATS),
            "profile_id": self.id_of(PROFILES),
            **stops,
        }

    def status(self, *valid_statuses: str) -> str | None:
        return self.often(self.choice(valid_statuses), valid_statuses[0].lower())


def generate_messy_tables(seed: int) -> dict[str, Rows]:
    rng = _MessyRandom(seed)
    return _generate_timetable(rng) | _generate_customers(rng) | _generate_logs(rng)


def _generate_timetable(rng: _MessyRandom) -> dict[str, Rows]:
    travels, stops = [], []
    for travel_id in range(1, TRAVELS + 1):
        day = -rng.randint(1, 40) if travel_id % 6 == 0 else rng.choice([0, 0, 0, 1])
        departure = rng.often(at(day * MINUTES_PER_DAY + 30 + 5 * rng.randint(0, 80)))
        train = rng.often(rng.choice(["A 1", "B 2", "C 3"]), "a 1")
        travels.append((travel_id, departure, rng.often(rng.randint(60, 200)), train))
        station_ids = [9, 10] if travel_id % 13 == 0 else [1, 1, *range(2, 9)]
        for stop_number in range(1, 1 + (0 if travel_id == 17 else rng.randint(4, 6))):
            offset = 20 * (stop_number - 1)
            stop = (
                999 if travel_id == 23 else travel_id,
                stop_number,
                rng.often(rng.choice(station_ids), 999),
                rng.often(30 * stop_number, 0),
                rng.often(
                    rng.money(10 * stop_number, 10 * stop_number + 8), Decimal("1.00")
                ),
                rng.often(offset, -10),
                rng.often(offset + 5),
            )
            stops += [stop] * (rng.random() > 0.05)
    files = [
        json.dumps({"features": [{"properties": {"name": name}} for name in names]})
        for names in (["Hub", "New", "", None], ["New", "new", "  ", 7])
    ]
    return {
        "station": [
            (n + 1, name, rng.often("City")) for n, name in enumerate(STATION_NAMES)
        ],
        "travel": travels,
        "travel_route": stops,
        "seat": [
            (seat_id, rng.often(seat_id // 2 + 1, 999), rng.often(seat_id % 2 + 1))
            for seat_id in range(1, SEATS + 1)
        ],
        "station_file": [
            (n, f"{n}.json", body) for n, body in enumerate([*files, "{", None])
        ],
    }


def _generate_customers(rng: _MessyRandom) -> dict[str, Rows]:
    return {
        "user_account": [
            (
                user_id,
                rng.often(f"u{user_id % 10}@example.org", "U1@example.org"),
                "USER",
                Decimal("205.00") if user_id == 1 else rng.often(rng.money(-10, 90)),
                rng.often(True, False),
                at(-200 * MINUTES_PER_DAY),
            )
            for user_id in range(1, USERS + 1)
        ],
        "passenger_profile": [
            (
                profile_id,
                rng.id_of(USERS),
                rng.often("Kim"),
                rng.choice(["Lee", "Roe"]),
                at(-MINUTES_PER_DAY),
            )
            for profile_id in range(1, 2 * PROFILES + 1)
        ],
        "ticket": [
            {
                "ticket_id": ticket_id,
                "travel_id": (travel_id := rng.id_of(TRAVELS) or 998),
                "profile_id": rng.id_of(PROFILES),
                "seat_id": rng.often(rng.choice([None, 2 * travel_id - 1]), 5, 12),
                **rng.segment(),
                "ticket_price": rng.often(rng.money(0, 60), Decimal("-5.00")),
                "departure_date": rng.often(at(rng.randint(0, 50))),
                "ticket_created_at": rng.often(
                    at(-rng.randint(0, 90 * MINUTES_PER_DAY))
                ),
                "ticket_status": rng.status("PAID", "PAID", "PAID", "REFUNDED"),
            }
            for ticket_id in range(1, TICKETS + 1)
        ],
        "seat_reservation": [
            {
                "reservation_id": reservation_id,
                **rng.claim(),
                "status": rng.status(
                    *["HELD"] * 4, *["PURCHASED"] * 2, "EXPIRED", "CANCELLED"
                ),
                "created_at": rng.often(at(-rng.randint(0, 20) * MINUTES_PER_DAY)),
                "expires_at": rng.often(at(rng.randint(-5, 40))),
                "ticket_id": rng.id_of(TICKETS),
            }
            for reservation_id in range(1, RESERVATIONS + 1)
        ],
    }


def _generate_logs(rng: _MessyRandom) -> dict[str, Rows]:
    holds = [{"request_kind": "HOLD", "minute": rng.randint(0, 90)} for _ in range(200)]
    bookings = [hold | rng.claim() | {"seat_id": rng.id_of(20)} for hold in holds]
    for _ in range(400):
        hold_index = rng.randrange(len(holds))
        target = rng.choice(
            [
                {
                    "reservation_id": rng.id_of(RESERVATIONS // 2),
                    "minute": rng.randint(0, 25),
                },
                {
                    "hold_request_id": rng.often(hold_index + 1, 300, 999),
                    "reservation_id": rng.often(None, 2, RESERVATIONS + 1),
                    "minute": holds[hold_index]["minute"] + rng.randint(-1, 11),
                },
            ]
        )
        bookings.append({"request_kind": "BUY", "user_id": rng.id_of(USERS), **target})
    changes = [
        _generate_change(rng) | {"minute": rng.randint(0, 60)} for _ in range(700)
    ]
    lookups = [
        _generate_lookup(rng) | {"minute": rng.randint(0, 200)} for _ in range(300)
    ]
    return {
        "booking_request": _build_event_log(
            rng, bookings, "request_id", "requested_at"
        ),
        "row_change": _build_event_log(rng, changes, "change_id", "changed_at"),
        "lookup_request": _build_event_log(rng, lookups, "request_id", "requested_at"),
    }


def _generate_change(rng: _MessyRandom) -> dict:
    status = rng.choice(
        ["HELD", "HELD", "PURCHASED", "PURCHASED", "EXPIRED", "CANCELLED", None]
    )
    ticket = {
        "batch_id": rng.often(rng.randint(1, 80)),
        "travel_id": rng.id_of(12),
        **rng.claim(),
        "seat_id": rng.choice([None, None, rng.id_of(SEATS)]),
        "price": rng.often(rng.money(0, 90)),
        "new_status": rng.status("PAID"),
    }
    refund = {"ticket_id": rng.id_of(80), "new_status": rng.status("REFUNDED", "PAID")}
    update = {"reservation_id": rng.id_of(40), "new_status": status}
    hold = rng.claim() | {"expires_at": rng.choice([None, at(rng.randint(0, 60))])}
    stop = {
        "travel_id": rng.choice([rng.id_of(8), 17]),
        "old_stop_number": rng.often(rng.randint(1, 6)),
        "new_stop_number": rng.often(rng.randint(1, 6)),
        "station_id": rng.id_of(8),
        "price": rng.often(rng.money(0, 90)),
        "departure_offset": rng.often(rng.randint(0, 200)),
    }
    table, kind, payload = rng.choice(
        [
            ("ticket", "INSERT", ticket),
            ("ticket", "UPDATE", refund),
            ("seat_reservation", "INSERT", hold | {"new_status": status}),
            ("seat_reservation", "UPDATE", update),
            *(("travel_route", kind, stop) for kind in ("INSERT", "UPDATE", "DELETE")),
        ]
    )
    return {"target_table": table, "change_kind": rng.often(kind) or "MERGE", **payload}


def _generate_lookup(rng: _MessyRandom) -> dict:
    def sample_station() -> str | None:
        name = rng.choice(STATION_NAMES)
        return rng.often(
            rng.choice([name, name, name.upper(), name[1:] + "x"]), "", "\t"
        )

    date = rng.often(
        at(MINUTES_PER_DAY * rng.choice([0, 0, 0, 1])).date(),
        at(-MINUTES_PER_DAY).date(),
    )
    email = rng.often(f"u{rng.randint(0, 11)}@example.org")
    kind, payload = rng.choice(
        [
            *[
                (
                    "SEARCH",
                    {
                        "from_name": sample_station(),
                        "to_name": sample_station(),
                        "travel_date": date,
                    },
                )
            ]
            * 20,
            ("USER_TICKETS", {"user_email": email}),
            ("USER_BALANCE", {"user_email": email}),
            ("TRAIN_TRAVELS", {"travel_train": rng.often("A 1", "Z 9")}),
            ("SEAT_RESERVATIONS", {"seat_id": rng.id_of(SEATS)}),
            ("PAID_TICKETS", {"user_id": rng.id_of(USERS)}),
        ]
    )
    return {"request_kind": kind, **payload}


def _build_event_log(
    rng: _MessyRandom, events: Rows, id_column: str, time_column: str
) -> Rows:
    """Assign event IDs and timestamps, and simulate late, duplicate and out-of-order delivery."""
    log = []
    for event_id, event in enumerate(events, 1):
        event_time = at(event["minute"])
        received_at = add_minutes(
            event_time, rng.choice([0, 0, 0, 0, 0, 0, 1, 3, 5, 5, 6, 30])
        )
        row = event | {
            id_column: event_id,
            time_column: event_time,
            "received_at": received_at,
        }
        log += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(log)
    return log
