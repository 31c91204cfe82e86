"""Definitions of the listing and operational views.

Views are written in Spark SQL because a catalog can only store a view as SQL text. The same SQL is
executed here for DataFrame users and published by `railspark.jobs.publishing` for SQL users.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from string import Template

from pyspark.sql import DataFrame

from railspark.sources.schemas import SNAPSHOT_SCHEMAS
from railspark.sources.snapshot import Snapshot


@dataclass(frozen=True)
class View:
    """A named SQL template with a `$table` placeholder per table and `$clock` for current time."""

    name: str
    description: str
    template: str

    @property
    def tables(self) -> list[str]:
        placeholders = Template(self.template).get_identifiers()
        return [name for name in placeholders if name in SNAPSHOT_SCHEMAS]

    def sql(self, resolve_table: Callable[[str], str], as_of: datetime | None) -> str:
        """Render the SQL template. If `as_of` is None, `$clock` is evaluated at query time."""
        timestamp_sql = (
            f"TIMESTAMP_NTZ '{as_of.isoformat(' ')}'" if as_of else "localtimestamp()"
        )
        table_names = {table: resolve_table(table) for table in self.tables}
        return Template(self.template).substitute(table_names, clock=timestamp_sql)

    def rows(self, snapshot: Snapshot, as_of: datetime | None = None) -> DataFrame:
        table_dfs = {table: snapshot.table(table) for table in self.tables}
        return snapshot.spark.sql(
            self.sql(lambda table: f"{{{table}}}", as_of), **table_dfs
        )


_NAMED_STOPS_CTE = """named_stops AS (
        SELECT stop.*, station_name, station_city
        FROM $travel_route stop JOIN $station ON station_id = travel_station_stop_id
    )"""

_PASSENGERS_CTE = """passengers AS (
        SELECT * FROM $passenger_profile JOIN $user_account USING (user_id)
    )"""

# Start and end stops of a segment. Travel columns are pre-joined to the boarding stop to avoid
# an extra shuffle of the large side of the join.
_ENDPOINT_CTES = f"""{_NAMED_STOPS_CTE},
    boarding AS (
        SELECT travel_id, travel_stop_number AS start_stop_number, station_name, station_city,
               travel_train, travel_departure
        FROM named_stops JOIN $travel USING (travel_id)
    ),
    alighting AS (
        SELECT travel_id, travel_stop_number AS end_stop_number, station_name, station_city
        FROM named_stops
    )"""

TICKETS_WITH_USERS = View(
    "query_a1",
    "Every ticket with its passenger and the email of the paying account.",
    f"""
    WITH {_PASSENGERS_CTE}
    SELECT ticket_id, user_email, profile_first_name, profile_last_name, departure_date,
           ticket_price, ticket_status
    FROM $ticket JOIN passengers USING (profile_id)
    """,
)

OPEN_RESERVATIONS = View(
    "query_a2",
    "Reservations that are held or purchased, including holds that have lapsed.",
    """
    SELECT reservation_id, seat_id, profile_id, status, created_at, expires_at
    FROM $seat_reservation
    WHERE status IN ('HELD', 'PURCHASED')
    """,
)

TRAVEL_LIST = View(
    "query_a3",
    "Every run of a train, with its departure and its duration in minutes.",
    "SELECT travel_id, travel_train, travel_departure, travel_duration FROM $travel",
)

ROUTE_STATIONS = View(
    "query_a4",
    "Every route stop with its station, and the distance and fare from the origin.",
    f"""
    WITH {_NAMED_STOPS_CTE}
    SELECT travel_id, station_name, station_city, travel_stop_number, travel_distance, travel_price
    FROM named_stops
    """,
)

SALES_TOTALS = View(
    "query_a5",
    "The number and the total price of all tickets, refunded ones included.",
    "SELECT count(*) AS total_tickets, sum(ticket_price) AS total_revenue FROM $ticket",
)

USER_ACCOUNTS = View(
    "query_a6",
    "Every account with its email, balance and role.",
    "SELECT user_id, user_email, user_balance, user_role FROM $user_account",
)

TRAVEL_SCHEDULE = View(
    "v_travel_schedule",
    "The timetable: when each travel arrives at and leaves each of its stops.",
    f"""
    WITH {_NAMED_STOPS_CTE}
    SELECT travel_id, travel_train, travel_departure, travel_stop_number, station_name,
           station_city, travel_distance AS distance_from_start_km,
           travel_price AS price_from_start,
           travel_departure + INTERVAL 1 MINUTE * zeroifnull(arrival_offset)
               AS scheduled_arrival,
           travel_departure + INTERVAL 1 MINUTE * zeroifnull(departure_offset)
               AS scheduled_departure
    FROM named_stops JOIN $travel USING (travel_id)
    ORDER BY travel_id, travel_stop_number
    """,
)

TICKET_DETAILS = View(
    "v_ticket_details",
    "Every ticket with its passenger, account, train, both stations and seat number.",
    f"""
    WITH {_ENDPOINT_CTES}, {_PASSENGERS_CTE}
    SELECT ticket_id, ticket_status, ticket_price, departure_date, ticket_created_at, profile_id,
           profile_first_name, profile_last_name, user_email, travel_id, travel_train,
           boarding.station_name AS departure_station, boarding.station_city AS departure_city,
           alighting.station_name AS arrival_station, alighting.station_city AS arrival_city,
           seat_number, start_stop_number, end_stop_number
    FROM $ticket
    LEFT JOIN (SELECT seat_id, seat_number FROM $seat) USING (seat_id)
    JOIN boarding USING (travel_id, start_stop_number)
    JOIN alighting USING (travel_id, end_stop_number)
    JOIN passengers USING (profile_id)
    """,
)

ACTIVE_RESERVATIONS = View(
    "v_active_reservations",
    "Holds that still await payment, with the time left, passenger, seat and stations.",
    f"""
    WITH {_ENDPOINT_CTES},
    live_holds AS (
        SELECT *, CAST(expires_at - $clock AS DECIMAL(20, 6)) AS seconds_left
        FROM $seat_reservation
        WHERE status = 'HELD' AND expires_at > $clock
    )
    SELECT reservation_id, status, created_at, expires_at,
           CAST(seconds_left * 1000000 AS BIGINT) AS time_remaining_us, start_stop_number,
           end_stop_number, profile_id, profile_first_name, profile_last_name, seat_id,
           seat_number, travel_id, travel_train, travel_departure,
           boarding.station_name AS from_station, boarding.station_city AS from_city,
           alighting.station_name AS to_station, alighting.station_city AS to_city
    FROM live_holds
    JOIN $seat USING (seat_id)
    JOIN boarding USING (travel_id, start_stop_number)
    JOIN alighting USING (travel_id, end_stop_number)
    JOIN $passenger_profile USING (profile_id)
    """,
)

SEAT_OCCUPANCY = View(
    "v_seat_occupancy",
    "The live holds, purchases and released reservations of every seat.",
    """
    WITH claims AS (
        SELECT seat_id,
               count_if(status = 'HELD' AND expires_at > $clock) AS live,
               count_if(status = 'PURCHASED') AS bought,
               count_if(status IN ('EXPIRED', 'CANCELLED')) AS released
        FROM $seat_reservation
        GROUP BY seat_id
    )
    SELECT travel_id, travel_train, travel_departure, seat_id, seat_number,
           zeroifnull(live) AS active_holds, zeroifnull(bought) AS purchased_count,
           zeroifnull(released) AS released_count
    FROM $seat LEFT JOIN claims USING (seat_id) JOIN $travel USING (travel_id)
    ORDER BY travel_id, seat_number NULLS LAST, seat_id
    """,
)

USER_SUMMARY = View(
    "v_user_summary",
    "The tickets and paid spending of every passenger, with the details of their account.",
    f"""
    WITH {_PASSENGERS_CTE},
    purchases AS (
        SELECT profile_id, count(*) AS issued,
               count_if(ticket_status = 'PAID') AS paid,
               count_if(ticket_status = 'REFUNDED') AS refunded,
               sum(if(ticket_status = 'PAID', ticket_price, NULL)) AS spent
        FROM $ticket
        GROUP BY profile_id
    )
    SELECT user_id, user_email, user_role, user_balance, user_enabled, user_created_at, profile_id,
           profile_first_name, profile_last_name, zeroifnull(issued) AS total_tickets,
           zeroifnull(paid) AS paid_tickets, zeroifnull(refunded) AS refunded_tickets,
           zeroifnull(spent) AS total_spent
    FROM passengers LEFT JOIN purchases USING (profile_id)
    """,
)

VIEWS = (
    TICKETS_WITH_USERS,
    OPEN_RESERVATIONS,
    TRAVEL_LIST,
    ROUTE_STATIONS,
    SALES_TOTALS,
    USER_ACCOUNTS,
    TRAVEL_SCHEDULE,
    TICKET_DETAILS,
    ACTIVE_RESERVATIONS,
    SEAT_OCCUPANCY,
    USER_SUMMARY,
)
