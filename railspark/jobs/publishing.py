"""Catalog registration of the views, lookup functions and search function for SQL users."""

from datetime import datetime

from pyspark.sql import SparkSession

from railspark.operators.views import VIEWS
from railspark.sources.catalog import (
    catalog_name,
    register_partitioned_view,
    register_function,
    register_table,
    register_view,
)
from railspark.sources.files import Folder
from railspark.sources.schemas import (
    PARTITION_PARENTS,
    SNAPSHOT_SCHEMAS,
    TIMETABLE_TABLES,
)
from railspark.sources.snapshot import Snapshot, table_path
from railspark.sources.store import Store
from railspark.sources.stored_table import fields_of

# (signature, description, body) for each single-key lookup.
LOOKUP_FUNCTIONS = (
    (
        "get_user_tickets(email STRING) RETURNS TABLE",
        "The tickets of all passengers of the accounts with this email.",
        """
        SELECT ticket_id, departure_date, ticket_price, ticket_status
        FROM shop_user_account
        JOIN shop_passenger_profile USING (user_id)
        JOIN shop_ticket USING (profile_id)
        WHERE user_email = email
        """,
    ),
    (
        "get_travels_by_train(train STRING) RETURNS TABLE",
        "All runs of the train with this name.",
        """
        SELECT travel_id, travel_departure, travel_duration, travel_train
        FROM shop_travel WHERE travel_train = train
        """,
    ),
    (
        "get_seat_reservations(seat BIGINT) RETURNS TABLE",
        "The reservations of this seat, in any status.",
        """
        SELECT reservation_id, profile_id, status, start_stop_number, end_stop_number, created_at,
               expires_at
        FROM shop_seat_reservation WHERE seat_id = seat
        """,
    ),
    (
        "get_user_balance(email STRING) RETURNS DECIMAL(10, 2)",
        "The balance of the first account with this email, or null if there is none.",
        "SELECT min_by(user_balance, user_id) FROM shop_user_account WHERE user_email = email",
    ),
    (
        "find_paid_tickets_by_user_id(account BIGINT) RETURNS TABLE",
        "The paid tickets of this account, in order of departure.",
        """
        SELECT ticket.*
        FROM shop_ticket ticket JOIN shop_passenger_profile USING (profile_id)
        WHERE user_id = account AND ticket_status = 'PAID'
        ORDER BY departure_date NULLS LAST, ticket_id
        """,
    ),
)

# Dynamic partition pruning requires a comparison on the other side of the join. A predicate on the
# argument itself would be pulled out of the function, so filter an exploded copy instead.
_SEARCH_DATE_CTE = """
    searched AS (
        SELECT day FROM (SELECT travel_date AS day, explode(array(travel_date)) AS copy)
        WHERE copy BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
    )"""


def _search_date_subquery(table: str) -> str:
    """Build a subquery for a table's rows on the search date, pruning other date partitions.

    The subquery depends only on the date, so a search over a table of arguments reads these rows
    once per distinct date rather than once per call.
    """
    return f"(SELECT dated.* FROM dated_{table} dated JOIN searched ON dated.travel_date = day)"


# For a table of arguments, this starts from the distinct requested trips and joins only the
# matching stops. Catalyst adds the date to every join and grouping key.
_SEARCH_LEGS_CTE = f"""
    asked AS (SELECT lower(from_name) AS from_key, lower(to_name) AS to_key, travel_date AS day),
    stops AS (
        SELECT travel_id, travel_station_stop_id AS station_id,
               struct(travel_stop_number AS number, travel_price AS price, arrival_offset) AS stop
        FROM {_search_date_subquery("travel_route")}
    ),
    served AS (
        SELECT station_id, station_name, calls
        FROM (SELECT station_id, count(*) AS calls FROM stops GROUP BY station_id)
        JOIN shop_station USING (station_id)
    ),
    -- A trip is followed from the end at which fewer trains call, so rarely from a hub.
    ends AS (
        SELECT day, origin.station_name AS from_station, origin.station_id AS from_id,
               target.station_name AS to_station, target.station_id AS to_id,
               origin.calls <= target.calls AS forward
        FROM asked
        JOIN served origin ON lower(origin.station_name) = from_key
        JOIN served target ON lower(target.station_name) = to_key
        WHERE from_key != to_key
    ),
    legs AS (
        SELECT day, near.travel_id, from_station, to_station,
               if(forward, near.stop, far.stop) AS boarding,
               if(forward, far.stop, near.stop) AS alighting
        FROM ends
        JOIN stops near ON near.station_id = if(forward, from_id, to_id)
        JOIN stops far ON far.station_id = if(forward, to_id, from_id)
            AND far.travel_id = near.travel_id
    )"""

# Each travel with its seat occupancy summary, as in `operators.availability`. The `shape` with a
# null start holds the total seat count.
_RUNS_CTE = f"""
    seats_and_claims AS (
        SELECT seat_id, NULL AS travel_id, start_stop_number AS start,
               max(end_stop_number) AS finish
        FROM {_search_date_subquery("seat_reservation")}
        WHERE status IN ('HELD', 'PURCHASED') AND start_stop_number IS NOT NULL
        GROUP BY seat_id, start_stop_number
        UNION ALL
        SELECT seat_id, travel_id, NULL, NULL FROM {_search_date_subquery("seat")}
    ),
    shapes AS (
        SELECT travel_id, struct(start, finish, earlier_finish, count(*) AS seats) AS shape
        FROM (
            SELECT coalesce(travel_id, max(travel_id) OVER earlier) AS travel_id, start, finish,
                   max(finish) OVER earlier AS earlier_finish
            FROM seats_and_claims
            WINDOW earlier AS (
                PARTITION BY seat_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )
        )
        GROUP BY travel_id, start, finish, earlier_finish
    ),
    runs AS (
        SELECT travel_id, any_value(run, true) AS run, collect_list(shape) AS shapes
        FROM (
            SELECT travel_id, struct(travel_train, travel_departure, travel_duration) AS run,
                   NULL AS shape
            FROM {_search_date_subquery("travel")}
            UNION ALL
            SELECT travel_id, NULL, shape FROM shapes
        )
        GROUP BY travel_id
    )"""

_TRAINS_CTE = """
    trains AS (
        SELECT travel_id, run.travel_train, run.travel_departure,
               run.travel_departure + make_dt_interval(
                   0, 0, coalesce(alighting.arrival_offset, run.travel_duration)
               ) AS arrival_datetime,
               run.travel_duration, from_station, to_station, boarding.number AS start_stop,
               alighting.number AS end_stop,
               CAST(alighting.price - boarding.price AS DECIMAL(10, 2)) AS price,
               CAST(aggregate(shapes, 0L, (free, shape) -> CASE
                   WHEN shape.start IS NULL THEN free + shape.seats
                   WHEN shape.earlier_finish > boarding.number THEN free
                   WHEN shape.start < alighting.number AND shape.finish > boarding.number
                       THEN free - shape.seats
                   ELSE free
               END) AS INT) AS available_seats
        FROM legs JOIN runs USING (travel_id)
        WHERE boarding.number < alighting.number AND CAST(run.travel_departure AS DATE) = day
    )"""

# Each call aggregates to one row even if no trains match, so validation cannot be optimized away.
# A union with the validation error would make every table's rows depend on all the arguments.
SEARCH_FUNCTION = (
    """fn_find_connections(
        from_name STRING, to_name STRING, travel_date DATE,
        as_of TIMESTAMP_NTZ DEFAULT localtimestamp()
    ) RETURNS TABLE""",
    "The direct trains between two stations on a date, with fare and free seats.",
    f"""
    WITH {_SEARCH_DATE_CTE}, {_SEARCH_LEGS_CTE}, {_RUNS_CTE}, {_TRAINS_CTE},
    answer AS (SELECT collect_list(struct(*)) AS trains FROM trains),
    refusal AS (
        SELECT CASE
            WHEN coalesce(trim(from_name), '') = '' THEN 'FROM_BLANK'
            WHEN coalesce(trim(to_name), '') = '' THEN 'TO_BLANK'
            WHEN lower(from_name) = lower(to_name) THEN 'SAME_STATION'
            WHEN travel_date IS NULL THEN 'DATE_NULL'
            WHEN travel_date < CAST(as_of AS DATE) THEN 'DATE_PAST'
        END AS reason
    )
    SELECT inline(if(reason IS NULL, trains, raise_error('invalid search: ' || reason)))
    FROM refusal, answer
    ORDER BY travel_departure, start_stop, travel_id, end_stop
    """,
)


def publish_views(
    spark: SparkSession, source: str | Store, as_of: datetime | None = None
) -> None:
    """Create or replace the catalog views over a snapshot folder or a store.

    The views are not materialized. Without `as_of`, hold expiry is evaluated at query time.
    """
    _publish_tables(spark, source)
    for view in VIEWS:
        register_view(spark, view.name, view.sql(catalog_name, as_of), view.description)


def register_views(snapshot: Snapshot, as_of: datetime | None = None) -> None:
    """Register session-scoped temporary views over any snapshot, such as a store's latest."""
    for view in VIEWS:
        view.rows(snapshot, as_of).createOrReplaceTempView(view.name)


def publish_lookups(spark: SparkSession, source: str | Store) -> None:
    """Create or replace the lookup and search SQL functions.

    If `source` is a store, their results reflect every committed write.
    """
    _publish_tables(spark, source)
    for signature, description, body in (*LOOKUP_FUNCTIONS, SEARCH_FUNCTION):
        register_function(spark, signature, body, description)


def _publish_tables(spark: SparkSession, source: str | Store) -> None:
    """Register each table as `shop_<table>`, and timetable tables also as `dated_<table>`."""
    if isinstance(source, Store):
        source.register_shop()
    else:
        _publish_snapshot(spark, Folder(spark, source).uri)
    for table in TIMETABLE_TABLES:
        description = (
            f"The {table} table with the date on which each row's travel leaves."
        )
        register_view(spark, f"dated_{table}", _dated_rows_sql(table), description)


def _publish_snapshot(spark: SparkSession, folder: str) -> None:
    for table, schema in SNAPSHOT_SCHEMAS.items():
        description = f"The {table} table of the ticket shop's snapshot."
        register_table(
            spark, catalog_name(table), schema, table_path(folder, table), description
        )
    for table in TIMETABLE_TABLES:
        null_date_sql = (
            f"SELECT *, CAST(NULL AS DATE) AS travel_date FROM {catalog_name(table)}"
        )
        register_partitioned_view(spark, table, null_date_sql, database=None)


def _dated_rows_sql(table: str) -> str:
    """Build a query that uses each row's partition date, deriving it only where it is null."""
    if table in PARTITION_PARENTS:
        parent_table, join_key = PARTITION_PARENTS[table]
        date_expr = "owner.travel_date"
        join_clause = f"LEFT JOIN dated_{parent_table} owner USING ({join_key})"
    else:
        date_expr = "CAST(travel_departure AS DATE)"
        join_clause = ""
    columns = ", ".join(
        f"loose.{name}" for name in fields_of(SNAPSHOT_SCHEMAS[table]).names
    )
    return f"""
        WITH filed AS (SELECT * FROM filed_{table})
        SELECT * FROM filed WHERE travel_date IS NOT NULL
        UNION ALL
        SELECT {columns}, {date_expr} FROM filed loose {join_clause} WHERE loose.travel_date IS NULL
    """
