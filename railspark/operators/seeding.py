"""Sample data generators. Output is deterministic for a given seed, regardless of partitioning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from railspark.functions.draws import KeyedRandom
from railspark.functions.money import MONEY, purchase_price
from railspark.functions.statuses import is_held
from railspark.functions.times import timestamp_ntz_lit, add_minutes
from railspark.functions.verdicts import first_failure, if_accepted
from railspark.operators.booking.balances import debit_balances
from railspark.operators.booking.holds import hold_expiry, latest_hold_expiries
from railspark.operators.rules.tickets import route_rules, with_route_facts
from railspark.operators.stops import SEGMENT_COLUMNS, boarding_time
from railspark.plans.joins import hint_shuffle_if_large, prepare_for_skew_join
from railspark.plans.numbering import number_rows
from railspark.sources.snapshot import Snapshot

# Sample timetable parameters. Ranges are inclusive.
NUM_TRAVELS = 250
TRAIN_PREFIXES = ("IC 31", "EIC ", "EIP ")
DURATION_MINUTES_RANGE = (60, 240)
STOPS_PER_TRAVEL = 7
MINUTES_BETWEEN_STOPS = 15
MINUTES_AT_STOP = 5
STOP_DISTANCE_KM_RANGE = (20, 499)
STOP_PRICE_RANGE = (20, 220)
SEATS_PER_TRAVEL = 92

# Sample account parameters.
NUM_ACCOUNTS = 500
BALANCE_RANGE = (0, 1000)
NAME_DRAWS = 3
FIRST_NAMES = ("Alex", "Robin", "Sam")
LAST_NAMES = ("Archer", "Brook", "Carter")


def generate_travels(
    spark: SparkSession, count: int, as_of: datetime, seed: int
) -> DataFrame:
    """Generate travels with IDs 1 to `count`, departing at hourly intervals after `as_of`."""
    rng = KeyedRandom(seed, "id")
    return spark.range(1, count + 1).select(
        col("id").alias("travel_id"),
        add_minutes(timestamp_ntz_lit(as_of), col("id") * 60).alias("travel_departure"),
        rng.between("duration", *DURATION_MINUTES_RANGE)
        .cast("int")
        .alias("travel_duration"),
        concat(rng.choice("train", TRAIN_PREFIXES), "id").alias("travel_train"),
    )


def generate_routes(
    travels: DataFrame,
    stations: DataFrame,
    seed: int,
    num_stops: int = STOPS_PER_TRAVEL,
) -> DataFrame:
    """Generate a route per travel with `num_stops` distinct stations, or all if there are fewer.

    Stations are sampled by index to avoid a cross join, so the cost is linear in the number of
    travels plus stations. Distances and prices are sampled independently for each stop.
    """
    indexed_stations = number_rows(
        stations.select("station_id"), ["station_id"], "place", first=0
    )
    indices = _sample_distinct_indices(
        KeyedRandom(seed, "travel_id"), num_stops, indexed_stations.count()
    )
    rng = KeyedRandom(seed, "travel_id", "earlier_stops")
    arrival_offset = col("earlier_stops") * MINUTES_BETWEEN_STOPS
    return (
        travels.select("travel_id", posexplode(indices).alias("earlier_stops", "place"))
        .join(indexed_stations, "place", "left")
        .select(
            "travel_id",
            (col("earlier_stops") + 1).alias("travel_stop_number"),
            col("station_id").alias("travel_station_stop_id"),
            rng.between("distance", *STOP_DISTANCE_KM_RANGE)
            .cast("int")
            .alias("travel_distance"),
            rng.money("price", *STOP_PRICE_RANGE).alias("travel_price"),
            arrival_offset.alias("arrival_offset"),
            (arrival_offset + MINUTES_AT_STOP).alias("departure_offset"),
        )
    )


def _sample_distinct_indices(
    rng: KeyedRandom, sample_size: int, num_items: int
) -> Column:
    """Sample indices without replacement by offsetting each draw past those already selected."""

    def append_index(selected: Column, draw: Column) -> Column:
        index = aggregate(
            sort_array(selected), draw, lambda acc, x: acc + (x <= acc).cast("bigint")
        )
        return concat(selected, array(index))

    draws = [
        rng.between(f"station {n}", 0, num_items - 1 - n)
        for n in range(min(sample_size, num_items))
    ]
    array_type = "array<bigint>"
    return aggregate(
        array(*draws).cast(array_type), array().cast(array_type), append_index
    )


def generate_seats(
    travels: DataFrame, seats_per_travel: int = SEATS_PER_TRAVEL
) -> DataFrame:
    """Generate seats numbered 1 to `seats_per_travel` for each travel."""
    seat_numbers = explode(sequence(lit(1), lit(seats_per_travel), lit(1)))
    return travels.select("travel_id", seat_numbers.alias("seat_number")).select(
        ((col("travel_id") - 1) * seats_per_travel + col("seat_number")).alias(
            "seat_id"
        ),
        "travel_id",
        "seat_number",
    )


def generate_users(
    spark: SparkSession, count: int, as_of: datetime, seed: int, first_id: int = 1
) -> DataFrame:
    """Generate `count` enabled accounts with numbered emails and random balances, an hour apart."""
    user_id = col("id") + (first_id - 1)
    return spark.range(1, count + 1).select(
        user_id.alias("user_id"),
        concat(lit("user"), user_id, lit("@example.org")).alias("user_email"),
        lit("USER").alias("user_role"),
        KeyedRandom(seed, "id").money("balance", *BALANCE_RANGE).alias("user_balance"),
        lit(True).alias("user_enabled"),
        add_minutes(timestamp_ntz_lit(as_of), col("id") * 60).alias("user_created_at"),
    )


def generate_profiles(
    accounts: DataFrame, as_of: datetime, seed: int, first_id: int = 1
) -> DataFrame:
    """Generate one to three passenger profiles per account, one for each distinct sampled name."""
    rng = KeyedRandom(seed, "user_id")
    names = [
        struct(
            rng.choice(f"first name {n}", FIRST_NAMES).alias("profile_first_name"),
            rng.choice(f"last name {n}", LAST_NAMES).alias("profile_last_name"),
        )
        for n in range(NAME_DRAWS)
    ]
    profiles = accounts.select("user_id", inline(array_distinct(array(*names))))
    return number_rows(profiles, profiles.columns, "profile_id", first_id).select(
        "profile_id",
        *profiles.columns,
        add_minutes(timestamp_ntz_lit(as_of), 60).alias("profile_created_at"),
    )


def assign_seats(snapshot: Snapshot, as_of: datetime, seed: int) -> DataFrame:
    """Attempt to book a random seat and segment for every passenger without a ticket.

    Bookings are processed at `as_of` in `profile_id` order. Each is either purchased immediately
    or discarded, so bookings never block each other's seats and contend only for account balance.
    The output includes both the hold and the purchase result columns.
    """
    as_of_ts = timestamp_ntz_lit(as_of)
    holds = latest_hold_expiries(
        snapshot.seat_reservation.filter(is_held() & (col("expires_at") > as_of_ts))
    )
    requests = _sample_trips(snapshot, seed).join(
        prepare_for_skew_join(holds), "seat_id", "left"
    )
    rejection_reason = first_failure(
        SEAT_HELD=col("expires_at").isNotNull(), **route_rules(as_of_ts)
    )
    priced_requests = with_route_facts(requests, snapshot).select(
        "profile_id",
        "user_id",
        "seat_id",
        *SEGMENT_COLUMNS,
        as_of_ts.alias("requested_at"),
        boarding_time().alias("departure_date"),
        purchase_price().alias("price"),
        rejection_reason.alias("reason"),
    )
    booking_columns = {
        "ticket_price": if_accepted(col("price").cast(MONEY)),
        "expires_at": hold_expiry(),
    }
    return (
        debit_balances(priced_requests, snapshot, ["profile_id"])
        .withColumns(booking_columns)
        .drop("price")
    )


def _sample_trips(snapshot: Snapshot, seed: int) -> DataFrame:
    """Sample a travel, seat and forward segment for every passenger without a ticket."""
    seats = number_rows(
        snapshot.seat.select("travel_id", "seat_id").dropna(),
        ["travel_id", "seat_id"],
        "seat_place",
    )
    seat_ranges = seats.groupBy("travel_id").agg(
        F.min("seat_place").alias("first_seat"), F.max("seat_place").alias("last_seat")
    )
    bookable_travels = (
        snapshot.travel_route.groupBy("travel_id")
        .agg(
            F.count("*").alias("stops"), F.max("travel_stop_number").alias("last_stop")
        )
        .filter((col("stops") >= 2) & (col("last_stop") >= 2))
        .join(hint_shuffle_if_large(snapshot.travel.select("travel_id")), "travel_id")
        .join(seat_ranges, "travel_id")
    )
    bookable_travels = number_rows(bookable_travels, ["travel_id"], "travel_place")

    rng = KeyedRandom(seed, "profile_id")
    last_stop = col("last_stop")
    start_stop = rng.between("start", 1, last_stop - 1)
    ticket_holders = snapshot.ticket.select("profile_id").distinct()
    return (
        snapshot.passenger_profile.join(ticket_holders, "profile_id", "left_anti")
        .withColumn(
            "travel_place", rng.between("travel", 1, max(bookable_travels.count(), 1))
        )
        .join(hint_shuffle_if_large(bookable_travels), "travel_place")
        .select(
            "profile_id",
            "user_id",
            rng.between("seat", col("first_seat"), col("last_seat")).alias(
                "seat_place"
            ),
            start_stop.cast("int").alias("start_stop_number"),
            rng.between("end", start_stop + 1, last_stop)
            .cast("int")
            .alias("end_stop_number"),
        )
        .join(hint_shuffle_if_large(seats), "seat_place")
    )
