"""Declared schemas of the input tables. Durations and offsets are whole minutes."""

SNAPSHOT_SCHEMAS = {
    "station": "station_id BIGINT, station_name STRING, station_city STRING",
    "travel": """
        travel_id BIGINT, travel_departure TIMESTAMP_NTZ, travel_duration INT,
        travel_train STRING""",
    "travel_route": """
        travel_id BIGINT, travel_stop_number INT, travel_station_stop_id BIGINT,
        travel_distance INT, travel_price DECIMAL(10,2), arrival_offset INT,
        departure_offset INT""",
    "seat": "seat_id BIGINT, travel_id BIGINT, seat_number INT",
    "user_account": """
        user_id BIGINT, user_email STRING, user_role STRING, user_balance DECIMAL(10,2),
        user_enabled BOOLEAN, user_created_at TIMESTAMP_NTZ""",
    "passenger_profile": """
        profile_id BIGINT, user_id BIGINT, profile_first_name STRING, profile_last_name STRING,
        profile_created_at TIMESTAMP_NTZ""",
    "ticket": """
        ticket_id BIGINT, travel_id BIGINT, profile_id BIGINT, seat_id BIGINT,
        start_stop_number INT, end_stop_number INT, ticket_price DECIMAL(10,2),
        departure_date TIMESTAMP_NTZ, ticket_created_at TIMESTAMP_NTZ, ticket_status STRING""",
    "seat_reservation": """
        reservation_id BIGINT, seat_id BIGINT, profile_id BIGINT, status STRING,
        start_stop_number INT, end_stop_number INT, created_at TIMESTAMP_NTZ,
        expires_at TIMESTAMP_NTZ, ticket_id BIGINT""",
}

INGEST_SCHEMAS = {
    "station_file": "file_id BIGINT, file_name STRING, body STRING",
    "lookup_request": """
        request_id BIGINT, requested_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
        request_kind STRING, from_name STRING, to_name STRING, travel_date DATE,
        user_email STRING, travel_train STRING, seat_id BIGINT, user_id BIGINT""",
    "booking_request": """
        request_id BIGINT, requested_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
        request_kind STRING, seat_id BIGINT, profile_id BIGINT, start_stop_number INT,
        end_stop_number INT, user_id BIGINT, reservation_id BIGINT, hold_request_id BIGINT""",
    "row_change": """
        change_id BIGINT, changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
        target_table STRING, change_kind STRING, batch_id BIGINT, ticket_id BIGINT,
        reservation_id BIGINT, travel_id BIGINT, profile_id BIGINT, seat_id BIGINT,
        start_stop_number INT, end_stop_number INT, price DECIMAL(10,2),
        departure_date TIMESTAMP_NTZ, new_status STRING, expires_at TIMESTAMP_NTZ,
        old_stop_number INT, new_stop_number INT, station_id BIGINT, travel_distance INT,
        arrival_offset INT, departure_offset INT""",
}

SCHEMAS = SNAPSHOT_SCHEMAS | INGEST_SCHEMAS

# The surrogate key of each table that has one.
ID_COLUMNS = {
    "station": "station_id",
    "travel": "travel_id",
    "seat": "seat_id",
    "user_account": "user_id",
    "passenger_profile": "profile_id",
    "ticket": "ticket_id",
    "seat_reservation": "reservation_id",
}

# Columns used for point lookups. Data files are written with a Bloom filter on each.
LOOKUP_COLUMNS = {
    "travel": ["travel_train"],
    "user_account": ["user_email"],
    "passenger_profile": ["user_id"],
    "ticket": ["profile_id"],
    "seat_reservation": ["seat_id"],
}

# The departure date partition column. Child tables inherit it via (parent table, join key).
TRAVEL_DATE = "travel_date"
PARTITION_PARENTS = {
    "travel_route": ("travel", "travel_id"),
    "seat": ("travel", "travel_id"),
    "ticket": ("travel", "travel_id"),
    "seat_reservation": ("seat", "seat_id"),
}
# The travel table and its dependent tables.
TIMETABLE_TABLES = ("travel", *PARTITION_PARENTS)
