"""Batch evaluation of a lookup log using the SQL functions in the current database.

Each function is called in a lateral join with the log's distinct arguments. Catalyst inlines its
body and turns the arguments into join keys, so tables are scanned per function rather than per
call, and an account requested a million times is looked up only once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from railspark.functions.money import MONEY_TOTAL
from railspark.functions.verdicts import if_accepted, is_accepted
from railspark.operators.search import check_searches
from railspark.plans.checkpoints import pin
from railspark.plans.joins import prepare_for_skew_join
from railspark.sources import logs

# (event type, SQL function name, price column) for each table-valued lookup.
TABLE_LOOKUPS = (
    (logs.USER_TICKETS, "get_user_tickets", "ticket_price"),
    (logs.PAID_TICKETS, "find_paid_tickets_by_user_id", "ticket_price"),
    (logs.TRAIN_TRAVELS, "get_travels_by_train", None),
    (logs.SEAT_RESERVATIONS, "get_seat_reservations", None),
)


def summarize_answers(log: DataFrame) -> DataFrame:
    """Return the result row count and totals for each distinct request of a known type.

    `row_count` is the number of result rows, or null for an invalid search. `amount` is a
    balance or the sum of ticket prices, and `available_seats` is summed over a search's trains.
    """
    requests = pin(log.distinct())
    summaries = [_summarize_table_lookup(requests, *lookup) for lookup in TABLE_LOOKUPS]
    return reduce(
        DataFrame.union,
        [*summaries, _summarize_balances(requests), _summarize_searches(requests)],
    )


def _summarize_table_lookup(
    requests: DataFrame,
    event_type: logs.EventType,
    function_name: str,
    price_col: str | None,
) -> DataFrame:
    lookups, (key,) = requests.filter(event_type.condition), event_type.arguments
    totals = requests.sparkSession.sql(
        f"""
        SELECT asked.{key}, count(*) AS found, sum({price_col or "NULL"}) AS total
        FROM {{keys}} asked, LATERAL {function_name}(asked.{key})
        GROUP BY asked.{key}
        """,
        keys=lookups.select(key).dropna().distinct(),
    )
    results = lookups.join(prepare_for_skew_join(totals), key, "left")
    return _select_summary(results, zeroifnull("found"), amount=col("total"))


def _summarize_balances(requests: DataFrame) -> DataFrame:
    lookups = requests.filter(logs.USER_BALANCE.condition)
    emails = lookups.select("user_email").dropna().distinct()
    balances = emails.withColumn("balance", expr("get_user_balance(user_email)"))
    results = lookups.join(prepare_for_skew_join(balances), "user_email", "left")
    return _select_summary(results, lit(1), amount=col("balance"))


def _summarize_searches(requests: DataFrame) -> DataFrame:
    """Summarize searches. Only valid ones reach the SQL function, which raises on invalid input."""
    searches = check_searches(requests.filter(logs.SEARCH.condition))
    trip_cols = [*logs.SEARCH.arguments]
    trips = (
        searches.filter(is_accepted())
        .groupBy(trip_cols)
        .agg(F.min("requested_at").alias("as_of"))
    )
    totals = requests.sparkSession.sql(
        """
        SELECT from_name, to_name, travel_date, count(*) AS found, sum(available_seats) AS seats
        FROM {trips}, LATERAL fn_find_connections(from_name, to_name, travel_date, as_of)
        GROUP BY from_name, to_name, travel_date
        """,
        trips=pin(trips),
    )
    row_count, seats = (
        if_accepted(zeroifnull(column)) for column in ("found", "seats")
    )
    return _select_summary(
        searches.join(prepare_for_skew_join(totals), trip_cols, "left"),
        row_count,
        seats=seats,
    )


def _select_summary(
    results: DataFrame,
    row_count: Column,
    amount: Column | None = None,
    seats: Column | None = None,
) -> DataFrame:
    return results.select(
        "request_id",
        "request_kind",
        row_count.cast("bigint").alias("row_count"),
        lit(amount).cast(MONEY_TOTAL).alias("amount"),
        lit(seats).cast("bigint").alias("available_seats"),
    )
