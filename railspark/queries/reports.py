"""Listings, operational views, rankings and revenue summaries."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, desc_nulls_first, lit

from railspark.jobs import publishing, summaries
from railspark.operators import rankings, revenue, views
from railspark.queries.inputs import AS_OF, create_store
from railspark.sources.snapshot import Snapshot, read_table


def tickets_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket with its passenger and paying account."""
    return views.TICKETS_WITH_USERS.rows(Snapshot.open(spark, folder))


def open_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Return held and purchased reservations, including holds past their expiry time."""
    return views.OPEN_RESERVATIONS.rows(Snapshot.open(spark, folder))


def travel_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return each travel with its train, departure and duration."""
    return views.TRAVEL_LIST.rows(Snapshot.open(spark, folder))


def route_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route stop with its station, distance and price."""
    return views.ROUTE_STATIONS.rows(Snapshot.open(spark, folder))


def sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total price of all tickets."""
    return views.SALES_TOTALS.rows(Snapshot.open(spark, folder))


def user_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account with its email, balance and role."""
    return views.USER_ACCOUNTS.rows(Snapshot.open(spark, folder))


def travel_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timetable with arrival and departure times at each stop."""
    return views.TRAVEL_SCHEDULE.rows(Snapshot.open(spark, folder))


def ticket_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket with its passenger, account, train, origin, destination and seat."""
    return views.TICKET_DETAILS.rows(Snapshot.open(spark, folder))


def active_reservations(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return holds awaiting payment, with the time remaining until each expires."""
    return views.ACTIVE_RESERVATIONS.rows(Snapshot.open(spark, folder), as_of)


def seat_occupancy(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize active holds, purchases and released reservations per seat."""
    return views.SEAT_OCCUPANCY.rows(Snapshot.open(spark, folder), as_of)


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize tickets and paid spending per passenger, with account details."""
    return views.USER_SUMMARY.rows(Snapshot.open(spark, folder))


def publish_views(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the views in the catalog, and list them with their descriptions and row counts."""
    publishing.publish_views(spark, folder, as_of)
    counts = (
        spark.table(view.name).agg(
            lit(view.name).alias("view_name"),
            lit(spark.catalog.getTable(view.name).description).alias("description"),
            count("*").alias("row_count"),
        )
        for view in views.VIEWS
    )
    return reduce(DataFrame.union, counts)


def sales_by_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Rank travels by total revenue across all tickets."""
    return rankings.sales_by_travel(Snapshot.open(spark, folder))


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all purchases with their account, passenger and train, ordered by departure."""
    return rankings.purchase_history(Snapshot.open(spark, folder))


def above_average_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Return passengers who spent more than the average passenger."""
    return rankings.above_average_spenders(Snapshot.open(spark, folder))


def station_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stations by number of train stops."""
    return rankings.station_popularity(Snapshot.open(spark, folder))


def train_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count seats and reservations per train name."""
    return rankings.train_occupancy(Snapshot.open(spark, folder))


def profile_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Rank passengers by the total price of their tickets."""
    return rankings.profile_spending(Snapshot.open(spark, folder))


def travel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute paid sales and price statistics per travel without materializing the result."""
    return _order_by_departure_desc(
        revenue.travel_revenue(Snapshot.open(spark, folder))
    )


def popular_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Compute paid sales per station pair without materializing the result."""
    return _order_by_tickets_sold_desc(
        revenue.popular_connections(Snapshot.open(spark, folder))
    )


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly sales, refunds and passengers without materializing the result."""
    return _order_by_month_desc(revenue.monthly_sales(Snapshot.open(spark, folder)))


def materialize_travel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return paid sales per travel, latest departure first."""
    return _order_by_departure_desc(
        _materialize_summary(spark, folder, summaries.TRAVEL_REVENUE)
    )


def materialize_popular_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return paid sales per station pair, best-selling first."""
    return _order_by_tickets_sold_desc(
        _materialize_summary(spark, folder, summaries.POPULAR_CONNECTIONS)
    )


def materialize_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize and return monthly sales, refunds and passengers, latest month first."""
    return _order_by_month_desc(
        _materialize_summary(spark, folder, summaries.MONTHLY_SALES)
    )


def refresh_travel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize revenue per travel, then refresh it incrementally from logged ticket changes."""
    store = create_store(spark, folder)
    summaries.refresh_travel_revenue(store, read_table(spark, folder, "row_change"))
    return store.read(summaries.TRAVEL_REVENUE.table).drop(
        "travel_train", "travel_departure"
    )


def _materialize_summary(
    spark: SparkSession, folder: str, summary: summaries.Summary
) -> DataFrame:
    store = create_store(spark, folder)
    summaries.materialize(store, summary)
    return store.read(summary.table)


def _order_by_departure_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(desc_nulls_first("travel_departure"), "travel_id")


def _order_by_tickets_sold_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(desc("tickets_sold"), "from_station", "to_station")


def _order_by_month_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(desc_nulls_first("sale_month"))
