"""Traffic analytics, sales analytics and approximate aggregations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railspark.jobs import summaries
from railspark.operators import estimates, sales, traffic, trips
from railspark.queries.inputs import AS_OF, entries, create_store
from railspark.sources.logs import SEARCH
from railspark.sources.snapshot import Snapshot


def hop_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Compare passenger load with seat capacity between consecutive stops of each travel."""
    return traffic.hop_loads(Snapshot.open(spark, folder))


def station_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Count boarding and alighting passengers per station and day."""
    return traffic.station_daily_flow(Snapshot.open(spark, folder))


def section_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate ticket revenue to the track sections each ticket covers."""
    return traffic.section_revenue(Snapshot.open(spark, folder))


def top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best-selling destinations from each station."""
    return traffic.top_destinations(Snapshot.open(spark, folder))


def passenger_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Match each paid ticket to the passenger's connecting ticket."""
    return trips.passenger_transfers(Snapshot.open(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales, refunds and passengers by month and train, with subtotals and grand total."""
    return sales.sales_rollup(Snapshot.open(spark, folder))


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each train's cumulative paid sales by time to departure."""
    return sales.booking_curve(Snapshot.open(spark, folder))


def hold_funnel(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Summarize hold outcomes and time to payment by day."""
    return sales.hold_funnel(Snapshot.open(spark, folder), as_of)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts that buy again in each month after their first paid ticket."""
    return sales.cohort_retention(Snapshot.open(spark, folder))


def approx_station_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and total distinct passengers per boarding station from stored sketches."""
    store = create_store(spark, folder)
    summaries.materialize(store, summaries.PASSENGER_SKETCHES)
    return estimates.approx_station_passengers(
        store.read(summaries.PASSENGER_SKETCHES.table)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of paid ticket prices per train."""
    return estimates.approx_price_quantiles(Snapshot.open(spark, folder))


def approx_top_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 100 most searched origin-destination pairs."""
    return estimates.top_searches(entries(spark, folder, SEARCH))
