"""Data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import audits, disruptions, reseating, trips
from railspark.sources.snapshot import Snapshot


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and orphaned foreign keys."""
    return audits.audit_references(Snapshot.open(spark, folder))


def audit_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Check each route for numbering gaps, duplicate stations and non-monotonic values."""
    return audits.audit_routes(Snapshot.open(spark, folder))


def lookalike_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate stations stored under different spellings."""
    return audits.find_near_duplicate_stations(Snapshot.open(spark, folder))


def outdated_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Find paid tickets that no longer match the timetable, with the email address to notify."""
    return disruptions.find_outdated_tickets(Snapshot.open(spark, folder))


def double_sold_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of purchases for the same seat on overlapping route segments."""
    return audits.find_double_sold_seats(Snapshot.open(spark, folder))


def repack_seat_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Reassign each travel's buyers to as few seats as possible and flag overbooked travels."""
    return reseating.repack_seats(Snapshot.open(spark, folder))


def reconcile_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between purchased reservations and paid tickets."""
    return audits.reconcile_tickets(Snapshot.open(spark, folder))


def audit_fare_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the prices charged on each travel with the fares quoted in search results."""
    return audits.compute_fare_discrepancies(Snapshot.open(spark, folder))


def overlapping_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find paid tickets for the same passenger that overlap in time."""
    return trips.overlapping_trips(Snapshot.open(spark, folder))
