"""Queries that backfill a streaming job from a folder's input tables and return its output."""

import logging
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from railspark.functions.money import total_or_zero
from railspark.queries.inputs import create_store
from railspark.sources.snapshot import read_table
from railspark.streaming.backfill import backfill
from railspark.streaming.bookings import AbandonedHolds, BuyTickets, ReserveSeats
from railspark.streaming.changes import CheckTickets, StatusChanges
from railspark.streaming.job import StreamJob
from railspark.streaming.statistics import MonthlySales, SearchDemand

logger = logging.getLogger(__name__)

Job = TypeVar("Job", bound=StreamJob)


def stream_check_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Validate tickets as they arrive and return the result for each."""
    job = _run_backfill(CheckTickets, spark, folder)
    return job.ledger.outcomes().select("change_id", "travel_id", "reason")


def stream_reserve_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Process hold requests as they arrive and return the outcome of each."""
    job = _run_backfill(ReserveSeats, spark, folder)
    return job.ledger.outcomes().select("request_id", "seat_id", "reason", "expires_at")


def stream_buy_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Process purchases as they arrive; return each account's ticket count, spend and balance."""
    job = _run_backfill(BuyTickets, spark, folder)
    sales = job.ledger.accepted()
    user_totals = sales.groupBy("user_id").agg(
        count("*").alias("tickets"), F.sum("ticket_price").alias("spent")
    )
    accounts = job.store.read("user_account")
    return accounts.join(user_totals, "user_id", "left").select(
        "user_id",
        zeroifnull("tickets").alias("tickets_bought"),
        total_or_zero("spent").alias("amount_spent"),
        "user_balance",
    )


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Validate reservation status changes as they arrive and return the result for each."""
    outcomes = _run_backfill(StatusChanges, spark, folder).ledger.outcomes()
    return outcomes.select(
        "change_id", "reservation_id", "old_status", "new_status", "reason"
    )


def stream_abandoned_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each hold request had a payment attempt within ten minutes."""
    job = _run_backfill(AbandonedHolds, spark, folder)
    return job.store.read(job.TABLE)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales statistics, updated incrementally as tickets arrive."""
    return _run_backfill(
        MonthlySales, spark, folder, time="ticket_created_at"
    ).statistics()


def stream_search_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming searches per origin over a one-hour sliding window."""
    job = _run_backfill(SearchDemand, spark, folder)
    if late_count := job.late_searches():
        logger.warning("%d searches came too late to be counted", late_count)
    return job.store.read(job.TABLE)


def _run_backfill(
    job_type: type[Job], spark: SparkSession, folder: str, time: str = "received_at"
) -> Job:
    job = job_type(create_store(spark, folder))
    backfill(job, read_table(spark, folder, job.reads), time)
    return job
