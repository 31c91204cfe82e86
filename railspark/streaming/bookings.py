"""Streaming jobs for seat holds and ticket purchases."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from railspark.functions.statuses import is_held
from railspark.jobs.bookings import (
    build_hold_writes,
    assign_reservation_ids,
    build_purchase_writes,
)
from railspark.operators.booking.holds import (
    hold_expiry,
    latest_hold_expiries,
    reserve_with_existing_holds,
)
from railspark.operators.booking.purchases import buy_tickets
from railspark.sources import logs
from railspark.sources.store import Append, Replace, Write
from railspark.streaming.job import EventTimeOrderedJob, BufferedStreamJob


class ReserveSeats(EventTimeOrderedJob):
    """Accepts or rejects seat hold requests.

    The job maintains the `LIVE_HOLDS` state table and evicts a seat once its hold can no longer
    block a request. It scans the reservation table only initially, or after another job changes it.
    """

    name = "reserve_seats"
    kind = logs.HOLD
    LIVE_HOLDS = "live_hold"

    def judge(self, events: DataFrame) -> DataFrame:
        return reserve_with_existing_holds(events, self._live_holds())

    def carry_out(self, decisions: DataFrame, watermark: Column) -> list[Write]:
        outcomes = assign_reservation_ids(self.store, decisions)
        holds = self._live_holds().unionByName(outcomes.select("seat_id", "expires_at"))
        live_holds = latest_hold_expiries(holds.filter(col("expires_at") > watermark))
        return [
            *build_hold_writes(self.store, outcomes),
            Replace(self.LIVE_HOLDS, live_holds),
        ]

    def _live_holds(self) -> DataFrame:
        holds_version, reservations_version = map(
            self.store.last_written, (self.LIVE_HOLDS, "seat_reservation")
        )
        if holds_version and holds_version >= reservations_version:
            return self.store.read(self.LIVE_HOLDS)
        return latest_hold_expiries(
            self.store.read("seat_reservation").filter(is_held())
        )


class BuyTickets(EventTimeOrderedJob):
    """Processes purchases of stored reservations.

    Accounts, tickets and reservations are committed in a single version that the next batch reads.
    """

    name = "buy_tickets"
    kind = logs.BUY_STORED

    def judge(self, events: DataFrame) -> DataFrame:
        return buy_tickets(events, self.store.snapshot())

    def carry_out(self, decisions: DataFrame, watermark: Column) -> list[Write]:
        return build_purchase_writes(self.store, decisions)


class AbandonedHolds(BufferedStreamJob):
    """Reports whether each hold request had a purchase attempt within its ten-minute window.

    A hold is appended to `TABLE` once the watermark has passed its expiry. Late events are not
    counted and are written to `LATE_TABLE`.
    """

    name = "abandoned_holds"
    kind = replace(
        logs.HOLD,
        condition="request_kind = 'HOLD' OR (request_kind = 'BUY' AND hold_request_id IS NOT NULL)",
        arguments=("request_kind", "seat_id", "hold_request_id"),
    )
    TABLE = "hold_follow_up"
    LATE_TABLE = "hold_follow_up_late"

    def decide(
        self, on_time_df: DataFrame, late_df: DataFrame, watermark: Column
    ) -> tuple[list[Write], DataFrame]:
        is_hold = col("request_kind") == "HOLD"
        is_expired = hold_expiry() < watermark
        attempts = on_time_df.filter(~is_hold).select(
            col("hold_request_id").alias("hold_id"),
            col("requested_at").alias("tried_at"),
        )
        in_hold_window = col("tried_at").between(col("requested_at"), hold_expiry())
        expired_holds = on_time_df.filter(is_hold & is_expired)
        attempt_stats = (
            attempts.join(
                expired_holds, (col("request_id") == col("hold_id")) & in_hold_window
            )
            .groupBy("request_id")
            .agg(
                count("*").alias("buy_attempts"),
                F.min("tried_at").alias("first_buy_at"),
            )
        )
        report = (
            expired_holds.select("request_id", "seat_id")
            .join(attempt_stats, "request_id", "left")
            .fillna({"buy_attempts": 0})
            .withColumn("abandoned", col("buy_attempts") == 0)
        )
        if self.store.has(self.LATE_TABLE):
            late_df = late_df.join(
                self.store.read(self.LATE_TABLE), "request_id", "left_anti"
            )
        writes = [Append(self.TABLE, report), Append(self.LATE_TABLE, late_df)]
        return writes, on_time_df.filter(~is_expired)
