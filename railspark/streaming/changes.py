"""Streaming jobs for direct changes: ticket inserts and reservation status updates."""

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame

from railspark.jobs.changes import build_status_change_writes
from railspark.operators.rules.reservations import check_status_changes
from railspark.operators.rules.tickets import check_tickets
from railspark.plans.checkpoints import pin
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.store import Write
from railspark.streaming.job import EventTimeOrderedJob, StreamJob


class CheckTickets(StreamJob):
    """Routes incoming tickets to an accepted or a rejected table, without issuing them.

    Tickets are validated independently, so no buffering is needed. The ledger deduplicates them
    however late they arrive, which streaming state could do only by retaining every id forever.
    """

    name = "check_tickets"
    kind = replace(logs.TICKET_INSERT, name="incoming_ticket")
    reads = kind.log.table

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.store, self.kind)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.kind.rows(stream)

    def apply(self, batch_df: DataFrame, marks: dict[str, Any]) -> None:
        tickets = self.ledger.undecided(batch_df.distinct())
        decisions = pin(check_tickets(tickets, self.store.snapshot()))
        self.store.publish(*self.ledger.record(decisions), marks=marks)


class StatusChanges(EventTimeOrderedJob):
    """Validates reservation status changes and keeps the reservation table up to date."""

    name = "status_changes"
    kind = logs.STATUS_CHANGE

    def judge(self, events: DataFrame) -> DataFrame:
        return check_status_changes(events, self.store.snapshot())

    def carry_out(self, decisions: DataFrame, watermark: Column) -> list[Write]:
        return build_status_change_writes(self.store, decisions)
