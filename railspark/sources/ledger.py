"""Track which events a store has processed and their outcomes, making processing idempotent.

Outcomes are committed in the same version as the changes they cause. An event in the ledger has
therefore already been applied, and every job skips it: in a rerun, after a restart, or when it is
redelivered in a later log. Batch and streaming jobs share the same ledgers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from railspark.functions.verdicts import is_accepted
from railspark.sources.logs import EventType
from railspark.sources.store import Append, Store


class Ledger:
    """Outcomes for one event type: `<kind>_accepted` and the quarantine table `<kind>_rejected`."""

    def __init__(self, store: Store, kind: EventType):
        self._store = store
        self._kind = kind
        self.accepted_table = f"{kind.name}_accepted"
        self.rejected_table = f"{kind.name}_rejected"

    @property
    def started(self) -> bool:
        return self._store.has(self.accepted_table)

    def accepted(self) -> DataFrame:
        return self._store.read(self.accepted_table)

    def rejected(self) -> DataFrame:
        return self._store.read(self.rejected_table)

    def outcomes(self) -> DataFrame:
        return self.accepted().unionByName(self.rejected())

    def undecided(self, events: DataFrame) -> DataFrame:
        """Return the events that have no recorded outcome."""
        if not self.started:
            return events
        # Duplicates of an event share its `received_at`, so files of older outcomes can be skipped.
        is_recent = col("received_at") >= events.agg(F.min("received_at")).scalar()
        return events.join(
            self.outcomes().filter(is_recent), self._kind.log.id_column, "left_anti"
        )

    def pending(self, log: DataFrame) -> DataFrame:
        """Return the deduplicated events in `log` that have no recorded outcome."""
        return self.undecided(self._kind.entries(log))

    def record(self, outcomes: DataFrame) -> list[Append]:
        """Build the appends that route outcomes to the accepted or rejected table by `reason`."""
        return [
            Append(self.accepted_table, outcomes.filter(is_accepted())),
            Append(self.rejected_table, outcomes.filter(~is_accepted())),
        ]
