"""Batch processing of logged searches into result tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from railspark.functions.verdicts import if_accepted
from railspark.jobs.scope import batch_job
from railspark.operators.search import check_searches, connect_trips, valid_trips
from railspark.plans.checkpoints import pin_and_measure
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.schemas import TRAVEL_DATE
from railspark.sources.store import Append, Store

CONNECTIONS = "connection"


@batch_job
def answer_searches(store: Store, lookups: DataFrame) -> None:
    """Append direct trains for new searches to `CONNECTIONS` and record invalid ones as rejected.

    In a date-partitioned store, partitions outside the searched date range are pruned. Rows with a
    null date are still read, since their travel may have been added later.
    """
    ledger = Ledger(store, logs.SEARCH)
    search_date = if_accepted("travel_date")
    searches, date_range = pin_and_measure(
        check_searches(ledger.pending(lookups)),
        first=F.min(search_date),
        last=F.max(search_date),
    )
    partition_filter = col(TRAVEL_DATE).between(
        date_range["first"], date_range["last"]
    ) | isnull(TRAVEL_DATE)
    connections = connect_trips(
        valid_trips(searches), store.snapshot(partitions=partition_filter)
    )
    store.publish(Append(CONNECTIONS, connections), *ledger.record(searches))
