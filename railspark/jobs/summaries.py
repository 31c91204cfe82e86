"""Materialized summary tables.

Each summary is range-partitioned and sorted by its lookup columns. Parquet stores min/max
statistics for every row group, so a lookup reads only the few row groups that can match.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from railspark.jobs.changes import append_tickets, merge_ticket_updates
from railspark.jobs.scope import batch_job
from railspark.operators import estimates, revenue
from railspark.plans.checkpoints import pin
from railspark.sources.snapshot import Snapshot
from railspark.sources.store import Replace, Rewrite, Store


@dataclass(frozen=True)
class Summary:
    """A report materialized as `table`, clustered for lookups on the leading `layout` columns."""

    table: str
    description: str
    compute: Callable[[Snapshot], DataFrame]
    layout: tuple[str, ...]

    def laid_out(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.layout).sortWithinPartitions(*self.layout)


TRAVEL_REVENUE = Summary(
    "travel_revenue",
    "Paid ticket sales and price statistics for every travel.",
    revenue.travel_revenue,
    ("travel_departure", "travel_id"),
)
POPULAR_CONNECTIONS = Summary(
    "popular_connections",
    "Paid ticket sales for every pair of origin and destination.",
    revenue.popular_connections,
    ("from_station", "from_city", "to_station"),
)
MONTHLY_SALES = Summary(
    "monthly_sales",
    "Ticket sales, refunds and distinct passengers for every month.",
    revenue.monthly_sales,
    ("sale_month",),
)
PASSENGER_SKETCHES = Summary(
    "passenger_sketches",
    "A mergeable sketch of the passengers who board at each station in each month.",
    estimates.passenger_sketches,
    ("station_id", "month"),
)
SUMMARIES = (TRAVEL_REVENUE, POPULAR_CONNECTIONS, MONTHLY_SALES, PASSENGER_SKETCHES)


def materialize(store: Store, summary: Summary) -> None:
    """Fully recompute a summary, overwrite its table and register it in the catalog."""
    store.publish(
        Replace(summary.table, summary.laid_out(summary.compute(store.snapshot())))
    )
    store.register(summary.table, summary.table, summary.description)


def refresh_travel_revenue(store: Store, changes: DataFrame) -> None:
    """Apply the logged ticket changes and refresh the travel revenue summary."""
    if not store.has(TRAVEL_REVENUE.table):
        materialize(store, TRAVEL_REVENUE)
    merge_ticket_updates(store, changes)
    append_tickets(store, changes)
    update_travel_revenue(store)


@batch_job
def update_travel_revenue(store: Store) -> None:
    """Upsert revenue for travels affected by any job since the summary was last written.

    Each affected travel is re-aggregated from its tickets, since a refund may have removed its
    minimum or maximum price. Falls back to a full refresh if a source table was overwritten.
    """
    summary = TRAVEL_REVENUE
    last_version = store.last_written(summary.table)
    changed_tickets, changed_travels = (
        store.changed_since(table, last_version) for table in ("ticket", "travel")
    )
    if not last_version or changed_tickets is None or changed_travels is None:
        materialize(store, summary)
        return
    affected_ids = pin(
        changed_tickets.select("travel_id")
        .union(changed_travels.select("travel_id"))
        .distinct()
    )
    snapshot = store.snapshot()
    recomputed = summary.compute(
        snapshot.replacing(
            travel=snapshot.travel.join(affected_ids, "travel_id", "left_semi"),
            ticket=snapshot.ticket.join(affected_ids, "travel_id", "left_semi"),
        )
    )
    store.publish(
        Rewrite(summary.table, affected_ids, lambda _: summary.laid_out(recomputed))
    )
    store.register(summary.table, summary.table, summary.description)
