"""Partitioning of travels and their dependent rows by departure date.

Route stops, seats and tickets inherit the date of the travel they reference, and reservations
inherit the date of their seat. A travel that crosses midnight therefore stays in one partition.
Rows with an unknown travel or departure go to the null partition.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from railspark.functions.times import date_of
from railspark.jobs.scope import batch_job
from railspark.plans.checkpoints import pin
from railspark.plans.joins import semi_join
from railspark.sources.schemas import TRAVEL_DATE
from railspark.sources.snapshot import Snapshot
from railspark.sources.store import PartitionByDate, Store

_PARTITIONED_VERSION_KEY = "partitioned in version"


@batch_job
def partition_by_date(store: Store) -> None:
    """Partition travels, routes, seats, tickets and reservations by date in one new version.

    Row contents are unchanged, so any job can continue from the result. Rows added or updated
    later are stored outside the date partitions until this job runs again.
    """
    snapshot = store.snapshot()
    travels = snapshot.travel.withColumn(TRAVEL_DATE, date_of("travel_departure"))
    seats = pin(_with_travel_date(snapshot.seat, travels, "travel_id"))
    tables = {
        "travel": travels,
        "travel_route": _with_travel_date(snapshot.travel_route, travels, "travel_id"),
        "seat": seats,
        "ticket": _with_travel_date(snapshot.ticket, travels, "travel_id"),
        "seat_reservation": _with_travel_date(
            snapshot.seat_reservation, seats, "seat_id"
        ),
    }
    save_id_high_water_marks(store)
    writes = (PartitionByDate(table, df) for table, df in tables.items())
    store.publish(*writes, marks={_PARTITIONED_VERSION_KEY: store.version + 1})


def save_id_high_water_marks(store: Store) -> None:
    """Record the highest ticket and reservation IDs before their rows can be deleted."""
    for table in ("ticket", "seat_reservation"):
        store.next_id(table)


def find_droppable_dates(store: Store, travel_ids: DataFrame) -> set[date]:
    """Return the partition dates that can only contain rows of the given travels.

    A travel rescheduled since the last partitioning still has rows in its old partition. If that
    change history is no longer available, no partition is safe to drop.
    """
    partition_dates = store.dates("travel")
    changed_travels = store.changed_since(
        "travel", store.mark(_PARTITIONED_VERSION_KEY, 0)
    )
    if not partition_dates or changed_travels is None:
        return set()
    remaining_travels = (
        store.read("travel")
        .union(changed_travels)
        .join(travel_ids, "travel_id", "left_anti")
    )
    dates_in_use = remaining_travels.select(
        date_of("travel_departure").alias("day")
    ).distinct()
    return partition_dates - {row.day for row in dates_in_use.collect()}


def read_day(store: Store, day: date) -> Snapshot:
    """Return a snapshot filtered to the travels departing on `day` and their dependent rows.

    Writes since partitioning are included. In a partitioned store, other dates are pruned.
    """
    snapshot = store.snapshot(partitions=col(TRAVEL_DATE) == lit(day))
    travels = snapshot.travel.filter(date_of("travel_departure") == lit(day))
    travel_ids = travels.select("travel_id")
    seats = semi_join(snapshot.seat, travel_ids)
    return snapshot.replacing(
        travel=travels,
        travel_route=semi_join(snapshot.travel_route, travel_ids),
        seat=seats,
        ticket=semi_join(snapshot.ticket, travel_ids),
        seat_reservation=semi_join(snapshot.seat_reservation, seats.select("seat_id")),
    )


def _with_travel_date(df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    return df.join(parent_df.select(join_key, TRAVEL_DATE), join_key, "left")
