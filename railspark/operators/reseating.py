"""Reassign each travel's passengers to the minimum number of seats."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from railspark.operators.audits import get_sold_segments
from railspark.operators.availability import seats_per_travel
from railspark.plans.checkpoints import pin
from railspark.plans.groups import Groups, WindowPass, preceding_count
from railspark.plans.joins import prepare_for_skew_join
from railspark.sources.snapshot import Snapshot

_SEGMENT_COLUMNS = ["travel_id", "start", "end"]


def repack_seats(snapshot: Snapshot) -> DataFrame:
    """Assign a `seat_slot` to each sale so that segments in the same slot never overlap.

    Let k be a travel's peak occupancy. The first k passengers to board get slots 1 to k. The i-th
    to board reuses the slot of the (i - k)-th to leave, which is guaranteed to be free by then.

    Both orderings are derived from per-segment sale counts, so each sale resolves its slot
    independently and a travel's sales never need to be collected in a single task.
    """
    seats = snapshot.seat.select("seat_id", "travel_id").dropna()
    sales = pin(get_sold_segments(snapshot).join(seats, "seat_id").drop("seat_id"))
    ranked = Groups(sales, *_SEGMENT_COLUMNS).accumulate(
        sales, ["reservation_id"], WindowPass(rank=preceding_count())
    )
    seats_needed = col("seats_needed")

    def resolve_predecessor(position: Column, segment: Column) -> Column:
        rank = position - seats_needed - segment["leaving_before"]
        in_segment = (rank >= 0) & (rank < segment["sales"])
        return when(in_segment, segment["boarding_before"] + rank).otherwise(position)

    def matches_sale(segment: Column) -> Column:
        return (segment["start"] == col("start")) & (segment["end"] == col("end"))

    boarding_position = F.filter("stretches", matches_sale)[0]["boarding_before"] + col(
        "rank"
    )
    slot = aggregate("stretches", boarding_position, resolve_predecessor) + 1
    return ranked.join(
        prepare_for_skew_join(_build_seating_plans(sales, snapshot)), "travel_id"
    ).select(
        "reservation_id",
        "travel_id",
        slot.cast("int").alias("seat_slot"),
        seats_needed.cast("int"),
        (seats_needed > col("total_seats")).alias("overbooked"),
    )


def _build_seating_plans(sales: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute `seats_needed`, `total_seats` and `stretches` for each travel.

    `stretches` lists the sold segments in descending `(end, start)` order.
    """

    def count_preceding_sales(*order_by: str) -> Column:
        window = Window.partitionBy("travel_id").orderBy(*order_by)
        return F.sum("sales").over(window) - col("sales")

    def occupancy_at(stop: Column) -> Column:
        active_segments = F.filter(
            "stretches", lambda s: (s["start"] <= stop) & (stop < s["end"])
        )
        return aggregate(
            active_segments["sales"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    segment = struct("leaving_before", "boarding_before", "start", "end", "sales")
    occupancies = transform(array_distinct("stretches.start"), occupancy_at)
    return (
        sales.groupBy(*_SEGMENT_COLUMNS)
        .agg(count("*").alias("sales"))
        .withColumn("boarding_before", count_preceding_sales("start", "end"))
        .withColumn("leaving_before", count_preceding_sales("end", "start"))
        .groupBy("travel_id")
        .agg(sort_array(collect_list(segment), asc=False).alias("stretches"))
        .withColumn("seats_needed", array_max(occupancies))
        .join(seats_per_travel(snapshot), "travel_id")
    )
