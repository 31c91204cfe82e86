"""Dashboard metrics that trade a bounded error for a much smaller shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    year,
)

from railspark.functions.names import is_blank, name_key
from railspark.functions.statuses import is_paid
from railspark.functions.times import month_start
from railspark.operators.stops import select_stops_as
from railspark.sources.snapshot import Snapshot

# 2**14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def passenger_sketches(shop: Snapshot) -> DataFrame:
    """Compute ticket counts and a HyperLogLog passenger `sketch` per boarding station and month."""
    boarding_stops = select_stops_as(
        shop.travel_route, "start_stop_number", {"station_id": "travel_station_stop_id"}
    )
    return (
        shop.ticket.dropna(subset=["profile_id", "ticket_created_at"])
        .join(boarding_stops.dropna(), ["travel_id", "start_stop_number"])
        .groupBy("station_id", month_start("ticket_created_at").alias("month"))
        .agg(
            count("*").alias("tickets"),
            hll_sketch_agg("profile_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def approx_station_passengers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct passengers per station, monthly and overall (ALL), from sketches alone."""
    period = format_string("%04d-%02d", year("month"), month("month"))
    monthly = sketches.select("station_id", period.alias("period"), "tickets", "sketch")
    overall = sketches.groupBy("station_id", lit("ALL").alias("period")).agg(
        F.sum("tickets").alias("tickets"), hll_union_agg("sketch").alias("sketch")
    )
    return monthly.unionByName(overall).select(
        "station_id",
        "period",
        "tickets",
        hll_sketch_estimate("sketch").alias("passengers"),
    )


def approx_price_quantiles(shop: Snapshot) -> DataFrame:
    """Estimate the median and upper quantiles of paid prices per train, without interpolation."""
    estimates = percentile_approx(
        "ticket_price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        shop.ticket.filter(is_paid() & col("ticket_price").isNotNull())
        .join(shop.travel, "travel_id")
        .groupBy("travel_train")
        .agg(
            count("*").alias("tickets"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def top_searches(searches: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most searched origin-destination pairs, with names lowercased.

    Counts are exact because a sketch would save nothing here: map-side aggregation already reduces
    frequent pairs to one row per task, and each task emits only its local top rows.
    """
    return (
        searches.filter(~is_blank("from_name") & ~is_blank("to_name"))
        .groupBy(
            name_key("from_name").alias("from_name"),
            name_key("to_name").alias("to_name"),
        )
        .agg(count("*").alias("searches"))
        .orderBy(desc("searches"), "from_name", "to_name")
        .limit(limit)
    )
