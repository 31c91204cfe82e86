"""Estimate each train's effective fare from paid tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from railspark.functions.statuses import is_paid
from railspark.operators.stops import join_segment_stops
from railspark.sources.snapshot import Snapshot


def fit_fare_regressions(shop: Snapshot) -> DataFrame:
    """Regress paid price on distance per train; coefficients are null if distance is constant."""
    tickets = join_segment_stops(
        shop.ticket.filter(is_paid() & col("ticket_price").isNotNull()),
        shop.travel_route.join(shop.travel, "travel_id"),
        start={"start_km": "travel_distance"},
        end={"end_km": "travel_distance", "travel_train": "travel_train"},
    )
    distance_km = col("end_km").cast("double") - col("start_km")
    price = col("ticket_price").cast("double")
    distance_varies = F.min(distance_km) < F.max(distance_km)
    return (
        tickets.filter(distance_km > 0)
        .groupBy("travel_train")
        .agg(
            count("*").alias("tickets"),
            when(distance_varies, regr_intercept(price, distance_km)).alias(
                "base_fare"
            ),
            when(distance_varies, regr_slope(price, distance_km)).alias("fare_per_km"),
        )
    )
