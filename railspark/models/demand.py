"""Forecast paid ticket sales for upcoming travels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    lower,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from railspark.functions.statuses import is_paid
from railspark.functions.times import date_of, timestamp_ntz_lit
from railspark.operators.availability import seats_per_travel
from railspark.plans.checkpoints import pin, pin_and_measure
from railspark.sources.snapshot import Snapshot

# Categorical predictors of demand, ordered from coarsest to finest.
FACTORS = ("size", "weekday", "train")


def forecast_travel_demand(shop: Snapshot, cutoff: datetime) -> DataFrame:
    """Return a `forecast` for each travel departing at or after `cutoff`, fitted on earlier ones.

    The forecast is mean ticket sales times one multiplier each for train size, weekday and train
    name. Each multiplier is the ratio of actual sales to the sales predicted by the preceding
    factors, smoothed towards 1 by adding one average travel. A train with little or no history
    therefore falls back to the estimate for trains of its size.
    """
    sold = (
        shop.ticket.filter(is_paid())
        .groupBy("travel_id")
        .agg(count("*").alias("tickets_sold"))
    )
    is_past = col("is_past")
    travels, metrics = pin_and_measure(
        shop.travel.dropna(subset="travel_departure")
        .join(sold, "travel_id", "left")
        .join(seats_per_travel(shop), "travel_id", "left")
        .select(
            "travel_id",
            zeroifnull("tickets_sold").alias("tickets_sold"),
            (col("travel_departure") < timestamp_ntz_lit(cutoff)).alias("is_past"),
            floor(2 * log1p(zeroifnull("total_seats"))).alias("size"),
            weekday(date_of("travel_departure")).alias("weekday"),
            lower("travel_train").alias("train"),
        ),
        sold=F.sum(when(is_past, col("tickets_sold"))),
        travels=count_if(is_past),
    )
    mean = metrics["sold"] / metrics["travels"] if metrics["travels"] else 0.0
    travels = travels.withColumn("forecast", lit(mean))
    for factor in FACTORS:
        # Sum as decimal for determinism: a floating-point sum depends on row order.
        expected = F.sum(col("forecast").cast("decimal(24,6)")).cast("double")
        ratio = try_divide(F.sum("tickets_sold") + mean, expected + mean)
        ratios = pin(travels.filter(is_past).groupBy(factor).agg(ratio.alias("ratio")))
        travels = (
            travels.join(ratios, factor, "left")
            .withColumn("forecast", col("forecast") * coalesce("ratio", lit(1.0)))
            .drop("ratio")
        )
    return travels.filter(~is_past).select("travel_id", "tickets_sold", "forecast")
