"""Sales over time: rollups, booking curves, the hold funnel and cohort retention."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    lit,
    month,
    when,
    year,
)

from railspark.functions.money import MONEY_TOTAL
from railspark.functions.statuses import (
    CANCELLED,
    EXPIRED,
    is_held,
    is_paid,
    is_purchased,
    is_refunded,
)
from railspark.functions.times import (
    date_of,
    timestamp_ntz_lit,
    micros_between,
    month_start,
)
from railspark.plans.checkpoints import pin
from railspark.plans.groups import Groups, WindowPass, preceding_sum
from railspark.sources.snapshot import Snapshot


def sales_rollup(snapshot: Snapshot) -> DataFrame:
    """Aggregate sales, refunds and distinct passengers by month and train.

    Includes subtotals and a grand total.
    """
    grains = lit(["MONTH_TRAIN", "MONTH", "TRAIN", "TOTAL"])
    price = col("ticket_price")
    cube = (
        snapshot.ticket.join(snapshot.travel, "travel_id", "left")
        .withColumn("sale_month", month_start("ticket_created_at"))
        .cube("sale_month", "travel_train")
        .agg(
            grains[grouping_id().cast("int")].alias("grain"),
            count("*").alias("total_tickets"),
            F.sum(when(is_paid(), price)).cast(MONEY_TOTAL).alias("revenue"),
            F.sum(when(is_refunded(), price))
            .cast(MONEY_TOTAL)
            .alias("refunded_amount"),
            count_distinct("profile_id").alias("unique_passengers"),
        )
    )
    return cube.select("grain", *cube.drop("grain").columns)


def booking_curve(snapshot: Snapshot) -> DataFrame:
    """Compute each train's cumulative paid sales by days before departure."""
    daily_sales = (
        snapshot.ticket.filter(is_paid())
        .groupBy("travel_id", date_of("ticket_created_at").alias("sale_date"))
        .count()
        .join(snapshot.travel, "travel_id")
        .withColumn("days_ahead", datediff(date_of("travel_departure"), "sale_date"))
        .dropna(subset="days_ahead")
        .groupBy("travel_train", "days_ahead")
        .agg(F.sum("count").alias("tickets_sold"))
    )
    train_window = Window.partitionBy("travel_train")
    running_total = F.sum("tickets_sold").over(train_window.orderBy(desc("days_ahead")))
    return daily_sales.withColumn("sold_so_far", running_total).withColumn(
        "sold_share", col("sold_so_far") / F.sum("tickets_sold").over(train_window)
    )


def cohort_retention(snapshot: Snapshot) -> DataFrame:
    """Compute monthly account retention, with cohorts defined by month of first paid ticket."""
    active_months = (
        snapshot.ticket.filter(is_paid())
        .select("profile_id", month_start("ticket_created_at").alias("month"))
        .dropna()
        .distinct()
        .join(snapshot.passenger_profile.dropna(subset="user_id"), "profile_id")
        .groupBy("user_id")
        .agg(collect_set("month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    month_offset = (year("month") - year("cohort_month")) * 12 + (
        month("month") - month("cohort_month")
    )
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", month_offset.alias("months_later"))
        .agg(count("*").alias("active_accounts"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_accounts") / col("cohort_size"))
    )


def hold_funnel(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    """Compute reservation counts by outcome and the median time to payment for each hold date."""
    reservations = snapshot.seat_reservation.withColumn(
        "hold_date", date_of("created_at")
    )
    is_unexpired = col("expires_at") > timestamp_ntz_lit(as_of)
    outcome_counts = reservations.groupBy("hold_date").agg(
        count("*").alias("reservations"),
        count_if(is_purchased()).alias("purchased"),
        count_if(col("status") == CANCELLED).alias("cancelled"),
        count_if((col("status") == EXPIRED) | (is_held() & ~is_unexpired)).alias(
            "lapsed"
        ),
        count_if(is_held() & is_unexpired).alias("still_held"),
    )
    delays = (
        reservations.filter(is_purchased())
        .join(snapshot.ticket.select("ticket_id", "ticket_created_at"), "ticket_id")
        .select(
            "hold_date",
            micros_between("created_at", "ticket_created_at").alias("micros"),
        )
        .dropna()
    )
    return outcome_counts.join(_median_delays(delays), "hold_date", "left")


def _median_delays(delays: DataFrame) -> DataFrame:
    """Compute the exact median delay per day from cumulative counts.

    Spark's built-in `median` would collect all of a day's distinct values in a single task.
    """
    counts = pin(delays.groupBy("hold_date", "micros").count())
    totals = pin(counts.groupBy("hold_date").agg(F.sum("count").alias("total")))
    ranked = Groups(counts, "hold_date").accumulate(
        counts, ["micros"], WindowPass(below=preceding_sum(col("count")))
    )
    count_below = col("below")
    total = col("total")
    contains_midpoint = (2 * count_below <= total) & (
        total <= 2 * (count_below + col("count"))
    )
    return (
        ranked.join(totals, "hold_date")
        .filter(contains_midpoint)
        .groupBy("hold_date")
        .agg((avg("micros") / 1e6).alias("median_seconds_to_pay"))
    )
