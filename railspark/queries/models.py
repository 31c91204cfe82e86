"""Model training and scoring queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railspark.models import demand, destinations, fares, outcomes, segments
from railspark.plans.checkpoints import new_output_path
from railspark.queries.inputs import AS_OF, SEED, TRAINING_CUTOFF
from railspark.sources.snapshot import Snapshot


def fit_fare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each train's base fare and price per kilometre by regression on the prices paid."""
    return fares.fit_fare_regressions(Snapshot.open(spark, folder))


def predict_hold_purchase(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each hold created since `cutoff`."""
    dataset = outcomes.hold_cases(Snapshot.open(spark, folder))
    scored = outcomes.fit_and_score(
        dataset, cutoff, new_output_path(spark, "purchase-model")
    )
    return scored.select(
        "reservation_id", col("outcome").alias("purchased"), "probability"
    )


def predict_refunds(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the refund probability of each ticket sold since `cutoff`."""
    dataset = outcomes.refund_cases(Snapshot.open(spark, folder))
    scored = outcomes.fit_and_score(
        dataset, cutoff, new_output_path(spark, "refund-model")
    )
    return scored.select("ticket_id", col("outcome").alias("refunded"), "probability")


def forecast_travel_demand(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the number of paid tickets for each travel departing at or after `cutoff`."""
    return demand.forecast_travel_demand(Snapshot.open(spark, folder), cutoff)


def passenger_segments(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Cluster passengers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.passenger_segments(Snapshot.open(spark, folder), as_of.date(), seed)


def recommend_destinations(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Recommend three new destinations per passenger based on similar passengers' bookings."""
    return destinations.recommend_destinations(
        Snapshot.open(spark, folder), cutoff, seed
    )
