"""Predict the probability that a hold is purchased and that a ticket is refunded.

Both models are logistic regressions on lead time, trip length and the passenger's past outcomes.
A case is one example row, with `created_at`, a boolean `outcome`, `profile_id` and a struct of
numeric `features`.
"""

import json
import math
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    struct,
    zeroifnull,
)

from railspark.functions.statuses import is_paid, is_purchased, is_refunded
from railspark.functions.times import epoch_seconds, timestamp_ntz_lit
from railspark.functions.verdicts import is_true
from railspark.plans.checkpoints import pin, pin_and_measure
from railspark.sources.files import Folder
from railspark.sources.snapshot import Snapshot

# Number of cases at which a passenger's own rate and the base rate have equal weight.
HISTORY_SMOOTHING = 5
REGULARIZATION = 1e-3
# Round weights for reproducibility: floating-point sums over partitions vary between runs.
WEIGHT_DIGITS = 5

_HISTORY_SCHEMA = "profile_id BIGINT, cases BIGINT, positives BIGINT"


def hold_cases(shop: Snapshot) -> DataFrame:
    """Build one case per timestamped reservation, labelled true if it was purchased."""
    departures = shop.seat.join(shop.travel, "travel_id").select(
        "seat_id", "travel_departure"
    )
    return (
        shop.seat_reservation.dropna(subset="created_at")
        .join(departures, "seat_id", "left")
        .select(
            "reservation_id",
            "profile_id",
            "created_at",
            is_true(is_purchased()).alias("outcome"),
            struct(*_trip_features("created_at")).alias("features"),
        )
    )


def refund_cases(shop: Snapshot) -> DataFrame:
    """Build one case per timestamped paid or refunded ticket, labelled true if it was refunded."""
    features = struct(
        *_trip_features("ticket_created_at"),
        _clamped_log1p(col("ticket_price")).alias("price"),
        col("seat_id").isNull().cast("double").alias("seatless"),
    )
    return (
        shop.ticket.filter(
            (is_paid() | is_refunded()) & col("ticket_created_at").isNotNull()
        )
        .join(shop.travel, "travel_id", "left")
        .select(
            "ticket_id",
            "profile_id",
            col("ticket_created_at").alias("created_at"),
            is_refunded().alias("outcome"),
            features.alias("features"),
        )
    )


def _trip_features(created_at_col: str) -> list[Column]:
    lead_hours = (
        epoch_seconds("travel_departure") - epoch_seconds(created_at_col)
    ) / 3600
    num_stops = col("end_stop_number").cast("double") - col("start_stop_number")
    return [
        _clamped_log1p(lead_hours).alias("lead_time"),
        (_clamped_log1p(lead_hours) ** 2).alias("lead_time_squared"),
        lead_hours.isNull().cast("double").alias("unknown_departure"),
        _clamped_log1p(num_stops).alias("length"),
    ]


def _clamped_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


@dataclass(frozen=True)
class OutcomeModel:
    """Fitted weights by feature name, with per-passenger outcome counts from the training set."""

    intercept: float
    weights: dict[str, float]
    base_rate: float
    history: DataFrame

    @classmethod
    def fit(cls, cases: DataFrame) -> Self:
        """Fit the model on `cases`. If either class is missing, it predicts the base rate."""
        cases, metrics = pin_and_measure(
            cases.select("profile_id", "outcome", "features"),
            cases=count("*"),
            positives=count_if("outcome"),
        )
        history = pin(
            cases.groupBy("profile_id").agg(
                count("*").alias("cases"), count_if("outcome").alias("positives")
            )
        )
        rate = (metrics["positives"] + 1) / (metrics["cases"] + 2)
        if metrics["positives"] in (0, metrics["cases"]):
            return cls(math.log(rate / (1 - rate)), {}, rate, history)

        # Leave each case out of its own passenger history to avoid target leakage.
        label = col("outcome").cast("int")
        deviation = _smoothed_rate_deviation(
            col("cases") - 1, col("positives") - label, rate
        )
        training_df = cases.join(history, "profile_id", "left").select(
            label.alias("label"), deviation.alias("habit"), "features.*"
        )
        names = training_df.drop("label").columns
        model = LogisticRegression(regParam=REGULARIZATION).fit(
            training_df.select(
                "label", array_to_vector(array(*names)).alias("features")
            )
        )
        weights = [round(float(weight), WEIGHT_DIGITS) for weight in model.coefficients]
        return cls(
            round(model.intercept, WEIGHT_DIGITS),
            dict(zip(names, weights)),
            rate,
            history,
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.history.write.parquet(f"{folder}/history")
        params = {
            "intercept": self.intercept,
            "weights": self.weights,
            "base_rate": self.base_rate,
        }
        Folder(self.history.sparkSession, folder).create_text(
            "model.json", json.dumps(params)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        params = json.loads(Folder(spark, folder).read_text("model.json"))
        return cls(
            **params,
            history=spark.read.schema(_HISTORY_SCHEMA).parquet(f"{folder}/history"),
        )

    def score(self, cases: DataFrame) -> DataFrame:
        """Add the predicted `probability` without reading the `outcome` label."""
        deviation = _smoothed_rate_deviation(
            col("cases"), col("positives"), self.base_rate
        )
        log_odds = lit(self.intercept)
        for name, weight in self.weights.items():
            log_odds += weight * (
                deviation if name == "habit" else col("features")[name]
            )
        return cases.join(self.history, "profile_id", "left").select(
            *cases.columns, (1 / (1 + exp(-log_odds))).alias("probability")
        )


def _smoothed_rate_deviation(
    cases: Column, positives: Column, base_rate: float
) -> Column:
    """Return a passenger's smoothed rate minus the base rate, or 0 if they have no history."""
    return zeroifnull((positives - cases * base_rate) / (cases + HISTORY_SMOOTHING))


def fit_and_score(cases: DataFrame, cutoff: datetime, model_folder: str) -> DataFrame:
    """Fit on cases before `cutoff`, save the model, then reload it to score the remaining cases."""
    is_past = col("created_at") < timestamp_ntz_lit(cutoff)
    OutcomeModel.fit(cases.filter(is_past)).save(model_folder)
    return OutcomeModel.load(cases.sparkSession, model_folder).score(
        cases.filter(~is_past)
    )
