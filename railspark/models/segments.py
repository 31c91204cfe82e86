"""Segment passengers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    greatest,
    inline,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from railspark.functions.money import total_or_zero
from railspark.functions.statuses import is_paid
from railspark.functions.times import date_of
from railspark.plans.checkpoints import pin_and_measure
from railspark.sources.snapshot import Snapshot

SEGMENTS = 5
RESTARTS = 2
POINTS_PER_TASK = 20_000


def passenger_segments(
    shop: Snapshot, today: date, seed: int, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return the RFM metrics and k-means `segment` of each passenger with a paid ticket."""
    features = {
        "frequency": log1p("tickets"),
        "value": log1p(greatest(col("total_spent").cast("double"), lit(0.0))),
        "recency": col("days_since_last").cast("double"),
    }
    passengers, metrics = pin_and_measure(
        shop.ticket.filter(is_paid())
        .dropna(subset=["profile_id", "ticket_created_at"])
        .groupBy("profile_id")
        .agg(
            count("*").alias("tickets"),
            total_or_zero(F.sum("ticket_price")).alias("total_spent"),
            datediff(lit(today), date_of(F.max("ticket_created_at"))).alias(
                "days_since_last"
            ),
        ),
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{f"{name}_spread": _spread(feature) for name, feature in features.items()},
    )
    scaled_features = array(
        *(
            (
                (feature - _round_float_noise(metrics[f"{name}_mean"]))
                / _round_float_noise(stddev)
                if (stddev := metrics[f"{name}_spread"])
                else lit(0.0)
            )
            for name, feature in features.items()
        )
    )
    scaled_df = passengers.withColumn("point", scaled_features)
    nearest = _nearest_centroid(_fit_centroids(scaled_df, num_segments, seed))
    return scaled_df.withColumn("segment", nearest["segment"]).drop("point")


def _spread(feature: Column) -> Column:
    return when(F.min(feature) < F.max(feature), stddev_pop(feature))


def _round_float_noise(value: float) -> float:
    """Round to 10 significant digits to remove floating-point noise from summation order."""
    return float(f"{value:.10g}")


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the squared `distance` and `segment` of the centroid nearest to a row's `point`."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _fit_centroids(df: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by passenger count.

    With at most `k` distinct points, the points themselves are the centroids. Partitioning and row
    order are fixed because seeded k-means initialisation depends on how its input is partitioned.
    """
    points, metrics = pin_and_measure(df.groupBy("point").count(), points=count("*"))
    if metrics["points"] <= k:
        return sorted(row.point for row in points.collect()) or [[0.0]]
    partitioned = (
        points.repartition(metrics["points"] // POINTS_PER_TASK + 1, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(col("point")).alias("features"), "count")
    )
    models = [
        KMeans(k=k, seed=seed + restart, weightCol="count", tol=0.01).fit(partitioned)
        for restart in range(RESTARTS)
    ]
    best = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [
        [_round_float_noise(x) for x in centroid] for centroid in best.clusterCenters()
    ]
    return sorted(_reseed_empty_clusters(points, centroids, k))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Reseed each cluster k-means left empty at the point farthest from its nearest centroid."""
    while True:
        assigned = points.select(inline(array(_nearest_centroid(centroids))), "point")
        farthest_point = F.max(struct("distance", "point"))
        farthest_by_segment = dict(
            assigned.groupBy("segment").agg(farthest_point).collect()
        )
        if len(farthest_by_segment) == k:
            return centroids
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        centroids.append(max(farthest_by_segment.values()).point)
