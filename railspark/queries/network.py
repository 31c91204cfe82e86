"""Station graph queries. Paths start at the busiest station, the one with the most route stops."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from railspark.operators import network
from railspark.queries.inputs import AS_OF
from railspark.sources.snapshot import Snapshot


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the station graph."""
    return network.network_components(Snapshot.open(spark, folder))


def fewest_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of train rides from the busiest station to each station."""
    snapshot = Snapshot.open(spark, folder)
    return network.compute_min_rides(snapshot, network.find_busiest_station(snapshot))


def cheapest_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lowest total quoted fare from the busiest station to every other station."""
    snapshot = Snapshot.open(spark, folder)
    return network.cheapest_fares(snapshot, network.find_busiest_station(snapshot))


def earliest_arrivals(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the earliest arrival time at each station from the busiest station."""
    snapshot = Snapshot.open(spark, folder)
    return network.earliest_arrivals(
        snapshot, network.find_busiest_station(snapshot), as_of
    )


def station_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's centrality in the graph of paid passenger flows."""
    return network.station_rank(Snapshot.open(spark, folder))
