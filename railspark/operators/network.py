"""Graph algorithms on the station network: connected components, shortest paths and PageRank.

Each algorithm runs as iterative joins and checkpoints the result of every iteration. Only a few
scalar metrics are collected to the driver.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from railspark.functions.money import MONEY_TOTAL
from railspark.functions.times import timestamp_ntz_lit
from railspark.functions.verdicts import is_true
from railspark.operators.stops import (
    known_stops,
    build_legs,
    paid_flows,
    select_stops_as,
    timed_stops,
)
from railspark.plans.checkpoints import RollingCheckpoint, pin, pin_and_measure
from railspark.plans.components import connected_components
from railspark.plans.joins import (
    hint_shuffle,
    broadcast_or_shuffle,
    prepare_for_skew_join,
)
from railspark.sources.snapshot import Snapshot

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85

_STATION_COLUMN = "travel_station_stop_id"


def find_busiest_station(snapshot: Snapshot) -> int | None:
    """Return the id of the station with the most route stops, breaking ties by lowest id."""
    stop_counts = snapshot.travel_route.groupBy(
        col(_STATION_COLUMN).alias("station_id")
    ).count()
    ranked = snapshot.station.join(stop_counts, "station_id", "left").orderBy(
        desc("count"), "station_id"
    )
    busiest = ranked.select("station_id").first()
    return busiest.station_id if busiest else None


def compute_min_rides(snapshot: Snapshot, origin_id: int | None) -> DataFrame:
    """Compute the minimum number of rides from the origin to each station, ignoring times."""
    routes = pin(_deduplicate_routes(known_stops(snapshot), _STATION_COLUMN))
    min_costs = _compute_min_costs(
        _initial_costs(snapshot, origin_id, lit(0)),
        select_stops_as(routes, "start_stop", {"station_id": _STATION_COLUMN}),
        select_stops_as(routes, "end_stop", {"next_station_id": _STATION_COLUMN}),
        col("cost") + 1,
    )
    return _join_all_stations(
        snapshot, origin_id, min_costs.withColumnRenamed("cost", "trains")
    )


def cheapest_fares(snapshot: Snapshot, origin_id: int | None) -> DataFrame:
    """Compute the lowest total quoted fare and the lowest direct fare to each station.

    Rides with a negative or null fare are excluded.
    """
    routes = pin(
        _deduplicate_routes(known_stops(snapshot), _STATION_COLUMN, "travel_price")
    )
    start_stops = select_stops_as(
        routes, "start_stop", {"station_id": _STATION_COLUMN, "paid": "travel_price"}
    )
    end_stops = select_stops_as(
        routes, "end_stop", {"next_station_id": _STATION_COLUMN, "due": "travel_price"}
    )
    fare = col("due") - col("paid")
    total_fare = when(fare >= 0, (col("cost") + fare).cast(MONEY_TOTAL))

    origin = _initial_costs(snapshot, origin_id, lit(0).cast(MONEY_TOTAL))
    min_costs = _compute_min_costs(origin, start_stops, end_stops, total_fare)
    direct_fares = (
        _expand_frontier(origin, start_stops, end_stops, total_fare)
        .groupBy("station_id")
        .agg(F.min("cost").alias("direct_fare"))
    )
    fares = min_costs.withColumnRenamed("cost", "cheapest_fare").join(
        direct_fares, "station_id", "left"
    )
    return _join_all_stations(snapshot, origin_id, fares)


def earliest_arrivals(
    snapshot: Snapshot, origin_id: int | None, start: datetime
) -> DataFrame:
    """Compute the earliest arrival at each station, starting from the origin at `start`.

    Assumes zero transfer time and no limit on waiting time or the number of rides.
    """
    stops = pin(
        timed_stops(snapshot.replacing(travel_route=known_stops(snapshot)))
        .filter(greatest("boards_at", "arrives_at") >= timestamp_ntz_lit(start))
        .select(
            "travel_id",
            "travel_stop_number",
            _STATION_COLUMN,
            "boards_at",
            "arrives_at",
        )
    )
    can_board = col("boards_at").between(col("cost"), col("arrives_at"))
    min_costs = _compute_min_costs(
        _initial_costs(snapshot, origin_id, timestamp_ntz_lit(start)),
        select_stops_as(
            stops,
            "start_stop",
            {"station_id": _STATION_COLUMN, "boards_at": "boards_at"},
        ),
        select_stops_as(
            stops,
            "end_stop",
            {"next_station_id": _STATION_COLUMN, "arrives_at": "arrives_at"},
        ),
        when(can_board, col("arrives_at")),
    )
    arrivals = min_costs.withColumnRenamed("cost", "earliest_arrival")
    return _join_all_stations(snapshot, origin_id, arrivals)


def _deduplicate_routes(stops: DataFrame, *columns: str) -> DataFrame:
    """Keep the stops of one travel per distinct route, deduplicating a train's daily runs."""
    sorted_stops = sort_array(collect_list(struct("travel_stop_number", *columns)))
    return (
        stops.groupBy("travel_id")
        .agg(sorted_stops.alias("calls"))
        .groupBy("calls")
        .agg(F.min("travel_id").alias("travel_id"))
        .select("travel_id", inline("calls"))
    )


def _initial_costs(
    snapshot: Snapshot, origin_id: int | None, cost: Column
) -> DataFrame:
    return snapshot.station.filter(col("station_id") == origin_id).select(
        "station_id", cost.alias("cost")
    )


def _join_all_stations(
    snapshot: Snapshot, origin_id: int | None, reachable: DataFrame
) -> DataFrame:
    origin = lit(origin_id).cast("bigint").alias("origin_id")
    return snapshot.station.select("station_id", origin).join(
        reachable, "station_id", "left"
    )


def _expand_frontier(
    frontier: DataFrame, start_stops: DataFrame, end_stops: DataFrame, next_cost: Column
) -> DataFrame:
    """Return the stations one ride from the frontier, each with its candidate `cost`.

    Rides with a null `next_cost` are dropped. The stops use a shuffle join because a broadcast
    would send them through the driver on every iteration.
    """
    frontier_stops = start_stops.join(broadcast_or_shuffle(frontier), "station_id")
    return (
        build_legs(frontier_stops, hint_shuffle(end_stops))
        .select(col("next_station_id").alias("station_id"), next_cost.alias("cost"))
        .dropna()
    )


def _compute_min_costs(
    origin: DataFrame, start_stops: DataFrame, end_stops: DataFrame, next_cost: Column
) -> DataFrame:
    """Run Bellman-Ford with rides as edges, expanding only stations whose cost just decreased."""
    min_costs = frontier = origin
    checkpoint = RollingCheckpoint(origin.sparkSession)
    while True:
        checkpoint.advance()
        candidates = _expand_frontier(frontier, start_stops, end_stops, next_cost)
        state, metrics = checkpoint.pin_and_measure(
            min_costs.withColumn("old_cost", col("cost"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("station_id")
            .agg(
                F.min("cost").alias("cost"),
                (~is_true(F.min("cost") == F.min("old_cost"))).alias("improved"),
            ),
            improved=count_if("improved"),
        )
        min_costs = state.drop("improved")
        frontier = state.filter("improved").drop("improved")
        if not metrics["improved"]:
            return min_costs


def network_components(snapshot: Snapshot) -> DataFrame:
    """Return each station with its connected component's id (the lowest station id) and size."""
    edges = (
        known_stops(snapshot)
        .groupBy("travel_id")
        .agg(collect_set(_STATION_COLUMN).alias("stations"))
        .select(
            explode("stations").alias("node"), array_min("stations").alias("neighbour")
        )
    )
    members = snapshot.station.join(
        connected_components(edges), col("station_id") == col("node"), "left"
    ).select("station_id", coalesce("lowest", "station_id").alias("component_id"))
    sizes = members.groupBy("component_id").agg(count("*").alias("component_size"))
    return members.join(prepare_for_skew_join(sizes), "component_id").select(
        "station_id", "component_id", "component_size"
    )


def station_rank(snapshot: Snapshot, iterations: int = RANK_ITERATIONS) -> DataFrame:
    """Compute the PageRank `score` of each station, with edges weighted by paid ticket count.

    Dangling nodes (stations with no outgoing edges) distribute their score evenly to all stations.
    """
    flows = pin(
        paid_flows(snapshot).filter(col("from_station_id") != col("to_station_id"))
    )
    flows = flows.withColumnRenamed("from_station_id", "station_id")
    outflows = flows.groupBy("station_id").agg(F.sum("tickets_sold").alias("outflow"))
    is_dangling = col("outflow").isNull()
    stations, metrics = pin_and_measure(
        snapshot.station.select("station_id").join(outflows, "station_id", "left"),
        count=count("*"),
        dead_ends=count_if(is_dangling),
    )
    num_nodes = max(metrics["count"], 1)
    scores = stations.withColumn("score", lit(1 / num_nodes))
    dangling_mass = metrics["dead_ends"] / num_nodes
    checkpoint = RollingCheckpoint(snapshot.spark)
    for _ in range(iterations):
        checkpoint.advance()
        contributions = flows.join(scores, "station_id").select(
            col("to_station_id").alias("station_id"),
            (col("score") * col("tickets_sold") / col("outflow")).alias("passed"),
        )
        base_score = (1 - RANK_DAMPING + RANK_DAMPING * dangling_mass) / num_nodes
        scores, metrics = checkpoint.pin_and_measure(
            stations.unionByName(contributions, allowMissingColumns=True)
            .groupBy("station_id")
            .agg(
                F.max("outflow").alias("outflow"),
                (base_score + RANK_DAMPING * zeroifnull(F.sum("passed"))).alias(
                    "score"
                ),
            ),
            stranded=zeroifnull(F.sum(when(is_dangling, col("score")))),
        )
        dangling_mass = metrics["stranded"]
    return scores.select("station_id", "score")
