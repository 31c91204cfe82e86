"""Recommend new destinations to passengers using collaborative filtering.

The model factorises the visit matrix by alternating least squares (Hu, Koren and Volinsky,
"Collaborative Filtering for Implicit Feedback Datasets", 2008). Training is linear in the number
of visits, even with skewed keys such as a travel agency or a hub station.
"""

from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, log1p

from railspark.functions.statuses import is_paid
from railspark.functions.times import timestamp_ntz_lit
from railspark.models.factor_search import SEARCH_BREADTH, find_top_items
from railspark.operators.stops import select_stops_as
from railspark.plans.checkpoints import pin
from railspark.plans.joins import look_up
from railspark.plans.numbering import number_rows
from railspark.sources.snapshot import Snapshot

# Tuned with the last two weeks before the cutoff as the validation set, training on earlier weeks.
ALS_PARAMS = {"rank": 32, "alpha": 20.0, "regParam": 5.0, "maxIter": 6}
MIN_BLOCKS = 4
PASSENGERS_PER_BLOCK = 500_000


def recommend_destinations(
    shop: Snapshot,
    cutoff: datetime,
    seed: int,
    places: int = 3,
    breadth: float = SEARCH_BREADTH,
) -> DataFrame:
    """Return the top unvisited stations for each passenger with a paid ticket before `cutoff`.

    `breadth` sets how many stations are scored per passenger; see `factor_search.find_top_items`.
    """
    destinations = select_stops_as(
        shop.travel_route, "end_stop_number", {"station_id": "travel_station_stop_id"}
    )
    visits = pin(
        shop.ticket.filter(
            is_paid() & (col("ticket_created_at") < timestamp_ntz_lit(cutoff))
        )
        .join(destinations, ["travel_id", "end_stop_number"])
        .groupBy("profile_id", "station_id")
        .agg(log1p(count("*")).alias("rating"))
        .dropna()
    )
    users = number_rows(visits.select("profile_id").distinct(), ["profile_id"], "user")
    items = number_rows(visits.select("station_id").distinct(), ["station_id"], "item")
    num_passengers = users.count()
    if not num_passengers:
        return visits.select("profile_id", lit(1).alias("place"), "station_id")

    ratings = pin(
        look_up(visits, items, ["station_id"], ["profile_id"]).join(users, "profile_id")
    )
    num_blocks = num_passengers // PASSENGERS_PER_BLOCK + MIN_BLOCKS
    model = (
        ALS(implicitPrefs=True, seed=seed, **ALS_PARAMS)
        .setNumBlocks(num_blocks)
        .fit(ratings)
    )
    seen = ratings.select("user", "item")
    top_k = pin(
        find_top_items(
            model.userFactors, model.itemFactors, seen, places, seed, breadth
        )
    )
    recommendations = look_up(top_k, items, ["item"], ["user"]).join(users, "user")
    return recommendations.select("profile_id", "place", "station_id")
