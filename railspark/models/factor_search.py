"""Approximate top-k inner product search over user and item factors.

Items are clustered by their factors. Each user ranks the clusters by centroid score and probes
only the top ones. The number of clusters roughly equals the cluster size, so the work per user
grows with the square root of the item count.

The user-item cross join is never materialised. Clusters are packed into shards, each shard is
cogrouped with a block of the users that probe it, and a task scores them by matrix multiplication.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from railspark.plans.checkpoints import pin
from railspark.plans.joins import look_up, hint_shuffle

SEARCH_BREADTH = 6.0
# Centroids are embedded in the plan. Beyond MAX_CLUSTERS squared items, clusters grow instead.
MAX_CLUSTERS = 2048
ITEMS_PER_TASK = 200_000
# A shard is replicated per user block. Equal sizes keep the replicas no larger than the blocks.
ITEMS_PER_SHARD = 50_000
USERS_PER_BLOCK = 50_000
SCORES_AT_ONCE = 500_000


def find_top_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    places: int,
    seed: int,
    breadth: float,
) -> DataFrame:
    """Return each user's top `places` items not in `seen`, as `user`, `place` (rank) and `item`.

    `users` and `items` have `id` and `features` columns. Clusters are probed until their total size
    covers the user's seen count plus `max(places, breadth * sqrt(item count))`. Every rank is
    therefore filled if enough unseen items exist, and an infinite `breadth` gives an exact search.
    """
    count = items.count()
    members, centroids = _cluster_items(items, count, seed)
    sizes = np.zeros(len(centroids), np.int64)
    for cluster, size in members.groupBy("cluster").count().collect():
        sizes[cluster] = size
    shard_ids = (np.cumsum(sizes) - sizes) // ITEMS_PER_SHARD
    members = members.withColumn("shard", lit(shard_ids)[col("cluster")])
    seen = pin(
        look_up(seen, members.select("item", "shard"), ["item"], ["user"])
        .groupBy("user", "shard")
        .agg(collect_list("item").alias("seen"))
    )
    min_unseen = max(places, min(breadth * sqrt(count), count))
    quotas = seen.groupBy("user").agg(
        (F.sum(F.size("seen")) + min_unseen).alias("wanted")
    )
    factors = users.select(col("id").cast("bigint"), "features").toDF("user", "taste")
    probes = _build_probes(
        factors.join(hint_shuffle(quotas), "user"), centroids, sizes, shard_ids
    )
    probes = pin(probes.join(hint_shuffle(seen), ["user", "shard"], "left"))
    rank_window = Window.partitionBy("user").orderBy(desc("score"), "item")
    return (
        _top_items_per_shard(
            *_assign_blocks(probes, members, shard_ids[-1] + 1), places
        )
        .select("user", row_number().over(rank_window).alias("place"), "item")
        .filter(col("place") <= places)
    )


def _cluster_items(
    items: DataFrame, count: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster items with k-means and return (`item`, `features`, `cluster`) rows and centroids."""
    item = col("id").cast("bigint").alias("item")
    distinct_sample = items.select("features").distinct().take(2)
    if len(distinct_sample) < 2:
        members = pin(items.select(item, "features", lit(0).alias("cluster")))
        return members, np.array([distinct_sample[0].features], np.float32)
    items = items.withColumn("vector", array_to_vector(col("features")))
    # Fix the partitioning and row order so seeded sampling gives the same clusters on every run.
    partitioned = items.repartition(
        ceil(count / ITEMS_PER_TASK), "id"
    ).sortWithinPartitions("id")
    num_clusters = min(ceil(sqrt(count)), MAX_CLUSTERS)
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=8, featuresCol="vector")
    model = kmeans.setPredictionCol("cluster").fit(partitioned)
    members = pin(model.transform(items).select(item, "features", "cluster"))
    return members, np.array(model.clusterCenters(), np.float32)


def _build_probes(
    users: DataFrame, centroids: np.ndarray, sizes: np.ndarray, shard_ids: np.ndarray
) -> DataFrame:
    """Select each user's top-scoring `clusters` to cover `wanted` items, grouped by `shard`."""
    nonempty = np.flatnonzero(sizes).astype(np.int32)
    centroids_t = np.ascontiguousarray(centroids[nonempty].T)
    step = ceil(SCORES_AT_ONCE / len(nonempty))

    def select_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            rows.slice(i, step) for rows in batches for i in range(0, len(rows), step)
        ):
            factors = chunk["taste"].flatten().to_numpy().reshape(len(chunk), -1)
            ranked = nonempty[
                np.argsort(-np.einsum("uk,kc->uc", factors, centroids_t), kind="stable")
            ]
            ranked_sizes = sizes[ranked]
            ranked_shards = shard_ids[ranked]
            is_probed = (
                ranked_sizes.cumsum(axis=1) - ranked_sizes
                < chunk["wanted"].to_numpy()[:, None]
            )
            for shard in np.flatnonzero(np.bincount(ranked_shards[is_probed])):
                in_shard = is_probed & (ranked_shards == shard)
                counts = in_shard.sum(axis=1)
                clusters = pa.ListArray.from_arrays(
                    np.append(0, counts.cumsum()), ranked[in_shard]
                )
                columns = [
                    chunk["user"],
                    chunk["taste"],
                    np.full(len(chunk), shard),
                    clusters,
                ]
                probes = pa.record_batch(
                    columns, ["user", "taste", "shard", "clusters"]
                )
                yield probes.filter(counts > 0)

    schema = "user bigint, taste array<float>, shard bigint, clusters array<int>"
    return users.mapInArrow(select_clusters, schema)


def _assign_blocks(
    probes: DataFrame, members: DataFrame, num_shards: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each shard's probes into `block`s by user, and replicate its items to every block."""
    block_counts = np.ones(num_shards, np.int64)
    for shard, num_users in probes.groupBy("shard").count().collect():
        block_counts[shard] = ceil(num_users / USERS_PER_BLOCK)
    num_blocks = lit(block_counts)[col("shard").cast("int")]
    return (
        probes.withColumn("block", pmod(xxhash64("user"), num_blocks)),
        members.withColumn("block", explode(sequence(lit(0), num_blocks - 1))),
    )


def _top_items_per_shard(
    probes: DataFrame, members: DataFrame, places: int
) -> DataFrame:
    """Return the top unseen items in each probe's clusters, as `user`, `item` and `score`.

    Ties are broken by lowest item ID. `einsum` is used instead of `matmul` because its rounding of
    a user's scores does not depend on the other users in the batch.
    """

    def explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        lists = lists.combine_chunks()
        return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()

    def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)

    def score_block(users: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(users):
            return pa.table({})
        shard = shard.sort_by("item")
        user_factors = to_matrix(users["taste"])
        item_factors = to_matrix(shard["features"])
        item_ids = shard["item"].to_numpy()
        item_clusters = shard["cluster"].to_numpy()
        (probe_rows, probe_clusters), (seen_rows, seen_items) = explode_lists(
            users["clusters"]
        ), explode_lists(users["seen"])
        seen_items = np.searchsorted(item_ids, seen_items)
        top_scores = np.full((places, len(users)), -np.inf, np.float32)
        top_items = np.zeros(top_scores.shape, np.int64)

        def update_top_k(rows: np.ndarray, score: np.ndarray, item: np.ndarray) -> None:
            for rank_scores, rank_items in zip(top_scores, top_items):
                old_score = rank_scores[rows]
                old_item = rank_items[rows]
                better = (score > old_score) | (
                    (score == old_score) & (item < old_item)
                )
                rank_scores[rows[better]], rank_items[rows[better]] = (
                    score[better],
                    item[better],
                )
                score = np.where(better, old_score, score)
                item = np.where(better, old_item, item)

        for cluster in np.unique(item_clusters):
            is_member, user_rows = (
                item_clusters == cluster,
                probe_rows[probe_clusters == cluster],
            )
            member_idx = np.flatnonzero(is_member)
            seen_mask = is_member[seen_items]
            skip_rows = seen_rows[seen_mask]
            skip_cols = np.searchsorted(member_idx, seen_items[seen_mask])
            item_factors_t = np.ascontiguousarray(item_factors[member_idx].T)
            step = ceil(SCORES_AT_ONCE / len(member_idx))
            for rows in (
                user_rows[i : i + step] for i in range(0, len(user_rows), step)
            ):
                scores = np.einsum("uk,ki->ui", user_factors[rows], item_factors_t)
                in_chunk = np.isin(skip_rows, rows)
                scores[
                    np.searchsorted(rows, skip_rows[in_chunk]), skip_cols[in_chunk]
                ] = -np.inf
                for _ in range(min(places, len(member_idx))):
                    max_idx = np.arange(len(rows)), scores.argmax(axis=1)
                    update_top_k(
                        rows, scores[max_idx], item_ids[member_idx[max_idx[1]]]
                    )
                    scores[max_idx] = -np.inf

        filled = top_scores > -np.inf
        user_ids = np.broadcast_to(users["user"].to_numpy(), filled.shape)[filled]
        return pa.table(
            {"user": user_ids, "item": top_items[filled], "score": top_scores[filled]}
        )

    cogrouped = probes.groupBy("shard", "block").cogroup(
        members.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(score_block, "user bigint, item bigint, score float")
