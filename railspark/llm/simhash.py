"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r have a midpoint. Each distinct fingerprint therefore
emits all variants within half the radius, and fingerprints that share a variant are candidates.
Bucket size is bounded by the size of the Hamming ball (65 for r = 2), so there are no hot keys
regardless of the corpus.
"""

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from railspark.llm.selection import select_kept_documents
from railspark.llm.text import doc_id, text_hash, text_or_empty
from railspark.llm.workers import map_rows
from railspark.plans.checkpoints import pin
from railspark.plans.components import connected_components
from railspark.plans.joins import look_up

BITS = 64
SEED = 42
SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half the shingles, including duplicates. A
    text shorter than `shingle_words` is a single shingle, and a text without words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return verified edges (`node`, `neighbour`) connecting fingerprints within `max_distance`.

    `fingerprints` must contain distinct `fingerprint` values. All fingerprints sharing a variant are
    within the radius of its anchor: the smallest fingerprint within `max_distance // 2` bits of the
    variant. Linking each to the anchor gives the same connected components without listing all pairs.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(BITS), distance)
    ]
    hamming_ball = lit(np.array(flip_masks, np.uint64).view(np.int64))
    flip_mask = col("flip")
    variant = col("variant")
    original = variant.bitwiseXOR(flip_mask)
    anchor = F.min(when(bit_count(flip_mask) <= max_distance // 2, original))
    distance = bit_count(col("node").bitwiseXOR(col("neighbour")))
    return (
        fingerprints.select("fingerprint", explode(hamming_ball).alias("flip"))
        .select(col("fingerprint").bitwiseXOR(flip_mask).alias("variant"), flip_mask)
        .select(
            original.alias("node"),
            anchor.over(Window.partitionBy(variant)).alias("neighbour"),
        )
        .filter(distance.between(1, max_distance))
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and `text_hash` for each row.

    Documents within Hamming distance `max_distance` are linked. `component_id` is the smallest id
    in the connected component, and that document is marked `kept`. Null and blank texts have
    fingerprint zero and are linked like any other. Null ids sort last. Duplicate rows get identical
    results; if different texts share the smallest id, only one is kept. Long texts are not truncated.
    """
    hashed_docs = pin(
        map_rows(
            docs.select(
                doc_id(), text_hash(), text_or_empty().cast("binary").alias("text")
            ),
            lambda key, digest, text: [(key, digest, fingerprint(text, shingle_words))],
            "doc_id long, text_hash long, fingerprint long",
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    fingerprints = pin(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    components = connected_components(link_fingerprints(repartitioned, max_distance))

    linked = pin(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    canonical_docs = pin(linked.groupBy("lowest").agg(F.min("first").alias("leader")))
    resolved = look_up(linked, canonical_docs, ["lowest"], spread_by=["fingerprint"])
    canonical_lookup = pin(
        fingerprints.join(
            resolved.select("fingerprint", "leader"), "fingerprint", "left"
        ).select("fingerprint", coalesce("leader", "first").alias("leader"))
    )
    return look_up(
        hashed_docs,
        canonical_lookup,
        ["fingerprint"],
        spread_by=["doc_id", "text_hash"],
    ).select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per component found by `find_near_duplicates`, preserving all columns."""
    return select_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
