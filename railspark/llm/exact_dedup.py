"""Exact deduplication with skew-resistant salted aggregation, using only DataFrame operations.

Duplicates are aggregated in three stages: within each task, per digest and salt, then across
salts. Every stage groups by the full text as well as its digest, so a hash collision cannot merge
distinct texts. However often a text occurs, it reaches the final stage as one row per salt.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from railspark.llm.selection import tiebreak_key, row_struct
from railspark.llm.text import ascii_lower, doc_id, text_hash, text_or_empty
from railspark.plans.checkpoints import pin
from railspark.plans.joins import hint_shuffle, prepare_for_skew_join

NUM_SALTS = 256
# Number of hash slots. Bounds the size of the broadcast list of slots that contain duplicates.
SLOTS = 1 << 22

Transform = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Transform = ascii_lower,
    digest: Transform = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `text_hash` for every row.

    Documents are duplicates if their full texts match after `normalise`; null is treated as empty.
    Each group keeps the row with the largest ID, or a null ID only if there is no other. Identical
    rows are treated like any other duplicates: all count toward `group_size`, and exactly one row
    per group is marked `kept`.
    """
    rows = docs.select(_key(), normalise(text_or_empty()).alias("content"))
    digests = pin(
        rows.select("key", digest(col("content")).alias("digest"), _hash_slot())
    )
    slots = _find_duplicate_slots(digests)
    unique = digests.join(slots, "slot", "left_anti").withColumns(
        {
            "keep_id": col("key.doc_id"),
            "group_size": lit(1).cast("long"),
            "kept": lit(True),
        }
    )
    candidates = _select_candidates(rows, slots, digest, salts)
    resolved = _join_duplicate_groups(
        candidates, _aggregate_duplicate_groups(candidates)
    ).withColumns(
        {"keep_id": col("winner.key.doc_id"), "kept": col("row") == col("winner.row")}
    )
    columns = ["key.doc_id", "keep_id", "group_size", "kept", "digest", "key.text_hash"]
    return unique.select(columns).union(resolved.select(columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per text, as chosen by `find_exact_duplicates`, with all input columns.

    Ties between rows that differ only in other columns are broken deterministically. Rows that are
    not duplicate candidates pass directly from the scan to the output.
    """
    key = _key().withField("rest", xxhash64(tiebreak_key(docs))).alias("key")
    content = ascii_lower(text_or_empty()).alias("content")
    rows = docs.select(key, content, row_struct(docs).alias("whole"))
    slots = _find_duplicate_slots(
        rows.select(sha256(col("content")).alias("digest"), _hash_slot())
    )
    unique = rows.select("whole", _hash_slot()).join(slots, "slot", "left_anti")
    candidates = _select_candidates(rows, slots, sha256, NUM_SALTS)
    deduplicated = candidates.join(
        hint_shuffle(_aggregate_duplicate_groups(candidates).select("winner.row")),
        "row",
        "left_semi",
    )
    return unique.select("whole.*").union(deduplicated.select("whole.*"))


def _key() -> Column:
    return struct(doc_id(), text_hash()).alias("key")


def _hash_slot() -> Column:
    return pmod(xxhash64("content"), lit(SLOTS)).alias("slot")


def _find_duplicate_slots(digests: DataFrame) -> DataFrame:
    """Return the hash slots that contain a repeated digest. Texts in all other slots are unique."""
    duplicates = digests.groupBy("digest", "slot").count().filter(col("count") > 1)
    return broadcast(pin(duplicates.select("slot").distinct()))


def _select_candidates(
    rows: DataFrame, slots: DataFrame, digest: Transform, salts: int
) -> DataFrame:
    """Select and salt candidate duplicates during the scan, without shuffling any text."""
    return pin(
        rows.withColumn("slot", _hash_slot())
        .join(slots, "slot", "left_semi")
        .withColumn("digest", digest(col("content")))
        .withColumn("salt", spark_partition_id() % salts)
        .withColumn("row", monotonically_increasing_id())
    )


def _aggregate_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Return one row per text with its `winner`, its `group_size` and the `salts` it occurs in.

    The salt is derived from the partition ID, so the first aggregation's partial phase acts as a
    map-side combine: each task emits one row per text, however many duplicates it read.
    """
    salted_groups = candidates.groupBy("digest", "salt", "content").agg(
        F.max(struct("key", "row")).alias("winner"), count("*").alias("group_size")
    )
    return pin(
        salted_groups.groupBy("digest", "content").agg(
            F.max("winner").alias("winner"),
            F.sum("group_size").alias("group_size"),
            collect_list("salt").alias("salts"),
        )
    )


def _join_duplicate_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Join rows to their groups on digest and salt, reshuffling text only on digest collisions."""
    text_count = count("*").over(Window.partitionBy("digest"))
    collisions = pin(
        groups.select("digest", text_count.alias("n")).filter("n > 1").select("digest")
    )
    salted_groups = groups.withColumn("salt", explode("salts"))

    def join_subset(how: str, join_keys: list[str]) -> DataFrame:
        left, right = (
            df.join(collisions, "digest", how) for df in (candidates, salted_groups)
        )
        joined = left.join(prepare_for_skew_join(right), join_keys)
        return joined.select("key", "row", "digest", "winner", "group_size")

    return join_subset("left_anti", ["digest", "salt"]).union(
        join_subset("left_semi", ["digest", "salt", "content"])
    )
