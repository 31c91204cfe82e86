"""Join helpers for skewed keys and for inputs of very different sizes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import inf
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from railspark.plans.checkpoints import pin

MIN_SALTS = 64
MAX_LISTED_KEYS = 1000
# Worst-case ratio of in-memory size to Parquet size. In memory, a row takes at least KEY_BYTES.
COMPRESSION_RATIO = 32
KEY_BYTES = 8
# A hash table uses over 100 bytes for even the narrowest row, so this is about 30 MB.
MAX_LOOKUP_ROWS = 200_000
# The file size and shuffle size of about 130,000 narrow rows.
SMALL_FILE_BYTES = 512 << 10
SMALL_SHUFFLE_BYTES = 2 << 20

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the broadcast thresholds to keep broadcast hash tables small.

    The driver builds the hash table, which can be tens of times larger than Spark's size estimate
    for a few Parquet columns. A lower threshold or an explicit adaptive threshold is preserved.
    """
    original_conf = {
        name: spark.conf.get(name, None)
        for name in (BROADCAST_THRESHOLD_SETTING, ADAPTIVE_BROADCAST_THRESHOLD_SETTING)
    }
    threshold = spark._jconf.autoBroadcastJoinThreshold()
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, min(threshold, SMALL_FILE_BYTES))
    if original_conf[ADAPTIVE_BROADCAST_THRESHOLD_SETTING] is None:
        spark.conf.set(
            ADAPTIVE_BROADCAST_THRESHOLD_SETTING, min(threshold, SMALL_SHUFFLE_BYTES)
        )
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame that is already partitioned by the join key so AQE can handle skew.

    AQE splits a skewed key on the other side across tasks only if both sides come directly from
    the join's own shuffle. A side that was just grouped or joined by the key would skip that
    shuffle and leave the skewed key in a single task.
    """
    return lookup_df.hint("rebalance")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a `table` with few rows per join key.

    The salt is a hash of the `spread_by` columns. Each `table` row is replicated only for the salts
    that occur with its key. The join is null-safe. `rows` is read twice, so materialize it first.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64(*spread_by), lit(max(MIN_SALTS, num_partitions)))
    salted = rows.withColumns({"_key": struct(*keys), "_salt": salt})
    replicated = (
        salted.select("_key", "_salt")
        .distinct()
        .join(hint_shuffle(_with_struct_key(table, keys)), "_key")
    )
    return salted.join(hint_shuffle(replicated), ["_key", "_salt"], how).drop(
        "_key", "_salt"
    )


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join to `table`, by broadcast if it fits the threshold and `salted_join` otherwise."""
    if not _fits_broadcast(table):
        return salted_join(rows, table, keys, spread_by)
    keyed = rows.withColumn("_key", struct(*keys))
    return keyed.join(broadcast(_with_struct_key(table, keys)), "_key", "left").drop(
        "_key"
    )


def hint_shuffle(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for inputs that grow together, so the plan is the same at any size."""
    return df.hint("merge")


def broadcast_or_shuffle(df: DataFrame) -> DataFrame:
    """Broadcast `df` if it is small, else shuffle both sides. The other side is never broadcast."""
    return broadcast(df) if _is_small(df) else hint_shuffle(df)


def hint_shuffle_if_large(table: DataFrame) -> DataFrame:
    """Prevent a table with many rows from being broadcast just because its files are small.

    Millions of seats or stops fit in a few megabytes of Parquet, but not in driver memory.
    """
    return (
        hint_shuffle(table)
        if _is_size_underestimated(table, MAX_LOOKUP_ROWS)
        else table
    )


def is_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return _broadcast_threshold(rows) >= 0


def hint_hash_join(keys: DataFrame) -> DataFrame:
    """Use a hash join when distinct `keys` filter a much wider table, to avoid sorting it."""
    return keys if _is_small(keys) else keys.hint("shuffle_hash")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to `keys` on all columns of `keys`. Null keys never match."""
    distinct_keys = prepare_for_skew_join(keys.dropna().distinct())
    return rows.join(distinct_keys, keys.columns, "left_semi").select(rows.columns)


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter like `semi_join`, optimized for a single key column with few values.

    Up to `MAX_LISTED_KEYS` keys are collected into an IN predicate. Unlike a join, it is pushed
    down to Parquet, which can then skip row groups using Bloom filters.
    """
    (key_col,) = keys.columns
    key_values = [
        value for (value,) in keys.dropna().limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if len(key_values) > MAX_LISTED_KEYS:
        return semi_join(table, keys)
    return table.filter(col(key_col).isin(key_values))


def prune_lookup(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a lookup `table`, keeping at least the rows that match `keys`.

    A left join from a few rows to a large table shuffles the whole table, because the left side
    cannot be broadcast. If the keys are within the broadcast threshold and the table is not, the
    matching rows are fetched in a single scan instead. Otherwise the table is returned unchanged.
    """
    if _is_small(table) or not _is_small(keys):
        return table
    return pin(table.join(keys, keys.columns, "left_semi").select(table.columns))


def _with_struct_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return table.withColumn("_key", struct(*keys)).drop(*keys)


def _is_small(rows: DataFrame) -> bool:
    return _fits_broadcast(rows) and not _is_size_underestimated(rows)


def _is_size_underestimated(rows: DataFrame, max_rows: float = inf) -> bool:
    """Return whether Spark would broadcast `rows` even though it is too large.

    It is too large if it has more than `max_rows` rows or its keys alone exceed the broadcast
    threshold. Rows are counted only when the file size estimate is too high to rule that out.
    """
    threshold = _broadcast_threshold(rows)
    max_rows = min(max_rows, threshold / KEY_BYTES)
    needs_count = (
        max_rows * KEY_BYTES / COMPRESSION_RATIO < _estimated_bytes(rows) <= threshold
    )
    return needs_count and rows.count() > max_rows


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the broadcast threshold."""
    return _estimated_bytes(rows) <= _broadcast_threshold(rows)


def _broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
