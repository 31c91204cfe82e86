"""Test that the plan utilities return the same results regardless of grouping and partitioning."""

import random
from collections import defaultdict
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from railspark.functions.turns import request_order_key, order_key_before
from railspark.operators.booking.balances import with_balance_before
from railspark.operators.booking.holds import grant_claims
from railspark.plans.checkpoints import (
    RollingCheckpoint,
    pin,
    get_shared_dir,
    temporary_pins,
)
from railspark.plans.groups import Groups, WindowPass, preceding_max, preceding_sum
from railspark.plans.joins import look_up, prune_lookup, salted_join
from railspark.plans.numbering import number_rows
from tests.support.tables import at

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
limits = st.sampled_from([2, 5, 1000])


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.none() | st.integers(-3, 3)),
        min_size=15,
    ),
    limits,
)
def test_running_aggregates(spark, pairs, limit):
    rows = [(seq, key, value) for seq, (key, value) in enumerate(pairs)]
    values_by_key, expected = defaultdict(list), []
    for seq, key, value in rows:
        values = values_by_key[key]
        running_max = max(values_by_key[key], default=None)
        expected.append(
            (
                seq,
                key,
                value,
                sum(values),
                running_max,
                None if running_max is None else running_max + 1,
            )
        )
        values_by_key[key] += [] if value is None else [value]

    df = pin(
        spark.createDataFrame(rows[::-1], "turn int, key int, value int").coalesce(1)
    )
    value = col("value")
    window_pass = WindowPass(total=preceding_sum(value), top=preceding_max(value)).then(
        next=col("top") + 1
    )
    result_df = Groups(df, "key", limit=limit).accumulate(df, ["turn"], window_pass)
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("limit", [2, 9, 1000])
def test_debits_exceeding_balance_are_skipped(spark, hot_keys, limit):
    """Use many accounts so that the last affordable debits occur in every order and block."""
    rng, rows, expected = random.Random(limit), [], []
    for user in range(400):
        balance = opening_balance = Decimal(rng.choice([-1, 85, 170, 250, "259.99"]))
        for _ in range(rng.randint(1, 40)):
            price = rng.choice([10, 20, 30, 50, 90, 200])
            is_due = rng.random() < 0.8
            rows.append((len(rows), user or None, price, is_due, opening_balance))
            expected.append(balance)
            balance -= price if is_due and price <= balance else 0

    schema = "turn int, user_id int, price bigint, due boolean, opening_balance decimal(10,2)"
    df = pin(spark.createDataFrame(rng.sample(rows, len(rows)), schema))
    accounts = Groups(df, "user_id", limit=limit)
    result_df = with_balance_before(df, accounts, ["turn"], col("due"), 10, 200)
    assert [row.balance_before for row in sorted(result_df.collect())] == expected


def test_many_small_debits_after_large_rejected_debit(spark):
    """The balance is exhausted halfway through the account's 200,000 debits."""
    price = when(col("id") == 0, 2_000_000).otherwise(10).alias("price")
    opening_balance = lit(1_000_005).cast("decimal(10,2)").alias("opening_balance")
    df = pin(
        spark.range(200_001).select(
            "id", lit(1).alias("user_id"), price, opening_balance
        )
    )
    accounts = Groups(df, "user_id", limit=300_000)
    result_df = with_balance_before(df, accounts, ["id"], lit(True), 10, 2_000_000)
    expected = greatest(1_000_005 - 10 * greatest(col("id") - 1, lit(0)), lit(5))
    assert result_df.filter(col("balance_before") == expected).count() == 200_001


@pytest.mark.parametrize("limit", [3, 30, 1000])
def test_seat_is_granted_to_first_claim_after_previous_expires(spark, hot_keys, limit):
    rng, rows, expected = random.Random(limit), [], []
    for seat in range(200):
        available_at = 0
        for minute in sorted(rng.choices(range(60), k=rng.randint(1, 60))):
            request_id = len(rows) if rng.random() < 0.9 else None
            rows.append(
                (seat, at(minute), at(end := minute + rng.randint(1, 10)), request_id)
            )
            if request_id is None or minute >= available_at:
                available_at = max(available_at, end)
                expected += [] if request_id is None else [(request_id,)]

    schema = (
        "seat_id int, requested_at timestamp_ntz, end timestamp_ntz, request bigint"
    )
    indexed_rows = [(*row, i) for i, row in enumerate(rows)]
    claims_df = pin(
        spark.createDataFrame(indexed_rows, f"{schema}, request_id bigint").select(
            "seat_id",
            request_order_key().alias("turn"),
            order_key_before(col("end")).alias("until"),
            col("request").alias("request_id"),
        )
    )
    assert (
        sorted(
            grant_claims(claims_df, Groups(claims_df, "seat_id", limit=limit)).collect()
        )
        == expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark, hot_keys):
    numbered_df = number_rows(
        spark.range(1000).repartition(7), [desc("id")], "number", 2**40
    )
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(numbered_df.collect()) == [(n, 2**40 + 999 - n) for n in range(1000)]


def test_checkpoint_is_written_to_configured_dir(spark):
    (file,) = pin(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_only_temporary_checkpoints_are_removed(spark):
    retained_df = pin(spark.range(1, numPartitions=1))
    with temporary_pins(spark):
        (file,) = pin(retained_df).inputFiles()
    assert not Path(file.removeprefix("file://")).exists()
    assert pin(retained_df).count() == 1


def test_rolling_checkpoint_retains_only_last_two_iterations(spark):
    checkpoint, files = RollingCheckpoint(spark), []
    for _ in range(4):
        checkpoint.advance()
        files += checkpoint.pin(spark.range(1, numPartitions=1)).inputFiles()
    assert [Path(file.removeprefix("file://")).exists() for file in files] == [
        0,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("join", [salted_join, look_up])
def test_skewed_or_null_join_key_is_spread_across_tasks(spark, hot_keys, join):
    df = spark.range(900).select(
        "id", when(col("id") % 3 == 0, col("id") % 2).alias("key")
    )
    lookup_df = pin(
        spark.createDataFrame([(None, "null"), (0, "zero")], "key long, name string")
    )
    joined = (
        join(df, lookup_df, ["key"], ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert {(row.key, row.name) for row in joined} == {
        (None, "null"),
        (0, "zero"),
        (1, None),
    }
    assert len(joined) == 900
    assert len({row.task for row in joined if row.key is None}) >= 4


def test_lookup_is_pruned_only_when_keys_fit_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    small_df = spark.range(3)
    medium_df = spark.range(30)
    large_df = spark.range(3000)
    assert prune_lookup(large_df, small_df).count() == 3
    assert prune_lookup(large_df, spark.range(2000)) is large_df
    assert prune_lookup(medium_df, small_df) is medium_df


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
