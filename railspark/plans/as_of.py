"""As-of join that matches each row to the latest preceding event with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from railspark.plans.checkpoints import pin
from railspark.plans.groups import Groups, WindowPass, preceding_max


def with_latest_event(
    df: DataFrame,
    order_col: Column,
    events: DataFrame,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct `output_col` with the latest matching event strictly before `order_col`.

    `events` must contain the join keys and a `turn` ordering column, plus any payload columns.
    Rows and events are unioned into one sequence per key instead of joined, so the cost stays
    linear even if a key has many of both.
    """
    payload_columns = [
        column for column in events.columns if column not in (*keys, "turn")
    ]
    event_structs = events.select(
        *keys,
        col("turn").alias("_turn"),
        struct("turn", *payload_columns).alias("_event")
    )
    combined = pin(
        df.withColumn("_turn", order_col).unionByName(
            event_structs, allowMissingColumns=True
        )
    )
    is_event = col("_event").isNotNull()
    return (
        Groups(combined, *keys)
        .accumulate(
            combined,
            ["_turn", is_event],
            WindowPass(**{output_col: preceding_max(col("_event"))}),
        )
        .filter(~is_event)
        .drop("_turn", "_event")
    )
