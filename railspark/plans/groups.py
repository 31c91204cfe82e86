"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, which is fastest for non-skewed groups and
is used for them. Groups with a hot key (more than `spark.railspark.maxGroupRows` rows) are instead
sorted globally and split into blocks. Each block is partially aggregated, the combined result of
the preceding blocks is prepended as a carry-in row, and the same window then runs per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from railspark.plans.checkpoints import pin, pin_and_measure

MAX_GROUP_ROWS_SETTING = "spark.railspark.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

Order = Sequence[Column | str]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a group.

    It must be associative and commutative so that partial results can be merged in any order.
    """

    value: Column
    aggregate: Callable[[str], Column]
    finish: Callable[[Column], Column] = lambda result: result


def preceding_sum(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, returning 0 if there are none."""
    return RunningAggregate(value, F.sum, zeroifnull)


def preceding_count() -> RunningAggregate:
    """Count the preceding rows."""
    return preceding_sum(lit(1))


def preceding_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min)


def preceding_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max)


class WindowPass:
    """Running aggregates computed over the same window. `per` adds extra partition columns."""

    def __init__(self, per: Sequence[str] = (), **columns: RunningAggregate):
        self.per = list(per)
        self.columns = columns
        self.derived: dict[str, Column] = {}

    def then(self, **derived: Column) -> Self:
        """Set the columns to derive from the running aggregates before the next pass."""
        self.derived = derived
        return self

    def finish(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self.derived) if self.derived else rows

    def values(self) -> dict[str, Column]:
        return {name: agg.value for name, agg in self.columns.items()}

    def totals(self) -> list[Column]:
        return [
            agg.finish(agg.aggregate(name)).alias(name)
            for name, agg in self.columns.items()
        ]

    def over_earlier(self, keys: Sequence[str], order_by: Order) -> dict[str, Column]:
        window = (
            Window.partitionBy(*keys, *self.per)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg.finish(agg.aggregate(name).over(window))
            for name, agg in self.columns.items()
        }


class Groups:
    """A grouping by key columns with hot key detection. Null is treated as a valid key.

    Hot keys are detected once and can be reused for any DataFrame with a similar key distribution,
    such as a later version of the same rows. Which keys are considered hot never affects results.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: str,
        limit: int | None = None,
        size: int | None = None,
    ):
        """Detect hot keys, unless the total row count `size` is known and within the limit."""
        self.keys = list(keys)
        self.limit = limit or max_group_rows(rows.sparkSession)
        self.any_hot = False
        if size is None or size > self.limit:
            hot_keys = rows.groupBy(*keys).count().filter(col("count") > self.limit)
            hot_keys = hot_keys.select(struct(*keys).alias("_hot_key"))
            self._hot_keys, metrics = pin_and_measure(hot_keys, keys=count("*"))
            self.any_hot = metrics["keys"] > 0

    def within(self, subset: DataFrame) -> "Groups":
        """Return the grouping for a subset of the rows, which may no longer have any hot keys."""
        return Groups(subset, *self.keys, limit=self.limit) if self.any_hot else self

    def apply(
        self,
        rows: DataFrame,
        ordinary: Callable[[DataFrame], DataFrame],
        hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `hot` to hot-key rows and the equivalent `ordinary` to the rest, then union."""
        if not self.any_hot:
            return ordinary(rows)
        rows = pin(rows)
        is_hot = struct(*self.keys) == col("_hot_key")
        return ordinary(rows.join(self._hot_keys, is_hot, "left_anti")).unionByName(
            hot(rows.join(self._hot_keys, is_hot, "left_semi"))
        )

    def accumulate(
        self, rows: DataFrame, order_by: Order, *passes: WindowPass
    ) -> DataFrame:
        """Add each pass's running aggregates in order. Later passes may use earlier results."""
        return self.apply(
            rows,
            lambda subset: self._accumulate_whole(subset, order_by, passes),
            lambda subset: self.accumulate_in_blocks(subset, order_by, *passes),
        )

    def accumulate_in_blocks(
        self, rows: DataFrame, order_by: Order, *passes: WindowPass
    ) -> DataFrame:
        """Compute `accumulate` block by block, for rows already known to have hot keys."""
        rows = (
            rows.orderBy(*self.keys, *order_by)
            .withColumn("_place", monotonically_increasing_id())
            .withColumn("_block", expr(f"_place DIV {self.limit}"))
        )
        carry_in_first = [asc_nulls_first("_place")]
        for window_pass in passes:
            inputs = pin(rows).withColumns(window_pass.values())
            carry_in_rows = (
                inputs.groupBy(*self.keys, *window_pass.per, "_block")
                .agg(*window_pass.totals())
                .withColumns(window_pass.over_earlier(self.keys, ["_block"]))
            )
            rows = (
                inputs.unionByName(carry_in_rows, allowMissingColumns=True)
                .withColumns(
                    window_pass.over_earlier([*self.keys, "_block"], carry_in_first)
                )
                .filter(col("_place").isNotNull())
                .transform(window_pass.finish)
            )
        return rows.drop("_place", "_block")

    def _accumulate_whole(
        self, rows: DataFrame, order_by: Order, passes: Sequence[WindowPass]
    ) -> DataFrame:
        for window_pass in passes:
            rows = rows.withColumns(window_pass.values()).withColumns(
                window_pass.over_earlier(self.keys, order_by)
            )
            rows = window_pass.finish(rows)
        return rows
