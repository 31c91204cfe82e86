"""A large time-ordered table for iterative jobs that update progressively later rows."""

from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from railspark.plans.checkpoints import pin, pin_and_measure

MAX_LAYERS = 9
# Row time in integer seconds, because Spark does not push TIMESTAMP_NTZ filters down to Parquet.
SECOND_COLUMN = "second"


class Timeline:
    """A merge-on-read table of checkpointed layers, each with `SECOND_COLUMN` and a unique `key`.

    Reads return the latest version of each key. Updates append a layer instead of shuffling or
    rewriting existing ones. Each layer's files are sorted by time, so a scan from a given second
    can skip earlier row groups and pages using their statistics.
    """

    def __init__(self, key: str):
        self._key = key
        self._layers: list[DataFrame] = []

    def add(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append base or updated rows as a new layer and return the `pin_and_measure` result."""
        if len(self._layers) == MAX_LAYERS:
            # The base layer and the first update are the largest, so exclude them from compaction.
            compacted = self._newest(self._stacked(self._layers[2:]))
            self._layers[2:] = [pin(compacted.sortWithinPartitions(SECOND_COLUMN))]
        layer, metrics = pin_and_measure(
            df.sortWithinPartitions(SECOND_COLUMN), **aggregates
        )
        self._layers.append(layer)
        return layer, metrics

    def resumed(
        self, starts: DataFrame, group_col: str, position: Column, min_second: int
    ) -> DataFrame:
        """Return the latest rows whose `position` is at or after their group's `start` in `starts`.

        `starts` has one row per `group_col` value, and its other columns are added to the result.
        Updates must not change a row's group or position. Rows before `min_second` are not read.
        """
        recent = self._stacked(self._layers).filter(col(SECOND_COLUMN) >= min_second)
        return self._newest(
            recent.join(starts, group_col).filter(position >= col("start"))
        ).drop("start")

    def all(self) -> DataFrame:
        base, *update_layers = self._layers
        if not update_layers:
            return base
        updates = self._stacked(update_layers)
        return base.join(updates, self._key, "left_anti").unionByName(
            self._newest(updates)
        )

    def _stacked(self, layers: list[DataFrame]) -> DataFrame:
        columns = self._layers[0].columns
        indexed_layers = (
            df.selectExpr(*columns, f"{i} AS _layer") for i, df in enumerate(layers)
        )
        return reduce(DataFrame.union, indexed_layers)

    def _newest(self, df: DataFrame) -> DataFrame:
        if len(self._layers) > 1:
            row_num = row_number().over(
                Window.partitionBy(self._key).orderBy(desc("_layer"))
            )
            df = df.withColumn("_age", row_num).filter(col("_age") == 1)
        return df.drop("_layer", "_age")
