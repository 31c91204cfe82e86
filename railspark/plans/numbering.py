"""Scalable consecutive row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from railspark.functions.verdicts import if_accepted, is_accepted
from railspark.plans.checkpoints import pin


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers as `output_col`, starting at `first`.

    `order_by` must have no ties. Rows are range-sorted, numbered within each partition and
    checkpointed, so the numbers are stable across retries. Only one row per partition is collected.
    """
    return number_rows_unordered(df.orderBy(*order_by), output_col, first)


def number_rows_unordered(df: DataFrame, output_col: str, first: int = 1) -> DataFrame:
    """Add row numbers like `number_rows`, but in the existing order to avoid shuffling the rows."""
    indexed = pin(
        df.withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed.groupBy("_partition").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = first - min_id
        first += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_partition")]
    return indexed.withColumn(output_col, col("_place") + offset).drop(
        "_partition", "_place"
    )


def number_accepted(
    verdicts: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int
) -> DataFrame:
    """Assign consecutive IDs to accepted rows, starting at `first`. Rejected rows get null."""
    numbered = number_rows(verdicts, [~is_accepted(), *order_by], output_col, first)
    return numbered.withColumn(output_col, if_accepted(output_col))
