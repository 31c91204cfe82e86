"""Merge validated status updates into their target table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from railspark.functions.verdicts import is_accepted


def with_latest_status(
    target: DataFrame, validated: DataFrame, key: str, status_col: str
) -> DataFrame:
    """Set `status_col` to each row's latest accepted `new_status`, even if that value is null."""
    latest = (
        validated.filter(is_accepted())
        .groupBy(key)
        .agg(F.max(struct("changed_at", "change_id", "new_status")).alias("latest"))
    )
    merged_status = when(col("latest").isNull(), col(status_col)).otherwise(
        col("latest.new_status")
    )
    return (
        target.join(latest, key, "left")
        .withColumn(status_col, merged_status)
        .select(target.columns)
    )


def with_change_counts(target: DataFrame, validated: DataFrame, key: str) -> DataFrame:
    """Add `accepted_changes` and `rejected_changes` counts to each target row."""
    counts = validated.groupBy(key).agg(
        count_if(is_accepted()).alias("accepted_changes"),
        count_if(~is_accepted()).alias("rejected_changes"),
    )
    return target.join(counts, key, "left").fillna(
        0, ["accepted_changes", "rejected_changes"]
    )
