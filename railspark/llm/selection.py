"""Filter or replicate documents according to an operator's per-document decisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
)

from railspark.llm.text import doc_id, text_hash
from railspark.plans.joins import hint_shuffle


def row_struct(docs: DataFrame, without: str | None = None) -> Column:
    """Pack the columns into a struct to avoid name collisions with an operator's columns."""
    escaped_names = [
        name.replace("`", "``") for name in docs.columns if name != without
    ]
    return struct(*(col(f"`{name}`") for name in escaped_names))


def tiebreak_key(docs: DataFrame) -> Column:
    """Return a string sort key that breaks ties between rows with the same id and text."""
    return struct(isnull("text"), row_struct(docs, without="text")).cast("string")


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Replicate each document by the sum of its `copies` in `decisions`, keeping all columns.

    Rows are first deduplicated deterministically on `doc_id`, `text` and the `extra_keys` columns.
    The text is shuffled only once.
    """
    copy_counts = (
        decisions.filter(col("copies") > 0)
        .groupBy(struct("doc_id", "text_hash", *extra_keys).alias("key"))
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_docs = docs.select(
        struct(doc_id(), text_hash(), *extra_keys).alias("key"),
        tiebreak_key(docs).alias("rest"),
        row_struct(docs).alias("row"),
    )
    return (
        keyed_docs.withColumn(
            "rank", row_number().over(Window.partitionBy("key").orderBy("rest"))
        )
        .filter(col("rank") == 1)
        .join(hint_shuffle(copy_counts), "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row for each document marked as `kept` in `decisions`."""
    kept_keys = decisions.filter("kept").select("doc_id", "text_hash").distinct()
    return replicate_documents(docs, kept_keys.withColumn("copies", lit(1)))
