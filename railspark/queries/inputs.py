"""Default arguments and input helpers shared by the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from railspark.plans.checkpoints import new_output_path
from railspark.sources.logs import EventType
from railspark.sources.snapshot import read_table
from railspark.sources.store import Store

# When the snapshot was taken.
AS_OF = datetime(2025, 2, 10, 9, 0)
# Models are trained on data before this time and score the rest.
TRAINING_CUTOFF = datetime(2025, 1, 27)
# Travels that departed before this time are purged.
PURGE_CUTOFF = datetime(2025, 1, 15)
# Inclusive date range in which all travels are cancelled.
SUSPENSION = (date(2025, 2, 11), date(2025, 2, 13))
SEED = 42


def entries(spark: SparkSession, folder: str, event_type: EventType) -> DataFrame:
    """Read deduplicated events of the given type from the log in `folder`."""
    return event_type.entries(read_table(spark, folder, event_type.log.table))


def create_store(spark: SparkSession, folder: str | None = None) -> Store:
    """Create a new store from the snapshot in `folder`, or an empty one if `folder` is None."""
    return Store(spark, new_output_path(spark, "store"), source=folder)
