"""Station ingestion from GeoJSON map exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railspark.functions.verdicts import is_accepted
from railspark.jobs.scope import batch_job
from railspark.plans.checkpoints import pin
from railspark.plans.numbering import number_rows
from railspark.sources.geojson import (
    parse_map_files,
    read_map_files,
    extract_station_names,
)
from railspark.sources.store import Append, Store

UNREADABLE_FILES = "station_file_rejected"


def load_station_folder(store: Store, folder: str) -> None:
    """Run `load_stations` on all files under a folder."""
    load_stations(store, read_map_files(store.spark, folder))


@batch_job
def load_stations(store: Store, files: DataFrame) -> None:
    """Insert new station names from GeoJSON files, given as `file_name` and `body` columns.

    Unreadable files are recorded in `UNREADABLE_FILES`. Loading a file is idempotent.
    """
    parsed = pin(parse_map_files(files))
    unreadable = (
        parsed.filter(~is_accepted()).select("file_name", "digest", "reason").distinct()
    )
    store.publish(
        add_new_stations(store, extract_station_names(parsed)),
        store.upsert(UNREADABLE_FILES, unreadable, "file_name", "digest"),
    )


def add_new_stations(store: Store, names: DataFrame) -> Append:
    """Build a write that appends a station with a null city for each distinct new name."""
    new_names = names.join(store.read("station"), "station_name", "left_anti")
    new_stations = number_rows(
        new_names, ["station_name"], "station_id", store.next_id("station")
    )
    return Append("station", new_stations.withColumn("station_city", lit(None)))
