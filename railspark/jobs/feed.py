"""Export the timetable as CSV files for journey planners.

Each export creates a release: a subfolder of the feed folder, with one folder of UTF-8 files per
table. The highest-numbered pointer file in `releases` identifies the current release. It is written
last, so exports appear atomically to readers, and a release in use is never modified.

The files follow RFC 4180, except that they use LF line endings. Nulls are written as empty fields,
and empty strings as a pair of quotes.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from railspark.operators.feed import Feed, build_feed
from railspark.plans.checkpoints import temporary_pins
from railspark.sources.files import Folder
from railspark.sources.snapshot import Snapshot

FEED_SCHEMAS = {
    "stations": "station_id BIGINT, station_name STRING, station_city STRING",
    "trips": "trip_id BIGINT, travel_train STRING, runs BIGINT",
    "stop_times": """
        trip_id BIGINT, travel_stop_number INT, station_id BIGINT, arrival_time STRING,
        departure_time STRING""",
    "service_dates": "trip_id BIGINT, service_date DATE, runs BIGINT",
    "skipped_travels": "travel_id BIGINT, reason STRING",
}
# Tables whose strings may contain line breaks, so their files cannot be split across tasks.
TABLES_WITH_NAMES = ("stations", "trips")
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_timetable_feed(snapshot: Snapshot, feed_dir: str) -> None:
    """Export the timetable to `feed_dir` as a new release that supersedes earlier ones."""
    pointers = _list_pointer_files(snapshot.spark, feed_dir)
    release_number = int(pointers[-1].removesuffix(".txt")) + 1 if pointers else 1
    release = f"{release_number:06d}-{uuid4().hex[:12]}"
    with temporary_pins(snapshot.spark):
        for table, df in build_feed(snapshot)._asdict().items():
            df.write.options(**CSV_OPTIONS).csv(f"{feed_dir}/{release}/{table}")
    _releases_folder(snapshot.spark, feed_dir).create_text(
        f"{release_number:010d}.txt", release
    )


def read_feed(spark: SparkSession, feed_dir: str) -> Feed:
    """Read the tables of the current release in `feed_dir`."""
    pointers = _list_pointer_files(spark, feed_dir)
    if not pointers:
        raise FileNotFoundError(f"no feed was exported to {feed_dir}")
    release = _releases_folder(spark, feed_dir).read_text(pointers[-1])

    def read_csv_table(table: str) -> DataFrame:
        # By default Spark also reads quoted empty strings as null. Set `nullValue` to a unique
        # sentinel so that only unquoted empty fields are null.
        options = CSV_OPTIONS | {
            "nullValue": uuid4().hex,
            "multiLine": table in TABLES_WITH_NAMES,
        }
        reader = spark.read.schema(FEED_SCHEMAS[table]).options(
            **options, mode="FAILFAST"
        )
        return reader.csv(f"{feed_dir}/{release}/{table}")

    return Feed(*map(read_csv_table, Feed._fields))


def _releases_folder(spark: SparkSession, feed_dir: str) -> Folder:
    return Folder(spark, f"{feed_dir}/releases")


def _list_pointer_files(spark: SparkSession, feed_dir: str) -> list[str]:
    return sorted(
        name
        for name in _releases_folder(spark, feed_dir).names()
        if name.endswith(".txt")
    )
