"""Backfill a streaming job from historical data, such as an archived log."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx, zeroifnull

from railspark.functions.times import epoch_seconds
from railspark.sources.files import Folder
from railspark.streaming.job import StreamJob, read_stream


def backfill(
    job: StreamJob,
    df: DataFrame,
    time_column: str = "received_at",
    num_batches: int = 3,
) -> None:
    """Replay `df` in `time_column` order, in roughly equal batches, then finish the job.

    The job is stopped after each batch and resumed from its checkpoint for the next, so it can
    never pick up a later batch's files before an earlier one's. After a failure, calling this
    again resumes after the last fully written batch.
    """
    spark = job.store.spark
    input_dir = f"{job.store.root}/_inbox/{job.name}"

    def process_available() -> None:
        job.start(
            read_stream(spark, input_dir, job.reads, recursiveFileLookup=True)
        ).awaitTermination()

    epoch_second = zeroifnull(epoch_seconds(time_column))
    if (last_batch_end := _last_delivered_second(spark, input_dir)) is not None:
        df = df.filter(epoch_second > last_batch_end)
        process_available()
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    batch_ends = df.agg(percentile_approx(epoch_second, quantiles)).first()[0] or [
        last_batch_end or 0
    ]
    for batch_end in sorted(set(batch_ends)):
        df.filter(epoch_second <= batch_end).write.parquet(
            f"{input_dir}/{batch_end}_{uuid4().hex}"
        )
        process_available()
        df = df.filter(epoch_second > batch_end)
    job.finish()


def _last_delivered_second(spark: SparkSession, input_dir: str) -> int | None:
    """Return the last epoch second covered by a complete batch, parsed from its directory name."""
    names = Folder(spark, input_dir).names()
    complete = [
        name
        for name in names
        if "_SUCCESS" in Folder(spark, f"{input_dir}/{name}").names()
    ]
    return max((int(name.split("_")[0]) for name in complete), default=None)
