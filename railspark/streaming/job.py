"""Shared streaming infrastructure: file source, exactly-once commits and event-time buffering."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from railspark.functions.times import add_minutes
from railspark.functions.verdicts import is_true
from railspark.plans.checkpoints import pin, pin_and_measure, temporary_pins
from railspark.sources.ledger import Ledger
from railspark.sources.logs import EventType
from railspark.sources.schemas import SCHEMAS
from railspark.sources.store import Replace, Store, Write

ALLOWED_DELAY_MINUTES = 5
END_OF_TIME = "9999-12-31 00:00:00"


def read_stream(
    spark: SparkSession, input_dir: str, table: str, **options: Any
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(str(input_dir))
    )


def is_late(time_column: str) -> Column:
    """Return whether an event was received more than the allowed delay after its event time."""
    return col("received_at") > add_minutes(time_column, ALLOWED_DELAY_MINUTES)


class StreamJob(ABC):
    """Commits one store version per micro-batch of the source table `reads`.

    The batch id is committed with the data, so a batch that Spark replays after a failure is
    detected and skipped.
    """

    name: str
    reads: str

    def __init__(self, store: Store):
        self.store = store

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. By default it stops after processing all available data."""
        return (
            self.prepare(stream)
            .writeStream.option(
                "checkpointLocation", f"{self.store.root}/_streams/{self.name}"
            )
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._on_batch)
            .start()
        )

    def finish(self) -> None:
        """Flush any buffered events. Call only when no more input will arrive."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, marks: dict[str, Any]) -> None:
        """Commit the changes from one prepared micro-batch together with its progress `marks`."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_key = f"{self.name} batch"
        with temporary_pins(self.store.spark):
            # Even a skipped batch must be materialized, or Spark cannot commit its own state.
            materialized_df = pin(batch_df, reader=self.store.spark)
            if batch_id > self.store.mark(batch_id_key, -1):
                self.apply(materialized_df, {batch_id_key: batch_id})


class BufferedStreamJob(StreamJob):
    """Buffers events until no earlier event can still arrive.

    The stream is ordered by `received_at` and events may be delayed by up to five minutes, so the
    input is complete up to the watermark, five minutes behind the latest arrival. Newer events are
    buffered in a table. Unlike keyed streaming state, a table lets many tasks process one hot key
    (a seat or account), and can be flushed when the input ends.
    """

    kind: EventType

    @property
    def reads(self) -> str:
        return self.kind.log.table

    @property
    def waiting_table(self) -> str:
        return f"{self.name}_waiting"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.kind.rows(stream)

    def apply(self, batch_df: DataFrame, marks: dict[str, Any]) -> None:
        time_column = self.kind.log.time_column
        prev_watermark = _timestamp_literal(self.store.mark(self._horizon_mark))
        events = batch_df.withColumn(
            "late", is_late(time_column) | is_true(col(time_column) < prev_watermark)
        )
        if self.store.has(self.waiting_table):
            events = events.unionByName(self.store.read(self.waiting_table))
        batch_watermark = add_minutes(F.max("received_at"), -ALLOWED_DELAY_MINUTES)
        events, metrics = pin_and_measure(
            self.undecided(events.distinct()),
            calls=count("*"),
            horizon=greatest(prev_watermark, batch_watermark).cast("string"),
        )
        if metrics["calls"] and metrics["horizon"] == END_OF_TIME:
            raise RuntimeError(f"{self.name} was finished, but more calls have arrived")
        self._advance(events, metrics["horizon"], marks)

    def finish(self) -> None:
        if self.store.has(self.waiting_table):
            with temporary_pins(self.store.spark):
                self._advance(
                    self.undecided(self.store.read(self.waiting_table)), END_OF_TIME, {}
                )

    def undecided(self, events: DataFrame) -> DataFrame:
        """Return the events not yet processed by this or any other job."""
        return events

    @abstractmethod
    def decide(
        self, on_time_df: DataFrame, late_df: DataFrame, watermark: Column
    ) -> tuple[list[Write], DataFrame]:
        """Return the writes that are final at the watermark, and the events to keep buffering."""

    @property
    def _horizon_mark(self) -> str:
        return f"{self.name} horizon"

    def _advance(
        self, events: DataFrame, watermark: str | None, marks: dict[str, Any]
    ) -> None:
        late_flag = col("late")
        writes, pending = self.decide(
            events.filter(~late_flag).drop("late"),
            events.filter(late_flag).drop("late"),
            _timestamp_literal(watermark),
        )
        pending = Replace(self.waiting_table, pending.withColumn("late", lit(False)))
        self.store.publish(
            *writes, pending, marks=marks | {self._horizon_mark: watermark}
        )


class EventTimeOrderedJob(BufferedStreamJob):
    """Processes events in event-time order and rejects late ones with reason LATE."""

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.store, self.kind)

    def undecided(self, events: DataFrame) -> DataFrame:
        return self.ledger.undecided(events)

    def decide(
        self, on_time_df: DataFrame, late_df: DataFrame, watermark: Column
    ) -> tuple[list[Write], DataFrame]:
        is_ready = col(self.kind.log.time_column) < watermark
        decisions = self.judge(on_time_df.filter(is_ready)).unionByName(
            late_df.withColumn("reason", lit("LATE")), allowMissingColumns=True
        )
        return self.carry_out(decisions, watermark), on_time_df.filter(~is_ready)

    @abstractmethod
    def judge(self, events: DataFrame) -> DataFrame:
        """Accept or reject `events`, all of which are later than any previously evaluated."""

    @abstractmethod
    def carry_out(self, decisions: DataFrame, watermark: Column) -> list[Write]:
        """Build the writes that apply and record the decisions."""


def _timestamp_literal(value: str | None) -> Column:
    return lit(value).cast("timestamp_ntz")
