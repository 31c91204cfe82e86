"""Aggregates that are updated incrementally as rows arrive, in any order."""

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window, zeroifnull

from railspark.functions.money import MONEY_TOTAL
from railspark.functions.names import is_blank, name_key
from railspark.functions.verdicts import first_failure, is_accepted
from railspark.operators.revenue import monthly_aggregates, sale_month, with_mean_price
from railspark.plans.checkpoints import pin
from railspark.plans.joins import prune_lookup
from railspark.sources import logs
from railspark.sources.ledger import Ledger
from railspark.sources.store import Append
from railspark.streaming.job import StreamJob, is_late


class MonthlySales(StreamJob):
    """Merges each batch of tickets into the monthly totals in `TABLE`.

    The `PASSENGERS` table tracks the passengers already counted in each month. It is committed with
    the totals, so executors keep no state and tickets are counted however late they arrive.
    """

    name = "monthly_sales"
    reads = "ticket"
    TABLE = "running_monthly_sales"
    PASSENGERS = "monthly_passenger"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            sale_month(), "profile_id", "ticket_status", "ticket_price"
        )

    def apply(self, batch_df: DataFrame, marks: dict[str, Any]) -> None:
        new_passengers = pin(self._uncounted(batch_df.dropna(subset="profile_id")))
        agg_exprs = (expr.alias(name) for name, expr in monthly_aggregates().items())
        passenger_counts = new_passengers.groupBy("sale_month").agg(
            count("*").alias("unique_passengers")
        )
        subtotals = batch_df.groupBy("sale_month").agg(*agg_exprs)
        subtotals = subtotals.unionByName(passenger_counts, allowMissingColumns=True)
        if self.store.has(self.TABLE):
            existing_df = self.store.read(self.TABLE)
            months = batch_df.select("sale_month").toDF("month")
            join_condition = col("sale_month").eqNullSafe(col("month"))
            subtotals = subtotals.unionByName(
                existing_df.join(months.distinct(), join_condition, "left_semi")
            )
        totals = subtotals.groupBy("sale_month").agg(
            *(F.sum(c).alias(c) for c in subtotals.columns[1:])
        )
        money_casts = {
            name: col(name).cast(MONEY_TOTAL) for name in ("revenue", "refunded_amount")
        }
        totals = totals.withColumns(money_casts).fillna({"unique_passengers": 0})
        self.store.publish(
            self.store.upsert(self.TABLE, pin(totals), "sale_month"),
            Append(self.PASSENGERS, new_passengers),
            marks=marks,
        )

    def statistics(self) -> DataFrame:
        """Return monthly sales for all tickets processed so far."""
        return with_mean_price(self.store.read(self.TABLE))

    def _uncounted(self, tickets: DataFrame) -> DataFrame:
        batch_passengers = tickets.select("sale_month", "profile_id").distinct()
        if not self.store.has(self.PASSENGERS):
            return batch_passengers
        # The month filter lets the scan skip files that contain only earlier months.
        month = col("sale_month")
        min_month = tickets.agg(F.min("sale_month")).scalar()
        existing_df = self.store.read(self.PASSENGERS).filter(
            (month >= min_month) | month.isNull()
        )
        return batch_passengers.subtract(
            prune_lookup(existing_df, tickets.select("profile_id"))
        )


class SearchDemand(StreamJob):
    """Counts searches per origin in `TABLE`, over one-hour windows that slide every 15 minutes.

    Every search is recorded in the ledger: as accepted if it was counted, or as LATE if it exceeded
    the allowed delay. The ledger also deduplicates searches, regardless of arrival order.
    """

    name = "search_demand"
    kind = replace(logs.SEARCH, name="counted_search", arguments=("from_name",))
    reads = kind.log.table
    TABLE = "search_demand"

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.store, self.kind)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.kind.rows(stream).filter(~is_blank("from_name"))

    def apply(self, batch_df: DataFrame, marks: dict[str, Any]) -> None:
        reason = first_failure(LATE=is_late("requested_at"))
        searches = pin(
            self.ledger.undecided(batch_df.distinct()).withColumn("reason", reason)
        )
        key_columns = ["window_start", "origin"]
        sliding_window = window("requested_at", "1 hour", "15 minutes")
        counts = (
            searches.filter(is_accepted())
            .groupBy(sliding_window, name_key("from_name").alias("origin"))
            .agg(count("*").alias("searches"))
            .select(col("window.start").alias("window_start"), "origin", "searches")
        )
        if self.store.has(self.TABLE):
            window_cutoff = searches.agg(
                F.min("requested_at") - F.expr("INTERVAL 1 HOUR")
            ).scalar()
            existing_df = self.store.read(self.TABLE).filter(
                col("window_start") > window_cutoff
            )
            existing_df = existing_df.withColumnRenamed("searches", "so_far")
            total = col("searches") + zeroifnull("so_far")
            counts = pin(
                counts.join(existing_df, key_columns, "left").select(
                    *key_columns, total.alias("searches")
                )
            )
        self.store.publish(
            self.store.upsert(self.TABLE, counts, *key_columns),
            *self.ledger.record(searches),
            marks=marks
        )

    def late_searches(self) -> int:
        """Return the number of searches that arrived too late to be counted."""
        return self.ledger.rejected().count()
