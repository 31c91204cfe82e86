"""Process purchases: validate the hold, debit the payer, issue the ticket, close the reservation.

An attempt is a purchase request joined to its target reservation. The target is identified by a
`lot` key, and each lot can be sold at most once. Any account may pay for any reservation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    min_by,
    struct,
    when,
)

from railspark.functions.money import MONEY, purchase_price
from railspark.functions.statuses import HELD, PAID, PURCHASED
from railspark.functions.times import epoch_seconds
from railspark.functions.turns import request_order_key
from railspark.functions.verdicts import (
    first_failure,
    if_accepted,
    is_accepted,
    is_true,
)
from railspark.operators.booking.balances import (
    balance_after,
    funds_rules,
    price_range_aggregates,
    with_balance_before,
    with_opening_balance,
)
from railspark.operators.narrowing import prune_for_purchases
from railspark.operators.rules.tickets import route_rules, with_route_facts
from railspark.operators.stops import SEGMENT_COLUMNS, boarding_time
from railspark.plans.checkpoints import pin_and_measure
from railspark.plans.groups import (
    Groups,
    WindowPass,
    preceding_count,
    preceding_max,
    preceding_min,
)
from railspark.plans.joins import hint_shuffle_if_large
from railspark.plans.timeline import SECOND_COLUMN, Timeline
from railspark.sources.logs import BUY
from railspark.sources.snapshot import Snapshot

# Columns that an attempt copies from its target reservation.
OFFER_COLUMNS = [
    "seat_id",
    "profile_id",
    "start_stop_number",
    "end_stop_number",
    "status",
    "expires_at",
]
# Columns added to an attempt by settlement.
_OUTCOME_COLUMNS = ["affordable", "withheld", "sold_earlier", "balance_before"]


def lot(
    reservation: str | None = None, hold: str | None = None, change: str | None = None
) -> Column:
    """Build the composite `lot` key from the named id columns.

    A lot is either a stored `reservation` or the reservation created by a `hold` request. A direct
    status `change` can put a sold reservation back on sale, which creates a new lot.
    """
    id_columns = {"reservation": reservation, "hold": hold, "change": change}
    fields = [
        (col(column) if column else lit(None)).cast("bigint").alias(name)
        for name, column in id_columns.items()
    ]
    return struct(*fields).alias("lot")


def buy_tickets(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Settle purchases of stored reservations and return their `purchase_verdicts`."""
    snapshot = prune_for_purchases(snapshot, requests)
    return purchase_verdicts(
        settle_attempts(
            with_purchase_facts(stored_attempts(requests, snapshot), snapshot)
        )
    )


def stored_attempts(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Build attempts by joining requests to stored reservations on `reservation_id`."""
    reservations = snapshot.seat_reservation.select(
        "reservation_id", *OFFER_COLUMNS, lit(True).alias("found")
    )
    return requests.join(reservations, "reservation_id", "left").select(
        "*", lot("reservation_id")
    )


def price_purchases(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add each request's `price` and, if its hold is not for sale, a rejection `reason`.

    Like a quote, each request is validated independently against the stored tables, using every
    purchase rule except the funds check. A request with a null reason has a positive price.
    """
    enriched_attempts = _with_travel_facts(
        stored_attempts(requests, snapshot), snapshot
    )
    return enriched_attempts.select(
        *requests.columns, "price", _not_for_sale_reason().alias("reason")
    )


def with_purchase_facts(attempts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Enrich attempts with travel, route, price and balance data from the stored tables."""
    return with_opening_balance(_with_travel_facts(attempts, snapshot), snapshot)


def would_buy() -> Column:
    """Return whether a settled attempt succeeds, assuming its lot exists and is still unsold."""
    return col("valid") & col("affordable")


def settle_attempts(
    attempts: DataFrame,
    get_granted_holds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Determine which attempts succeed, adding `sold_earlier`, `withheld` and `balance_before`.

    An attempt depends on earlier ones through two keys, its lot and its payer. A high-volume agency
    account connects most of a log, so no partitioning isolates the dependencies. Instead, a
    fixed-point iteration alternates two steps: assign each lot to its first affordable attempt,
    then debit each account in order for the lots still unsold, which updates affordability.

    Attempts depend only on earlier attempts, so each iteration corrects at least the earliest wrong
    estimate, and the converged result matches sequential processing. Only the first iteration
    processes all attempts. Later ones recompute each lot from its first corrected estimate. Where
    availability changes, the account is recomputed from its first affected attempt, using the
    balance stored on that row. Attempts before the earliest restart point are not read.

    If lots come from hold requests, each attempt must carry its lot's conflict group `contest`, if
    any, and `get_granted_holds` returns the granted holds in the conflict groups of the given
    estimates. A correction then affects only the lots in its own conflict group, not those in
    earlier or later groups for the same seat.
    """
    validated_attempts = attempts.withColumn("valid", _not_for_sale_reason().isNull())
    validated_attempts, price_stats = pin_and_measure(
        validated_attempts, size=count("*"), **price_range_aggregates(col("valid"))
    )
    row_count = price_stats.pop("size")
    conflict_scope = struct(
        "contest", when(col("contest").isNull(), col("lot")).alias("lot")
    )
    estimates = validated_attempts.select(
        *[
            "request_id",
            "requested_at",
            "lot",
            "user_id",
            "price",
            "opening_balance",
            "valid",
        ],
        epoch_seconds("requested_at").alias(SECOND_COLUMN),
        (conflict_scope if get_granted_holds else col("lot")).alias("reach"),
        is_true(col("price") <= col("opening_balance")).alias("affordable"),
        lit(False).alias("withheld"),
    )
    scope_groups, account_groups = (
        Groups(estimates, key, size=row_count) for key in ("reach", "user_id")
    )
    order_columns = ["requested_at", "request_id"]
    epoch_second = col(SECOND_COLUMN)
    state = Timeline("request_id")
    availability = struct("withheld", is_true(col("sold_earlier")).alias("sold"))
    is_chargeable = col("valid") & ~availability["withheld"] & ~availability["sold"]

    def with_availability(df: DataFrame, scope_groups: Groups) -> DataFrame:
        """Add availability flags and `reach_from`, the epoch second to restart at if corrected."""
        sale_aggregates = {"sold_earlier": preceding_max(would_buy())}
        if not get_granted_holds:
            return scope_groups.accumulate(
                df,
                order_columns,
                WindowPass(**sale_aggregates).then(reach_from=epoch_second),
            )
        scope_start_pass = WindowPass(reach_from=preceding_min(epoch_second)).then(
            reach_from=least("reach_from", epoch_second)
        )
        df = _mark_withheld(df, get_granted_holds(df))
        return scope_groups.accumulate(
            df,
            order_columns,
            scope_start_pass,
            WindowPass(per=["lot"], **sale_aggregates),
        )

    def debit_accounts(
        df: DataFrame, account_groups: Groups
    ) -> tuple[DataFrame, int | None]:
        """Compute and store balances. Return the corrected rows and their minimum `reach_from`."""
        is_affordable = is_true(col("price") <= col("balance_before"))
        is_corrected = (
            is_chargeable
            & (is_affordable != col("affordable"))
            & (col("followers") > 0)
        )
        balances = with_balance_before(
            df, account_groups, order_columns, is_chargeable, **price_stats
        )
        balances = balances.withColumns(
            {"corrected": is_corrected, "affordable": is_affordable}
        )
        earliest_restart = F.min(when(col("corrected"), col("reach_from")))
        balances, metrics = state.add(balances, since=earliest_restart)
        return (
            balances.filter(col("corrected") & (epoch_second >= metrics["since"])),
            metrics["since"],
        )

    # A wrong estimate matters only if a later attempt shares its dependency scope (`reach`).
    descending_order = [desc(column) for column in order_columns]
    estimates = scope_groups.accumulate(
        estimates, descending_order, WindowPass(followers=preceding_count())
    )
    corrections, restart_second = debit_accounts(
        with_availability(estimates, scope_groups), account_groups
    )
    while restart_second is not None:
        restart_points = corrections.groupBy("reach").agg(
            F.min("reach_from").alias("start")
        )
        affected_attempts = state.resumed(
            restart_points, "reach", epoch_second, restart_second
        )
        recomputed_attempts = with_availability(
            affected_attempts.withColumn("old_terms", availability),
            scope_groups.within(affected_attempts),
        )
        changed_attempts, metrics = state.add(
            recomputed_attempts.filter(availability != col("old_terms")),
            since=F.min(when(col("valid"), epoch_second)),
        )
        if metrics["since"] is None:
            break
        order_key = struct(*order_columns)
        restart_points = (
            changed_attempts.filter("valid")
            .groupBy("user_id")
            .agg(
                F.min(order_key).alias("start"),
                min_by("balance_before", order_key).alias("carried"),
            )
        )
        account_attempts = state.resumed(
            restart_points, "user_id", order_key, metrics["since"]
        )
        account_attempts = account_attempts.drop("opening_balance").withColumnRenamed(
            "carried", "opening_balance"
        )
        corrections, restart_second = debit_accounts(
            account_attempts, account_groups.within(account_attempts)
        )
    return validated_attempts.join(
        state.all().select("request_id", *_OUTCOME_COLUMNS), "request_id"
    )


def sale_turns(settled_attempts: DataFrame) -> DataFrame:
    """Return the order key `sold_at` of each lot's sale, assuming the lot exists."""
    return (
        settled_attempts.filter(would_buy())
        .groupBy("lot")
        .agg(F.min(request_order_key()).alias("sold_at"))
    )


def purchase_verdicts(settled_attempts: DataFrame) -> DataFrame:
    """Return each request with its `reason`, reservation details and, if accepted, sale details."""
    rules = _hold_rules() | funds_rules() | route_rules(col("requested_at"))
    rules["NO_RESERVATION"] |= col("withheld")
    rules["ALREADY_PROCESSED"] |= col("sold_earlier")
    return settled_attempts.withColumn("reason", first_failure(**rules)).select(
        *BUY.columns,
        "reason",
        *SEGMENT_COLUMNS,
        "seat_id",
        "profile_id",
        if_accepted(col("price").cast(MONEY)).alias("ticket_price"),
        balance_after(settled_attempts).alias("balance_after"),
        if_accepted(boarding_time()).alias("departure_date"),
    )


def issue_tickets(sales: DataFrame) -> DataFrame:
    """Build ticket rows from accepted purchases, which must already have a `ticket_id`."""
    return sales.filter(is_accepted()).select(
        "ticket_id",
        *SEGMENT_COLUMNS,
        "profile_id",
        "seat_id",
        "ticket_price",
        "departure_date",
        col("requested_at").alias("ticket_created_at"),
        lit(PAID).alias("ticket_status"),
    )


def finalize_reservations(reservations: DataFrame, sales: DataFrame) -> DataFrame:
    """Return all reservations, with sold ones set to PURCHASED and linked to their latest ticket."""
    latest_tickets = (
        sales.filter(is_accepted())
        .groupBy("reservation_id")
        .agg(F.max("ticket_id").alias("sold"))
    )
    status = when(col("sold").isNull(), col("status")).otherwise(PURCHASED)
    return (
        reservations.join(latest_tickets, "reservation_id", "left")
        .withColumns({"status": status, "ticket_id": coalesce("sold", "ticket_id")})
        .select(reservations.columns)
    )


def _with_travel_facts(attempts: DataFrame, snapshot: Snapshot) -> DataFrame:
    seats = hint_shuffle_if_large(snapshot.seat.select("seat_id", "travel_id"))
    attempts_with_travel = attempts.join(seats, "seat_id", "left")
    return with_route_facts(attempts_with_travel, snapshot).withColumn(
        "price", purchase_price()
    )


def _not_for_sale_reason() -> Column:
    return first_failure(**_hold_rules(), **route_rules(col("requested_at")))


def _hold_rules() -> dict[str, Column]:
    return {
        "NO_RESERVATION": ~is_true(col("found")),
        "ALREADY_PROCESSED": col("status") != HELD,
        "HOLD_EXPIRED": col("expires_at") < col("requested_at"),
    }


def _mark_withheld(attempts: DataFrame, granted_ids: DataFrame) -> DataFrame:
    granted_holds = granted_ids.select(col("request_id").alias("granted_hold"))
    return (
        attempts.join(granted_holds, col("lot.hold") == col("granted_hold"), "left")
        .withColumn(
            "withheld", col("lot.hold").isNotNull() & col("granted_hold").isNull()
        )
        .drop("granted_hold")
    )
