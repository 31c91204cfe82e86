"""Grant seat holds on a first-come, first-served basis.

Stored holds and hold requests are both modeled as claims with a `seat_id`, a start order key
`turn`, an end order key `until`, and a `request_id`. A claim with a null request id is an existing
hold, which blocks the seat regardless of earlier claims.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from railspark.functions.statuses import HELD, is_held
from railspark.functions.times import add_minutes
from railspark.functions.turns import (
    initial_order_key,
    request_order_key,
    order_key_before,
)
from railspark.functions.verdicts import (
    first_failure,
    if_accepted,
    is_accepted,
    is_true,
)
from railspark.plans.checkpoints import pin, pin_and_measure
from railspark.plans.groups import (
    Groups,
    WindowPass,
    preceding_max,
    preceding_min,
    max_group_rows,
)
from railspark.sources.snapshot import Snapshot

HOLD_MINUTES = 10


def hold_expiry() -> Column:
    """Return the expiry timestamp of a requested hold."""
    return add_minutes("requested_at", HOLD_MINUTES)


def reserve_seats(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add `reason` and `expires_at` to hold requests.

    A hold blocks the whole seat. Stops, purchases and the seat's existence are not checked.
    """
    existing_holds = latest_hold_expiries(
        live_holds(requests, snapshot.seat_reservation.filter(is_held()))
    )
    return reserve_with_existing_holds(requests, existing_holds)


def reserve_with_existing_holds(
    requests: DataFrame, existing_holds: DataFrame
) -> DataFrame:
    """Reserve seats as in `reserve_seats`, given each existing hold's `seat_id` and `expires_at`."""
    existing_claims = existing_holds.select(
        "seat_id",
        initial_order_key().alias("turn"),
        order_key_before(col("expires_at")).alias("until"),
    )
    claims = requested_claims(requests).unionByName(
        existing_claims, allowMissingColumns=True
    )
    return hold_verdicts(
        requests, grant_claims(claims, group_claims_by_seat(requested_claims(requests)))
    )


def live_holds(requests: DataFrame, holds: DataFrame) -> DataFrame:
    """Return the holds that have not expired as of the earliest request."""
    return holds.filter(
        col("expires_at") > requests.agg(F.min("requested_at")).scalar()
    )


def latest_hold_expiries(holds: DataFrame) -> DataFrame:
    """Return the latest `expires_at` for each seat."""
    return (
        holds.groupBy("seat_id").agg(F.max("expires_at").alias("expires_at")).dropna()
    )


def requested_claims(requests: DataFrame) -> DataFrame:
    """Build a claim for each request with a non-null `seat_id`."""
    return requests.filter(col("seat_id").isNotNull()).select(
        "seat_id",
        request_order_key().alias("turn"),
        order_key_before(hold_expiry()).alias("until"),
        "request_id",
    )


def hold_verdicts(requests: DataFrame, granted_ids: DataFrame) -> DataFrame:
    """Add `reason` and `expires_at` to requests, given the granted request ids."""
    reason = first_failure(
        NO_SEAT=col("seat_id").isNull(), SEAT_HELD=col("granted").isNull()
    )
    return (
        requests.join(
            granted_ids.withColumn("granted", lit(True)), "request_id", "left"
        )
        .select(*requests.columns, reason.alias("reason"))
        .withColumn("expires_at", if_accepted(hold_expiry()))
    )


def granted_reservations(outcomes: DataFrame) -> DataFrame:
    """Build reservation rows from granted requests, which must already have a `reservation_id`."""
    return outcomes.filter(is_accepted()).select(
        "reservation_id",
        "seat_id",
        "profile_id",
        lit(HELD).alias("status"),
        "start_stop_number",
        "end_stop_number",
        col("requested_at").alias("created_at"),
        "expires_at",
        lit(None).cast("bigint").alias("ticket_id"),
    )


def group_claims_by_seat(claims: DataFrame) -> Groups:
    """Group claims by seat, with a lower hot-key threshold as each group becomes one array."""
    return Groups(
        claims, "seat_id", limit=max(max_group_rows(claims.sparkSession) // 10, 2)
    )


def with_conflict_groups(claims: DataFrame, seat_groups: Groups) -> DataFrame:
    """Add the conflict group key `contest`: the seat and the start of a run of overlapping claims.

    If a claim starts after all earlier claims have ended, the seat is free regardless of which of
    them were granted or purchased. Conflict groups are therefore independent of each other.
    """
    group_start = when(~is_true(col("busy_until") >= col("turn")), col("turn"))
    conflict_key = struct("seat_id", coalesce("opening", "opened").alias("since"))
    return seat_groups.accumulate(
        claims,
        ["turn"],
        WindowPass(busy_until=preceding_max(col("until"))).then(opening=group_start),
        WindowPass(opened=preceding_max(col("opening"))).then(contest=conflict_key),
    ).select(*claims.columns, "contest")


def grant_claims(claims: DataFrame, seat_groups: Groups) -> DataFrame:
    """Return the `request_id` of every claim that starts while its seat is free.

    A window function cannot compute this, because a rejected request does not block later ones:
    requests at minutes 0, 6 and 12 are granted, rejected and granted.
    """
    return seat_groups.apply(
        claims,
        _grant_by_folding,
        lambda hot_claims: _grant_by_pointer_jumping(hot_claims, seat_groups),
    )


def _grant_by_folding(claims: DataFrame) -> DataFrame:
    def make_state(free_from: Column, granted_ids: Column) -> Column:
        return struct(free_from.alias("free_from"), granted_ids.alias("granted"))

    def apply_claim(acc: Column, claim: Column) -> Column:
        extended_state = make_state(
            greatest(acc["free_from"], claim["until"]), acc["granted"]
        )
        granted_state = make_state(
            claim["until"], concat(acc["granted"], array(claim["request_id"]))
        )
        return (
            when(claim["request_id"].isNull(), extended_state)
            .when(claim["turn"] > acc["free_from"], granted_state)
            .otherwise(acc)
        )

    sorted_claims = sort_array(collect_list(struct("turn", "until", "request_id")))
    initial_state = make_state(initial_order_key(), array().cast("array<bigint>"))
    return (
        claims.groupBy("seat_id")
        .agg(
            aggregate(sorted_claims, initial_state, apply_claim)["granted"].alias(
                "granted"
            )
        )
        .select(explode("granted").alias("request_id"))
    )


def _grant_by_pointer_jumping(claims: DataFrame, seat_groups: Groups) -> DataFrame:
    """Compute the same grants as `_grant_by_folding` for seats with too many claims for one array.

    Each request points to the request that would be granted next if it were granted itself. The
    granted requests form the chain starting at a seat's first request. Doubling the pointers in
    each iteration traverses a chain of length n in log n iterations.
    """
    is_request = col("request_id").isNotNull()
    existing_hold_end = preceding_max(when(~is_request, col("until")))
    claims_with_hold_end = seat_groups.accumulate_in_blocks(
        claims, ["turn"], WindowPass(blocked_until=existing_hold_end)
    )
    requests = pin(
        claims_with_hold_end.filter(
            is_request & ~is_true(col("blocked_until") > col("turn"))
        )
    )
    starts = requests.select(
        "seat_id", "turn", struct("turn", "request_id").alias("start")
    )
    ends = requests.select("seat_id", col("until").alias("turn"), "request_id")
    first_requests = requests.groupBy("seat_id").agg(
        min_by("request_id", "turn").alias("request_id")
    )
    pointers = pin(
        seat_groups.accumulate_in_blocks(
            starts.unionByName(ends, allowMissingColumns=True),
            [desc("turn"), "request_id"],
            WindowPass(following=preceding_min(col("start"))),
        )
        .filter(is_request)
        .select("request_id", col("following.request_id").alias("next"))
        .join(
            first_requests.select("request_id", lit(True).alias("granted")),
            "request_id",
            "left",
        )
        .fillna({"granted": False})
    )
    while True:
        pointers, metrics = pin_and_measure(
            _double_pointers(pointers),
            open=count_if(col("granted") & col("next").isNotNull()),
        )
        if not metrics["open"]:
            return pointers.filter("granted").select("request_id")


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Propagate grants one hop, double each pointer's distance, and drop unreachable requests."""
    targets = pointers.groupBy(col("next").alias("request_id")).agg(
        bool_or("granted").alias("follows_grant")
    )
    next_hops = pointers.select(
        col("request_id").alias("next"), col("next").alias("after_next")
    )
    return (
        pointers.join(targets, "request_id", "left")
        .filter(col("granted") | col("follows_grant").isNotNull())
        .withColumn("granted", col("granted") | is_true(col("follows_grant")))
        .join(next_hops, "next", "left")
        .select("request_id", col("after_next").alias("next"), "granted")
    )
