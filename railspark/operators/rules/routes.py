"""Validation rules for routes: stops can only be appended to or deleted from the end.

An inserted or updated stop must be numbered one above the highest of the travel's other stops, and
only the highest may be deleted. An intermediate stop may still move to the end, leaving a gap.

Each result depends on the stops left by all earlier accepted changes, so a travel's changes must
be processed sequentially. They are folded as an array in the JVM. For a hot key, the changes are
sorted and split into blocks in parallel, and the same fold carries the route state across blocks.
To bound task size, this runs in chunks of `CHUNK_ROWS`, each starting from the checkpointed result
of the previous chunk.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from railspark.functions.turns import change_order_key
from railspark.functions.verdicts import first_failure, is_accepted
from railspark.plans.checkpoints import pin, pin_and_measure
from railspark.plans.groups import Groups, WindowPass, preceding_count, max_group_rows
from railspark.plans.joins import semi_join
from railspark.sources.snapshot import Snapshot

CHANGE_KINDS = ("INSERT", "UPDATE", "DELETE")
CHUNK_ROWS = 500_000

_STOP_KEY = ["travel_id", "travel_stop_number"]
_ORDER_COLUMNS = ["changed_at", "change_id"]
_EDIT_COLUMNS = ["change_kind", "old_stop_number", "new_stop_number"]


def check_route_changes(
    changes: DataFrame, snapshot: Snapshot, wave_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Validate inserts, updates and deletes of route stops. The travel does not need to exist."""
    kind = col("change_kind")
    malformed_reason = first_failure(
        UNKNOWN_KIND=~kind.isin(*CHANGE_KINDS),
        KEY_NULL=col("travel_id").isNull()
        | ((kind != "INSERT") & col("old_stop_number").isNull())
        | ((kind != "DELETE") & col("new_stop_number").isNull()),
    )
    prechecked = pin(changes.withColumn("reason", malformed_reason))
    well_formed = prechecked.filter(is_accepted()).drop("reason")
    # Use a lower hot-key threshold because the fold copies its growing arrays at every step.
    hot_key_threshold = max(max_group_rows(snapshot.spark) // 50, 2)
    travel_groups = Groups(
        well_formed, "travel_id", limit=min(hot_key_threshold, wave_rows)
    )
    validated = travel_groups.apply(
        well_formed,
        ordinary=lambda df: _fold_single_block(df, snapshot.travel_route),
        hot=lambda df: _fold_in_chunks(
            df, travel_groups, snapshot.travel_route, wave_rows
        ),
    )
    return pin(prechecked.filter(~is_accepted()).unionByName(validated))


def stop_events(validated: DataFrame) -> DataFrame:
    """Convert accepted changes to upsert and delete events for route stops.

    `turn` is the event's ordering key, and `present` is false for deletes.
    """
    accepted = validated.filter(is_accepted()).withColumn("turn", change_order_key())
    kind = col("change_kind")
    upserts = accepted.filter(kind != "DELETE").select(
        "travel_id",
        col("new_stop_number").alias("travel_stop_number"),
        "turn",
        lit(True).alias("present"),
        col("station_id").alias("travel_station_stop_id"),
        "travel_distance",
        col("price").alias("travel_price"),
        "arrival_offset",
        "departure_offset",
    )
    is_renumbered = (kind == "UPDATE") & (
        col("old_stop_number") != col("new_stop_number")
    )
    deletes = accepted.filter((kind == "DELETE") | is_renumbered).select(
        "travel_id",
        col("old_stop_number").alias("travel_stop_number"),
        "turn",
        lit(False).alias("present"),
    )
    return upserts.unionByName(deletes, allowMissingColumns=True)


def apply_route_changes(route: DataFrame, validated: DataFrame) -> DataFrame:
    """Merge accepted changes into the route table, using the latest event for each stop."""
    events = stop_events(validated)
    value_columns = [column for column in events.columns if column not in _STOP_KEY]
    latest = events.groupBy(*_STOP_KEY).agg(
        max_by(struct(*value_columns), "turn").alias("last")
    )
    upserts = (
        latest.filter("last.present").select(*_STOP_KEY, "last.*").select(route.columns)
    )
    return route.join(latest, _STOP_KEY, "left_anti").unionByName(upserts)


def _fold_single_block(changes: DataFrame, route: DataFrame) -> DataFrame:
    """Add `reason`, processing each travel's changes as a single block."""
    value_columns = [
        column for column in changes.columns if column not in _ORDER_COLUMNS
    ]
    change_blocks = changes.groupBy("travel_id").agg(
        array(_collect_sorted(*value_columns)).alias("blocks")
    )
    return _fold_changes(
        change_blocks, route.join(changes.select("travel_id"), "travel_id", "left_semi")
    )


def _fold_in_chunks(
    changes: DataFrame, travel_groups: Groups, route: DataFrame, wave_rows: int
) -> DataFrame:
    """Add `reason` to hot-key changes, in chunks of at most `wave_rows` rows per travel."""
    indexed = travel_groups.accumulate_in_blocks(
        changes, _ORDER_COLUMNS, WindowPass(earlier=preceding_count())
    )
    indexed, metrics = pin_and_measure(
        indexed.sortWithinPartitions("earlier"), last=F.max("earlier")
    )
    validated_chunks = []
    for offset in range(0, metrics["last"] + 1, wave_rows):
        chunk = indexed.filter(col("earlier").between(offset, offset + wave_rows - 1))
        change_blocks = (
            chunk.groupBy("travel_id", expr(f"earlier DIV {travel_groups.limit}"))
            .agg(_collect_sorted(*_EDIT_COLUMNS).alias("block"))
            .groupBy("travel_id")
            .agg(sort_array(collect_list("block")).alias("blocks"))
        )
        route = pin(semi_join(route, chunk.select("travel_id")))
        reasons = _fold_changes(change_blocks, route).select("change_id", "reason")
        validated_chunks.append(pin(chunk.drop("earlier").join(reasons, "change_id")))
        route = apply_route_changes(route, validated_chunks[-1])
    return reduce(DataFrame.unionByName, validated_chunks)


def _collect_sorted(*value_columns: str) -> Column:
    return sort_array(collect_list(struct(*_ORDER_COLUMNS, *value_columns)))


def _fold_changes(change_blocks: DataFrame, route: DataFrame) -> DataFrame:
    """Validate each travel's ordered `blocks` and return one row per change with its `reason`.

    Stops are encoded as ranges of consecutive numbers, so the cost per step does not grow with
    route length. Reasons are accumulated per block, so each step copies only that block's reasons.
    """
    empty_reasons = array().cast("array<string>")

    def fold_block(before: Column, block: Column) -> Column:
        def merge_reasons(after: Column) -> Column:
            return _state(after["runs"], concat(before["reasons"], after["reasons"]))

        return aggregate(
            block, _state(before["runs"], empty_reasons), _apply_change, merge_reasons
        )

    stop_numbers = sort_array(collect_set(col("travel_stop_number").cast("bigint")))
    stored = route.groupBy("travel_id").agg(stop_numbers.alias("stops"))
    stops = coalesce("stops", array().cast("array<bigint>"))
    range_starts = F.filter(
        stops, lambda number, i: ~get(stops, i - 1).eqNullSafe(number - 1)
    )
    range_ends = F.filter(
        stops, lambda number, i: ~get(stops, i + 1).eqNullSafe(number + 1)
    )
    final_state = aggregate(
        "blocks",
        _state(zip_with(range_starts, range_ends, _make_range), empty_reasons),
        fold_block,
    )
    validated = zip_with(
        flatten("blocks"),
        final_state["reasons"],
        lambda change, reason: change.withField("reason", reason),
    )
    return change_blocks.join(stored, "travel_id", "left").select(inline(validated))


def _apply_change(before: Column, change: Column) -> Column:
    kind, old_stop, new_stop = (change[name] for name in _EDIT_COLUMNS)
    old_stop, new_stop = when(kind != "INSERT", old_stop.cast("bigint")), new_stop.cast(
        "bigint"
    )
    ranges = before["runs"]
    is_upsert = kind != "DELETE"

    def contains_old_stop(stop_range: Column) -> Column:
        return old_stop.between(stop_range["first"], stop_range["last"])

    def remove_old_stop(stop_range: Column) -> Column:
        subranges = array(
            _make_range(stop_range["first"], old_stop - 1),
            _make_range(old_stop + 1, stop_range["last"]),
        )
        non_empty = F.filter(
            subranges, lambda subrange: subrange["first"] <= subrange["last"]
        )
        return when(contains_old_stop(stop_range), non_empty).otherwise(
            array(stop_range)
        )

    def validate_and_apply(remaining: Column) -> Column:
        last_range = try_element_at(remaining, lit(-1))
        reason = first_failure(
            NO_STOP=old_stop.isNotNull() & ~exists(ranges, contains_old_stop),
            NOT_LAST=~is_upsert & (old_stop < last_range["last"]),
            FIRST_NOT_ONE=is_upsert & last_range.isNull() & (new_stop != 1),
            NOT_NEXT=is_upsert & (new_stop != last_range["last"] + 1),
        )
        leading_ranges = F.slice(remaining, 1, greatest(size(remaining) - 1, lit(0)))
        extended = concat(
            leading_ranges,
            array(_make_range(coalesce(last_range["first"], new_stop), new_stop)),
        )
        new_ranges = (
            when(reason.isNotNull(), ranges)
            .when(is_upsert, extended)
            .otherwise(remaining)
        )
        return _state(new_ranges, concat(before["reasons"], array(reason)))

    # Wrap the remaining ranges in a single-element array so they are evaluated only once.
    return transform(
        array(flatten(transform(ranges, remove_old_stop))), validate_and_apply
    )[0]


def _make_range(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _state(ranges: Column, reasons: Column) -> Column:
    return struct(ranges.alias("runs"), reasons.alias("reasons"))
