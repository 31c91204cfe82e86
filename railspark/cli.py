"""Run the rail ticket shop's queries, batch jobs and streaming jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railspark import Snapshot, Store, build_session, read_table
from railspark.functions.times import date_of, timestamp_ntz_lit
from railspark.jobs import (
    bookings,
    bucketing,
    changes,
    customers,
    feed,
    housekeeping,
    partitioning,
    publishing,
    roll_forward,
    searches,
    seeding,
    stations,
    summaries,
)
from railspark.operators.search import InvalidSearch, find_connection
from railspark.operators.seeding import NUM_ACCOUNTS, NUM_TRAVELS
from railspark.queries import all_queries
from railspark.streaming.bookings import AbandonedHolds, BuyTickets, ReserveSeats
from railspark.streaming.changes import CheckTickets, StatusChanges
from railspark.streaming.job import read_stream
from railspark.streaming.statistics import MonthlySales, SearchDemand

# Maps each job name to its function, followed by its input log tables.
LOG_JOBS = {
    "answer_searches": (searches.answer_searches, "lookup_request"),
    "reserve_seats": (bookings.reserve_seats, "booking_request"),
    "buy_tickets": (bookings.buy_tickets, "booking_request"),
    "replay_bookings": (bookings.replay_bookings, "booking_request"),
    "append_tickets": (changes.append_tickets, "row_change"),
    "append_ticket_batches": (
        partial(changes.append_tickets, strict=True),
        "row_change",
    ),
    "merge_ticket_updates": (changes.merge_ticket_updates, "row_change"),
    "append_reservations": (changes.append_reservations, "row_change"),
    "merge_reservation_statuses": (changes.merge_reservation_statuses, "row_change"),
    "apply_route_changes": (changes.apply_route_changes, "row_change"),
    "refresh_travel_revenue": (summaries.refresh_travel_revenue, "row_change"),
    "replay_all_writes": (
        roll_forward.replay_all_writes,
        "booking_request",
        "row_change",
    ),
}
STREAM_JOBS = {
    job.name: job
    for job in (
        CheckTickets,
        ReserveSeats,
        BuyTickets,
        StatusChanges,
        AbandonedHolds,
        MonthlySales,
        SearchDemand,
    )
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)


def _list_queries(_: Arguments) -> None:
    """List the available queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:32} {inspect.getdoc(query)}")


def _run_query(args: Arguments) -> None:
    """Run a query on a folder of tables."""
    _output_result(all_queries()[args.name](build_session(), args.folder), args)


def _search(args: Arguments) -> None:
    """Find the direct trains between two stations on a date."""
    if args.store:
        snapshot = partitioning.read_day(Store(build_session(), args.store), args.date)
    else:
        snapshot = Snapshot.open(build_session(), args.folder)
    try:
        _output_result(
            find_connection(
                snapshot, args.origin, args.destination, args.date, _resolve_as_of(args)
            ),
            args,
        )
    except InvalidSearch as error:
        raise SystemExit(str(error)) from error


def _publish(args: Arguments) -> None:
    """Publish the views and SQL functions of a snapshot or a store to the catalog."""
    source = args.folder or Store(build_session(), args.store)
    publishing.publish_views(build_session(), source, args.as_of)
    publishing.publish_lookups(build_session(), source)


def _apply_logs(args: Arguments) -> None:
    """Apply the logs in a folder to a store."""
    job, *logs = LOG_JOBS[args.job]
    job(_store(args), *(read_table(build_session(), args.logs, log) for log in logs))


def _stream(args: Arguments) -> None:
    """Run a streaming job that applies a folder's incoming Parquet files to a store."""
    job = STREAM_JOBS[args.job](_store(args))
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(
        read_stream(build_session(), args.inbox, job.reads), **trigger
    ).awaitTermination()
    if args.finish:
        job.finish()


def _load_stations(args: Arguments) -> None:
    """Load stations from a folder of GeoJSON files."""
    stations.load_station_folder(_store(args), args.files)


def _materialize(args: Arguments) -> None:
    """Materialize all summary tables."""
    store = _store(args)
    for summary in summaries.SUMMARIES:
        summaries.materialize(store, summary)


def _expire_holds(args: Arguments) -> None:
    """Mark holds past their expiry time as expired."""
    housekeeping.expire_lapsed_holds(_store(args), _resolve_as_of(args))


def _purge(args: Arguments) -> None:
    """Delete travels with their routes, seats, tickets and reservations."""
    store = _store(args)
    if args.all:
        housekeeping.purge_travels(store)
    else:
        has_departed = col("travel_departure") < timestamp_ntz_lit(args.before)
        housekeeping.purge_travels(store, store.read("travel").filter(has_departed))


def _refund(args: Arguments) -> None:
    """Refund the tickets and cancel the reservations of all travels in a date range."""
    store = _store(args)
    is_cancelled = date_of("travel_departure").between(args.first_day, args.last_day)
    customers.refund_cancelled_travels(
        store, store.read("travel").filter(is_cancelled), _resolve_as_of(args)
    )


def _merge_customers(args: Arguments) -> None:
    """Merge duplicate accounts by email, then duplicate profiles by name within each account."""
    customers.merge_duplicate_customers(_store(args))


def _seed(args: Arguments) -> None:
    """Replace the timetable with sample data, add sample accounts, and book tickets."""
    store = _store(args)
    seeding.rebuild_sample_database(
        store, _resolve_as_of(args), args.seed, args.travels, args.accounts
    )


def _compact(args: Arguments) -> None:
    """Compact one of a store's tables into fewer files."""
    housekeeping.compact(_store(args), args.table)


def _partition(args: Arguments) -> None:
    """Partition a store's travels, routes, seats, tickets and reservations by departure date."""
    partitioning.partition_by_date(_store(args))


def _bucket(args: Arguments) -> None:
    """Copy a store's tickets and routes into catalog tables bucketed by travel."""
    bucketing.bucket_by_travel(_store(args), args.buckets)


def _export_feed(args: Arguments) -> None:
    """Export a store's timetable as CSV files for journey planners."""
    feed.export_timetable_feed(_store(args).snapshot(), args.folder)


def _export(args: Arguments) -> None:
    """Export a store's eight tables to a new folder."""
    housekeeping.export_snapshot(_store(args), args.folder)


def _store(args: Arguments) -> Store:
    return Store(build_session(), args.store, args.source)


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now()


def _output_result(result: DataFrame, args: Arguments) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    output_opts, as_of_opts, store_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    output_opts.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    as_of_opts.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the time; by default, now"
    )
    store_opts.add_argument("--store", required=True, help="the store's folder")
    store_opts.add_argument(
        "--source", help="the snapshot that a new store starts from"
    )

    parser = argparse.ArgumentParser(prog="railspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.set_defaults(run=handler)
        return command

    add_command("list", _list_queries)

    command = add_command("query", _run_query, output_opts)
    command.add_argument("name", choices=sorted(all_queries()), metavar="name")
    command.add_argument("folder")

    command = add_command("search", _search, output_opts, as_of_opts)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("folder", nargs="?", help="a folder of tables")
    source_group.add_argument(
        "--store", help="a store; if it is partitioned, only that date is read"
    )
    for argument in ("origin", "destination"):
        command.add_argument(argument)
    command.add_argument("date", type=date.fromisoformat)

    source_group = add_command(
        "publish", _publish, as_of_opts
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("folder", nargs="?", help="a folder of tables")
    source_group.add_argument("--store", help="a store, whose later writes show too")

    command = add_command("apply", _apply_logs, store_opts)
    command.add_argument("job", choices=LOG_JOBS)
    command.add_argument("logs")

    command = add_command("stream", _stream, store_opts)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("inbox")
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    mode_group.add_argument(
        "--finish", action="store_true", help="no more input will come"
    )

    add_command("load-stations", _load_stations, store_opts).add_argument("files")
    add_command("materialize", _materialize, store_opts)
    add_command("expire-holds", _expire_holds, store_opts, as_of_opts)

    purge_group = add_command("purge", _purge, store_opts).add_mutually_exclusive_group(
        required=True
    )
    purge_group.add_argument(
        "--before", type=datetime.fromisoformat, help="those that left earlier"
    )
    purge_group.add_argument("--all", action="store_true")

    command = add_command("refund", _refund, store_opts, as_of_opts)
    for argument in ("first_day", "last_day"):
        command.add_argument(argument, type=date.fromisoformat)
    add_command("merge-customers", _merge_customers, store_opts)

    command = add_command("seed", _seed, store_opts, as_of_opts)
    command.add_argument("--seed", type=int, default=0)
    command.add_argument("--travels", type=int, default=NUM_TRAVELS)
    command.add_argument("--accounts", type=int, default=NUM_ACCOUNTS)

    add_command("compact", _compact, store_opts).add_argument("table")
    add_command("partition", _partition, store_opts)
    add_command("bucket", _bucket, store_opts).add_argument("buckets", type=int)
    add_command("export-feed", _export_feed, store_opts).add_argument("folder")
    add_command("export", _export, store_opts).add_argument("folder")
    return parser
