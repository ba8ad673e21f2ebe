"""Command-line interface for running loads, table maintenance and queries."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import SNAPSHOT_DATE
from daybook.feeds import FEEDS
from daybook.plans import compaction, daily_run
from daybook.plans.loads import Locations, open_load
from daybook.queries import all_queries
from daybook.session import build_session

EXIT_MISSING_DROP = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Set up Spark and logging if no session is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _list_queries:
        return _list_queries()
    if "first" in args:
        args.last = args.last or args.first
        if args.last < args.first:
            parser.error("--to lies before --from")
    if "feeds" in args:
        args.feeds = [feed for name, feed in FEEDS.items() if name in args.feeds]
    if "append_only" in args:
        if args.append_only and not args.namespace:
            parser.error("--append-only needs a --namespace")
        args.layout = {"namespace": args.namespace, "append_only": args.append_only}
    if spark is None:
        logging.basicConfig(format="%(message)s")
        logging.getLogger("daybook").setLevel(logging.INFO)
        spark = build_session()
    return args.command(spark, args)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the drops for a date range into Bronze, Silver and quarantine."""
    missing_drops = daily_run.run_days(
        spark, args.root, args.feeds, args.first, args.last, **args.layout
    )
    for feed, day in missing_drops:
        print(
            f"{feed}: no drop for {day}; its tables were left as they were",
            file=sys.stderr,
        )
    return EXIT_MISSING_DROP if missing_drops else 0


def _run_reconciliation(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print a tab-separated row count reconciliation report for a date range."""
    report = daily_run.reconcile_row_counts(
        spark, args.root, args.feeds, args.first, args.last, **args.layout
    )
    for row in [report.columns, *report.orderBy("feed", SNAPSHOT_DATE).collect()]:
        print(*row, sep="\t")
    return 0


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild Silver and quarantine from stored Bronze, for example after a rule has changed."""
    for feed in args.feeds:
        load = open_load(spark, feed, Locations.under(args.root, feed, **args.layout))
        print(
            f"{feed.name}: rebuilt {len(load.backfill(args.first, args.last))} day(s)"
        )
    return 0


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact Bronze partitions that consist of small files."""
    for feed in args.feeds:
        load = open_load(spark, feed, Locations.under(args.root, feed))
        print(f"{feed.name}: compacted {len(compaction.compact(load.bronze))} day(s)")
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a query on an archive of deliveries, and write its result or show its first rows."""
    result = args.query(spark, args.archive)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0


def _list_queries() -> int:
    """List the available queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    env_parser = argparse.ArgumentParser(add_help=False)
    env_parser.add_argument(
        "--root",
        required=True,
        type=_normalize_root_path,
        help="folder or URI of the environment",
    )
    env_parser.add_argument(
        "--feeds",
        nargs="+",
        choices=list(FEEDS),
        default=list(FEEDS),
        help="default: all",
    )
    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "--from", dest="first", required=True, type=_parse_date, help="first day"
    )
    load_parser.add_argument(
        "--to", dest="last", type=_parse_date, help="last day; default: the first"
    )
    load_parser.add_argument(
        "--namespace", help="prefix of the catalog schemas that name the tables"
    )
    load_parser.add_argument(
        "--append-only",
        action="store_true",
        help="let a re-sent day add to Bronze, not replace it",
    )

    query_parser = argparse.ArgumentParser(add_help=False)
    query_parser.add_argument("query", type=_resolve_query, help="name of the query")
    query_parser.add_argument(
        "--archive",
        required=True,
        type=_normalize_root_path,
        help="folder of the archive",
    )
    query_parser.add_argument("--output", help="new folder for the result, as Parquet")

    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, parent_parsers in (
        ("load", _run_load, [env_parser, load_parser]),
        ("account", _run_reconciliation, [env_parser, load_parser]),
        ("backfill", _run_backfill, [env_parser, load_parser]),
        ("compact", _run_compaction, [env_parser]),
        ("query", _run_query, [query_parser]),
        ("queries", _list_queries, []),
    ):
        help_kwargs = {"help": command.__doc__, "description": command.__doc__}
        subparsers.add_parser(name, parents=parent_parsers, **help_kwargs).set_defaults(
            command=command
        )
    return parser


def _normalize_root_path(text: str) -> str:
    if not text.strip("/"):
        raise argparse.ArgumentTypeError("a folder is needed")
    return text.rstrip("/")


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    queries = all_queries()
    if name not in queries:
        raise argparse.ArgumentTypeError(
            f"no query {name!r}; 'daybook queries' lists them"
        )
    return queries[name]


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a day such as 2025-10-13"
        ) from None
