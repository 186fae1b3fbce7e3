"""Load, merge and report on a retail warehouse."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.periods import BATCH_SECONDS
from tillhouse.pipeline import LIVE_MARTS, Pipeline
from tillhouse.plans.catalogue import JOBS, get_folder_options, summary
from tillhouse.quality.layers import reconcile_control_totals
from tillhouse.runtime import cached
from tillhouse.schemas import FEEDS
from tillhouse.session import get_or_create_session
from tillhouse.silver.merges import LateChangeError, merge_changes
from tillhouse.sources.extracts import read_changes
from tillhouse.sources.landing import open_landing
from tillhouse.streaming.loads import Loader
from tillhouse.streaming.merges import catch_up, rebuild_silver
from tillhouse.streaming.runner import Schedule, await_all
from tillhouse.warehouse import RETENTION, Warehouse

_FEEDS = {feed.name: feed for feed in FEEDS}
_JOB_FOLDER_OPTIONS = sorted(
    {option for name in JOBS for option in get_folder_options(name)}
)

_ARGUMENTS = {
    "landing_dir": {"help": "where the feeds' files land"},
    "warehouse_dir": {"help": "where the tables are stored"},
    "changes_dir": {"help": "the folder that holds <feed>_changes.parquet"},
    "data_dir": {
        "help": "the landing area, warehouse or folder of Bronze extracts to read"
    },
    "feed": {"choices": _FEEDS},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name that the command `jobs` lists",
    },
    "query": {"help": "Spark SQL over views such as silver_pos and gold_daily_sales"},
    "--replay": {
        "action": "store_true",
        "help": "stamp rows with the time their file landed",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail at a bad record, do not quarantine it",
    },
    "--every": {
        "type": float,
        "default": BATCH_SECONDS,
        "help": "seconds between micro-batches",
    },
    "--max-files": {
        "type": int,
        "help": "the most landed files that one micro-batch loads",
    },
    "--keep-days": {
        "type": float,
        "default": RETENTION.days,
        "help": "keep newer replaced rows",
    },
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to show when there is no --output",
    },
    **{
        f"--{name.replace('_', '-')}": {"help": "for jobs that take it"}
        for name in _JOB_FOLDER_OPTIONS
    },
}


def run(args: Namespace) -> None:
    """Load and merge all landed files, and rebuild the main marts."""
    pipeline = Pipeline(_build_loader(args))
    pipeline.run()
    pipeline.row_counts().show(truncate=False)


def watch(args: Namespace) -> None:
    """Keep loading, merging and refreshing the live marts until interrupted."""
    await_all(
        Pipeline(_build_loader(args), LIVE_MARTS).start(
            Schedule(args.every, args.max_files)
        )
    )


def merge_backlog(args: Namespace) -> None:
    """Merge a suspended feed's whole backlog as one batch."""
    catch_up(_open_warehouse(args), _FEEDS[args.feed])


def rebuild(args: Namespace) -> None:
    """Rebuild a suspended feed's Silver table from all Bronze data, including redeliveries."""
    rebuild_silver(_open_warehouse(args), _FEEDS[args.feed])


def apply_changes(args: Namespace) -> None:
    """Apply a change feed's new inserts, updates and deletes to Silver."""
    warehouse = _open_warehouse(args)
    feed = _FEEDS[args.feed]
    changes = read_changes(warehouse.spark, args.changes_dir, feed)
    merge_changes(warehouse.silver(feed), feed, changes)


def compact(args: Namespace) -> None:
    """Compact small files in a suspended warehouse."""
    _open_warehouse(args).compact()


def unused(args: Namespace) -> None:
    """List directories of superseded data and abandoned writes that are safe to delete."""
    for path in _open_warehouse(args).unused_folders(timedelta(days=args.keep_days)):
        print(path)


def check(args: Namespace) -> None:
    """Reconcile control totals across layers, and fail on any mismatch."""
    with cached(reconcile_control_totals(_open_warehouse(args))) as totals:
        totals.orderBy("control").show(totals.count(), truncate=False)
        if mismatch_count := totals.filter("NOT balanced").count():
            raise SystemExit(f"{mismatch_count} control totals differ")


def jobs(_args: Namespace) -> None:
    """List the built-in jobs."""
    width = max(map(len, JOBS))
    for name in JOBS:
        print(name.ljust(width), summary(name))


def job(args: Namespace) -> None:
    """Run a built-in job."""
    folder_options = {
        name: vars(args)[name] for name in _JOB_FOLDER_OPTIONS if vars(args)[name]
    }
    if unsupported := sorted(
        set(folder_options).difference(get_folder_options(args.job))
    ):
        raise SystemExit(f"{args.job} takes no {' or '.join(unsupported)}")
    _write_or_show(
        JOBS[args.job](_get_or_create_session(args), args.data_dir, **folder_options),
        args,
    )


def sql(args: Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    warehouse = _open_warehouse(args)
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(args.query), args)


_LOAD_ARGS = ("landing_dir", "warehouse_dir", "--replay", "--strict")
_OUTPUT_ARGS = ("--output", "--rows")
_COMMANDS: dict[Callable[[Namespace], None], Sequence[str]] = {
    run: _LOAD_ARGS,
    watch: (*_LOAD_ARGS, "--every", "--max-files"),
    merge_backlog: ("warehouse_dir", "feed"),
    rebuild: ("warehouse_dir", "feed"),
    apply_changes: ("warehouse_dir", "feed", "changes_dir"),
    compact: ("warehouse_dir",),
    unused: ("warehouse_dir", "--keep-days"),
    check: ("warehouse_dir",),
    jobs: (),
    job: (
        "job",
        "data_dir",
        *(f"--{name.replace('_', '-')}" for name in _JOB_FOLDER_OPTIONS),
        *_OUTPUT_ARGS,
    ),
    sql: ("warehouse_dir", "query", *_OUTPUT_ARGS),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except (FileNotFoundError, LateChangeError) as error:
        raise SystemExit(str(error)) from error


def _get_or_create_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_or_create_session(args.master)


def _build_loader(args: Namespace) -> Loader:
    spark = _get_or_create_session(args)
    warehouse = Warehouse(spark, args.warehouse_dir)
    return Loader(
        open_landing(spark, args.landing_dir), warehouse, args.replay, args.strict
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    warehouse = Warehouse(_get_or_create_session(args), args.warehouse_dir)
    if not warehouse.exists():
        raise FileNotFoundError(f"there is no warehouse at {warehouse.path}")
    return warehouse


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
