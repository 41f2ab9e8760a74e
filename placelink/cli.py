"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelink.config import DEFAULT_CONFIG, MatchConfig
from placelink.operators.feed import get_deletion_requests
from placelink.operators.recovery import MAX_TRIGGERED_SHARE
from placelink.plans import publishing, recovery
from placelink.plans.audit import audit_versions
from placelink.plans.build import (
    REFRESHABLE_TABLES,
    SELECTABLE_TABLES,
    build_layers,
    build_table,
    refresh_table,
)
from placelink.plans.loading import Mode, load_stores, purge_stores, retire_superseded
from placelink.plans.monitoring import monitor_warehouse, stored_results
from placelink.plans.views import DIAGNOSTICS_VIEW
from placelink.quality.checks import ERROR, PASS
from placelink.quality.freshness import check_freshness
from placelink.queries.catalog import discover_queries
from placelink.runtime import build_session, materialize
from placelink.schemas import STORE_FEED
from placelink.sources.readers import (
    read_source,
    read_store_lists,
    read_stream,
    store_list_schema,
)
from placelink.sources.warehouse import Warehouse
from placelink.streaming.dimension import stream_unify

# Exit code for a failed data quality check of severity ``error``. Unlike a crash, it should not be retried.
EXIT_CHECKS_FAILED = 3

_OPTIONS = {
    "--gi": dict(required=True, help="the primary store list"),
    "--th": dict(required=True, help="the secondary store list"),
    "--feed": dict(required=True, help="the folder in which deliveries arrive"),
    "--format": dict(
        default="parquet", help="the inputs' file format, or 'table' for catalog tables"
    ),
    "--option": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="passed to Spark's reader",
    ),
    "--text-ids": dict(action="store_true", help="read the store ids as text"),
    "--root": dict(required=True, help="the warehouse folder"),
    "--upstream": dict(required=True, help="the warehouse folder to read from"),
    "--database": dict(
        default="retail_main", help="the warehouse's name in the log and the registry"
    ),
    "--target": dict(default="dev", help="the environment's name in the log"),
    "--run-at": dict(
        type=datetime.fromisoformat,
        help="the run's time, by default now; repeat it to resume the run",
    ),
    "--start-at": dict(
        type=datetime.fromisoformat,
        required=True,
        help="the time of the load before the first batch",
    ),
    "--rule": dict(type=Path, help="a JSON file of matching settings"),
    "--revised-rule": dict(
        type=Path,
        help="the settings to rematch with; by default the rule without cell borders",
    ),
    "--full-refresh": dict(
        action="store_true", help="rebuild instead of loading incrementally"
    ),
    "--keep-history": dict(
        action="store_true", help="add every change to the history table"
    ),
    "--source-times": dict(
        action="store_true", help="monitor rows by the day their source loaded them"
    ),
    "--keep-open": dict(
        action="store_true",
        help="leave the newest batch for later, as it is still arriving",
    ),
    "--max-share": dict(
        type=float,
        default=MAX_TRIGGERED_SHARE,
        help="rebuild if more of the stores are queued",
    ),
    "--screen": dict(
        action="store_true", help="first quarantine the rows that are certain to fail"
    ),
    "--diagnostics": dict(
        action="store_true",
        help="also store the diagnostics and share them in the catalog",
    ),
    "--output": dict(
        help="a new folder for the whole result; without it the first rows are shown"
    ),
    "--list": dict(help="the store list behind a prepared table"),
    "--rebuild-from": dict(
        nargs=2,
        metavar=("GI", "TH"),
        help="rebuild from these lists instead of rematching",
    ),
    "words": dict(nargs="+", help="the stop words to add to the rule's; case matters"),
    "stored": dict(choices=REFRESHABLE_TABLES),
    "table": dict(choices=SELECTABLE_TABLES),
    "statement": dict(help="a Spark SQL statement"),
    "name": dict(
        choices=list(discover_queries()),
        metavar="name",
        help="one of the names that 'queries' lists",
    ),
    "folder": dict(help="the folder that holds the input tables"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    parser = ArgumentParser(
        "placelink", description="Reconciles two store lists into one dimension."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(command=command, run_at=datetime.now(timezone.utc))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return EXIT_CHECKS_FAILED if args.command(args) else 0


def build(args: Namespace) -> bool:
    """Load both lists, build every layer and run all checks."""
    warehouse = _open_warehouse(args)
    stores_df = _stores(args)
    config = _load_match_config(args.rule)
    report_df = build_layers(
        warehouse,
        stores_df,
        args.run_at,
        args.full_refresh,
        config,
        args.keep_history,
        args.source_times,
    )
    report_df.show(truncate=False)
    failed_checks_df = stored_results(warehouse, args.run_at).filter(
        F.col("status") != PASS
    )
    return _show_and_check_any(
        failed_checks_df.select("table_name", "check_name", "failures", "status"),
        f"status = '{ERROR}'",
    )


def refresh(args: Namespace) -> None:
    """Load one prepared table from its list, or the dimension from the prepared tables, and nothing else."""
    schema = store_list_schema(args.text_ids)
    source_df = args.list and read_source(
        build_session(), args.list, schema, args.format, dict(args.option)
    )
    refresh_table(
        _open_warehouse(args),
        args.stored,
        args.run_at,
        source_df,
        args.full_refresh,
        _load_match_config(args.rule),
    )


def merge(args: Namespace) -> None:
    """Match both lists anew, and merge what changed into the dimension."""
    load_stores(
        _open_warehouse(args),
        _stores(args),
        args.run_at,
        Mode.MERGE,
        _load_match_config(args.rule),
        args.keep_history,
    )


def monitor(args: Namespace) -> None:
    """Store the daily metrics of the dimension and the diagnostics, and list the unusual ones."""
    anomalies_df = monitor_warehouse(
        _open_warehouse(args), args.run_at, _load_match_config(args.rule)
    ).filter("is_anomaly")
    _write_or_show(
        anomalies_df.orderBy(F.desc("day"), "table_name", "series"), args.output
    )


def freshness(args: Namespace) -> bool:
    """Grade how long ago each list last received a row."""
    return _show_and_check_any(
        check_freshness(_stores(args), args.run_at), f"status = '{ERROR}'"
    )


def stream(args: Namespace) -> None:
    """Load the deliveries that have arrived since the last call."""
    feed_df = read_stream(
        build_session(), args.feed, STORE_FEED, args.format, options=dict(args.option)
    )
    stream_unify(
        _open_warehouse(args),
        feed_df,
        args.start_at,
        _load_match_config(args.rule),
        args.keep_open,
    )


def retire(args: Namespace) -> None:
    """Delete the single-source rows of stores that matched later."""
    retire_superseded(_open_warehouse(args), args.run_at)


def purge(args: Namespace) -> None:
    """Delete the stores whose latest delivery asks for it, and rematch their partners."""
    feed_df = read_source(
        build_session(), args.feed, STORE_FEED, args.format, dict(args.option)
    )
    purge_stores(
        _open_warehouse(args),
        get_deletion_requests(feed_df),
        args.run_at,
        _load_match_config(args.rule),
    )


def recover(args: Namespace) -> None:
    """Queue promising unmatched stores, and rematch them or rebuild."""
    revised_config = args.revised_rule and _load_match_config(args.revised_rule)
    recovery.recover(
        _open_warehouse(args),
        args.run_at,
        args.max_share,
        _load_match_config(args.rule),
        revised_config,
    ).show()


def reclean(args: Namespace) -> None:
    """Add stop words to the name cleaning, and rematch the stores that gain by them or rebuild."""
    mode = recovery.FULL_REFRESH if args.rebuild_from else recovery.TARGETED
    stores_df = args.rebuild_from and _stores(args, *args.rebuild_from)
    recovery.release_stop_words(
        _open_warehouse(args),
        args.run_at,
        args.words,
        mode,
        stores_df,
        _load_match_config(args.rule),
    )


def trial(args: Namespace) -> None:
    """Build one table under another root, from an existing warehouse's upstream tables."""
    upstream = Warehouse(build_session(), args.upstream)
    build_table(
        _open_warehouse(args),
        args.table,
        upstream,
        args.run_at,
        _load_match_config(args.rule),
    )


def publish(args: Namespace) -> bool:
    """Check the newest dimension version, and serve it if it passes."""
    result = publishing.release(
        _open_warehouse(args),
        args.run_at,
        _load_match_config(args.rule),
        args.screen,
        args.diagnostics,
    )
    print(
        f"Version {result.version} has {result.rows} rows and fails {result.failed_checks} checks"
    )
    return result.failed_checks > 0


def rollback(args: Namespace) -> None:
    """Return to the passing version before the active one."""
    warehouse = _open_warehouse(args)
    publishing.roll_back(warehouse, args.run_at)
    publishing.share(warehouse, _load_match_config(args.rule))
    print(f"The active version is {publishing.standing(warehouse).active}")


def versions(args: Namespace) -> None:
    """List the registered runs, with the stores that each added and removed."""
    _write_or_show(
        audit_versions(_open_warehouse(args)).orderBy(F.desc("run_no")), args.output
    )


def sql(args: Namespace) -> None:
    """Query the views matched_stores and unmatched_diagnostics of the published version."""
    publishing.serve(
        _open_warehouse(args),
        _load_match_config(args.rule),
        diagnostics=DIAGNOSTICS_VIEW in args.statement.lower(),
    )
    _write_or_show(build_session().sql(args.statement), args.output)


def query(args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(
        discover_queries()[args.name](build_session(), args.folder), args.output
    )


def queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query_fn).splitlines()[0]}")


_READ_OPTIONS = ("--format", "--option", "--text-ids")
_SOURCE_OPTIONS = ("--gi", "--th", *_READ_OPTIONS)
_WAREHOUSE_OPTIONS = ("--root", "--database", "--target")

_COMMANDS: dict[Callable[[Namespace], bool | None], tuple[str, ...]] = {
    build: (
        *_SOURCE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--run-at",
        "--rule",
        "--full-refresh",
        "--keep-history",
        "--source-times",
    ),
    refresh: (
        "stored",
        "--list",
        *_READ_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--run-at",
        "--rule",
        "--full-refresh",
    ),
    merge: (
        *_SOURCE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--run-at",
        "--rule",
        "--keep-history",
    ),
    monitor: (*_WAREHOUSE_OPTIONS, "--run-at", "--rule", "--output"),
    freshness: (*_SOURCE_OPTIONS, "--run-at"),
    stream: (
        "--feed",
        "--format",
        "--option",
        *_WAREHOUSE_OPTIONS,
        "--start-at",
        "--rule",
        "--keep-open",
    ),
    retire: (*_WAREHOUSE_OPTIONS, "--run-at"),
    purge: (
        "--feed",
        "--format",
        "--option",
        *_WAREHOUSE_OPTIONS,
        "--run-at",
        "--rule",
    ),
    recover: (
        *_WAREHOUSE_OPTIONS,
        "--run-at",
        "--rule",
        "--revised-rule",
        "--max-share",
    ),
    reclean: (
        "words",
        "--rebuild-from",
        *_READ_OPTIONS,
        *_WAREHOUSE_OPTIONS,
        "--run-at",
        "--rule",
    ),
    trial: ("table", "--upstream", *_WAREHOUSE_OPTIONS, "--run-at", "--rule"),
    publish: (*_WAREHOUSE_OPTIONS, "--run-at", "--rule", "--screen", "--diagnostics"),
    rollback: (*_WAREHOUSE_OPTIONS, "--run-at", "--rule"),
    versions: (*_WAREHOUSE_OPTIONS, "--output"),
    sql: ("statement", *_WAREHOUSE_OPTIONS, "--rule", "--output"),
    query: ("name", "folder", "--output"),
    queries: (),
}


def _stores(args: Namespace, *paths: str) -> DataFrame:
    gi_path, th_path = paths or (args.gi, args.th)
    return read_store_lists(
        build_session(), gi_path, th_path, args.format, args.text_ids, dict(args.option)
    )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.root, args.database, args.target)


def _load_match_config(path: Path | None) -> MatchConfig:
    return (
        MatchConfig.from_settings(json.loads(path.read_text(encoding="utf-8")))
        if path
        else DEFAULT_CONFIG
    )


def _show_and_check_any(report_df: DataFrame, condition: str) -> bool:
    report_df = materialize(report_df)
    report_df.show(truncate=False)
    return not report_df.filter(condition).isEmpty()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
