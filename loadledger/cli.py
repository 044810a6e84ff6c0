"""Load CSV feeds with checks and an audit trail, and look after what they publish."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loadledger import queries, steps
from loadledger.config import LoadConfig
from loadledger.operators import quality
from loadledger.orders import DATE_HEADER, DATE_PATTERN, ORDER_COLUMNS
from loadledger.plans import upkeep
from loadledger.plans.feed import Feed, check_headers
from loadledger.plans.intake import FileIntake
from loadledger.plans.load import run_loads, undo_load
from loadledger.plans.log_upkeep import archive_old_runs
from loadledger.plans.trail import StepFailed
from loadledger.reports import deliveries, runs, timings, values
from loadledger.reports.lookup import error_history, step_history
from loadledger.session import start_session
from loadledger.sources.audit_log import AuditLog
from loadledger.sources.csv_folder import order_feed
from loadledger.streaming.batches import StreamSettings
from loadledger.streaming.orders import start_streaming_load

Query = Callable[[SparkSession, str], DataFrame]

_TRUNCATE_WIDTH = 60
_FEED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "file-scorecard": deliveries.file_scorecard,
    "redelivered-files": deliveries.redelivered_files,
    "overlapping-files": deliveries.overlapping_file_groups,
    "late-arrivals": deliveries.late_arrivals,
    "order-id-gaps": deliveries.order_id_gaps,
    "volume-alerts": deliveries.daily_volume_alerts,
    "column-profile": lambda feed: values.column_profile(feed.select(*ORDER_COLUMNS)),
    "null-patterns": values.null_patterns,
    "bad-dates": values.bad_date_shapes,
    "conflicting-orders": values.conflicting_orders,
    "price-outliers": values.price_outliers,
    "near-duplicates": values.near_duplicate_clusters,
}
_LOG_REPORTS: dict[str, Callable[[AuditLog], DataFrame]] = {
    "outcomes": lambda log: runs.get_run_outcomes(log.steps(), log.errors()),
    "row-loss": lambda log: runs.row_loss(log.steps(), log.errors()),
    "failure-streaks": lambda log: runs.failure_streaks(log.steps(), log.errors()),
    "trail-faults": lambda log: runs.trail_faults(log.steps(), log.errors()),
    "finding-columns": lambda log: runs.finding_columns(log.errors()),
    "error-signatures": lambda log: runs.error_signatures(log.errors()),
    "shape-changes": lambda log: runs.shape_changes(log.steps()),
    "step-durations": lambda log: timings.step_duration_stats(log.steps()),
    "slowest-runs": lambda log: timings.slowest_runs(log.steps()),
    "overlapping-writes": lambda log: timings.overlapping_writes(log.steps()),
}


def available_queries() -> dict[str, Query]:
    """The functions of :mod:`loadledger.queries` that run on a folder of tables, by name."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(entry.name), inspect.isfunction
        )
        for name, function in functions:
            is_own = function.__module__ == entry.name and not name.startswith("_")
            if is_own and "data_dir" in inspect.signature(function).parameters:
                found[name] = function
    return found


def _settings_file(path: str) -> LoadConfig:
    """Read settings while the arguments are parsed, so that a mistake shows before Spark starts."""
    try:
        return LoadConfig.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _audit_log(spark: SparkSession, args: argparse.Namespace) -> AuditLog:
    return AuditLog(spark, args.config.audit)


def _feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    return Feed(spark, args.config)


def _read_validated_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The raw rows for a report, which knows only the order columns and their date format."""
    config = args.config
    files = _feed(spark, args).files()
    if (config.date_column, config.date_pattern) != (DATE_HEADER, DATE_PATTERN):
        raise ValueError(
            f"Reports on files need {DATE_HEADER!r} in the format {DATE_PATTERN!r}"
        )
    check_headers(files, config.expected_columns)
    return order_feed(files)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.limit, truncate=_TRUNCATE_WIDTH)


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the load for each settings file. Exits with 1 if a step of any run failed."""
    configs = args.config
    if args.continue_on_error:
        configs = [replace(config, continue_on_error=True) for config in configs]
    results = run_loads(spark, configs, reset_process_logs=args.reset_process_log)
    for result in results:
        rows = f"{result.rows_written} of {result.rows_read} rows"
        written = rows if result.published else "nothing"
        print(f"{result.process_name}: run {result.run_id} published {written}")
    return int(any(result.failures for result in results))


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print what the load would find, without writing or logging. Exits with 1 on a finding."""
    config = args.config
    rows = _feed(spark, args).files().read()
    profile = quality.profile_table(rows, exact=config.exact_duplicates).first()
    findings = [
        quality.format_missing_columns_message(rows, config.expected_columns),
        profile.null_finding if profile.row_count else steps.NO_ROWS_MESSAGE,
        profile.duplicate_finding,
    ]
    print(f"{profile.row_count} rows", *filter(None, findings), sep="\n")
    return int(any(findings))


def _undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring back the output as it was before the latest full load."""
    undo_load(spark, args.config, args.run_id)


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the rows of the files that are not published yet."""
    print(
        f"{args.config.process_name}: appended {_feed(spark, args).append_new_rows()} rows"
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the expected columns of the files that the ledger lacks, rejecting bad headers."""
    config = args.config
    names = list(dict.fromkeys([*config.expected_columns, config.date_column]))
    added = FileIntake(spark, config, args.ledger, names).run()
    print(f"{config.process_name}: added {added} rows")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like append, but remember which files were taken and read only those that land later."""
    start_streaming_load(
        _feed(spark, args), StreamSettings(args.checkpoint, args.every)
    ).awaitTermination()


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Balance each published month against the files; log an error if one is off."""
    _write_or_show(_feed(spark, args).reconcile(), args)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the steps and the errors of one run, oldest first."""
    log = _audit_log(spark, args)
    for history in (step_history, error_history):
        history(log, args.run_id).show(args.limit, truncate=False)


def _errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the errors of all runs, oldest first."""
    error_history(_audit_log(spark, args)).show(args.limit, truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on the order files or on the audit tables."""
    if args.name in _FEED_REPORTS:
        _write_or_show(
            _FEED_REPORTS[args.name](_read_validated_orders(spark, args)), args
        )
    else:
        _write_or_show(_LOG_REPORTS[args.name](_audit_log(spark, args)), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the published months' small files as a few large ones."""
    upkeep.compact(_feed(spark, args).dataset, args.megabytes_per_file << 20)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old runs from the audit tables to archive tables next to them."""
    archive = AuditLog(spark, args.config.audit.for_archive())
    archive_old_runs(_audit_log(spark, args), archive, args.before)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job or report on a folder of Parquet tables."""
    _write_or_show(available_queries()[args.name](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loadledger", description=__doc__)
    parser.add_argument(
        "--log-file", help="also write progress and findings to this text file"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, takes_config: bool = True, **config_options
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if takes_config:
            about = "a load's settings, as a YAML or JSON file"
            command.add_argument(
                "config", type=_settings_file, help=about, **config_options
            )
        return command

    load = add(_load, nargs="+")
    load.add_argument(
        "--continue-on-error", action="store_true", help="go on after failed steps"
    )
    load.add_argument(
        "--reset-process-log", action="store_true", help="first empty that log"
    )

    add(_check)
    add(_undo).add_argument("run_id")
    add(_append)
    add(_intake).add_argument(
        "--ledger", required=True, help="folder for the table of seen files"
    )
    reconcile = add(_reconcile)
    stream = add(_stream)
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder for the progress"
    )
    stream.add_argument(
        "--every", help="keep running with this pause, such as '1 minute'"
    )

    lookup = add(_lookup)
    errors = add(_errors)
    report = add(_report)
    lookup.add_argument("run_id")
    report.add_argument("name", choices=[*_FEED_REPORTS, *_LOG_REPORTS])
    add(_compact).add_argument("--megabytes-per-file", type=int, default=384)
    add(_archive).add_argument(
        "--before", required=True, help="a date such as 2024-01-01"
    )

    query = add(_query, takes_config=False)
    query.add_argument("name", choices=sorted(available_queries()), metavar="name")
    query.add_argument("data_dir")

    for command in (reconcile, report, query):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    for command in (lookup, errors, reconcile, report, query):
        command.add_argument("--limit", type=int, default=20, help="rows to show")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file))
    logging.basicConfig(
        format="[{asctime}] {levelname} {message}", style="{", handlers=handlers
    )
    logging.getLogger("loadledger").setLevel(logging.INFO)
    try:
        return args.run(spark or start_session(), args) or 0
    except StepFailed as failure:
        print(failure, file=sys.stderr)
        return 1
