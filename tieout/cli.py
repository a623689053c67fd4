"""Command-line interface with one subcommand per job and access to the built-in queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.config import JobConfig
from tieout.operators.differences import daily_differences
from tieout.plans.backfill import backfill_history
from tieout.plans.balance_merge import merge_entries
from tieout.plans.daily_run import run_reconciliation
from tieout.plans.intake import extract_sources, read_landed_books, validate_sources
from tieout.plans.ledger_close import ClosableLedger
from tieout.plans.publish import publish, publish_dashboard
from tieout.queries.catalog import all_queries
from tieout.rules import Rules
from tieout.session import build_session
from tieout.sources.books import Books
from tieout.sources.external import ExternalTable
from tieout.sources.schemas import (
    ACCOUNT_REPORT,
    DAILY_BALANCES,
    DAILY_DIFFERENCES,
    INDICATOR_HISTORY,
    LEDGER_ENTRIES,
)
from tieout.sources.versioned import VersionedTable
from tieout.streaming.catalog import STREAMING_JOBS, open_streaming_table

_WAREHOUSE_TABLES = {
    **{
        schema.name: schema
        for schema in (
            ACCOUNT_REPORT,
            INDICATOR_HISTORY,
            DAILY_DIFFERENCES,
            DAILY_BALANCES,
        )
    },
    **{f"live/{name}": job.schema for name, job in STREAMING_JOBS.items()},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    args.command(args)


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(settings=args.config.spark_settings if args.config else None)


def _load_job_context(args: argparse.Namespace) -> tuple[SparkSession, Books, Rules]:
    spark, config = _create_session(args), args.config
    books = (
        read_landed_books(spark, config.landing)
        if args.landed
        else Books.from_sources(spark, config.sources)
    )
    if args.closed_ledger:
        books = ClosableLedger(spark, config.warehouse).in_place_of_ledger(books)
    return spark, books, config.rules(args.as_of)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _cmd_run(args: argparse.Namespace) -> None:
    """reconcile, publish the account report, store the indicator and log the run"""
    spark, books, rules = _load_job_context(args)
    run_reconciliation(
        spark, books, args.config.targets(spark), rules, replace_day=args.replace_day
    )


def _cmd_backfill(args: argparse.Namespace) -> None:
    """rebuild the indicator history from point-in-time data for each day"""
    spark, books, rules = _load_job_context(args)
    backfill_history(books, args.config.targets(spark).history, rules, datetime.now())


def _cmd_differences(args: argparse.Namespace) -> None:
    """publish the daily differences behind the indicator, for dashboards"""
    spark, books, rules = _load_job_context(args)
    table = VersionedTable.inside(
        spark, args.config.warehouse, DAILY_DIFFERENCES, args.config.database
    )
    publish(daily_differences(books, rules), table)


def _cmd_dashboard(args: argparse.Namespace) -> None:
    """publish the account report, the daily differences and that day's indicator together"""
    spark, books, rules = _load_job_context(args)
    publish_dashboard(
        spark, books, args.config.warehouse, args.config.database, rules, datetime.now()
    )


def _cmd_extract(args: argparse.Namespace) -> None:
    """extract the source tables to the landing zone and show their control totals"""
    spark = _create_session(args)
    books = Books.from_sources(spark, args.config.sources)
    extract_sources(spark, books, args.config.landing, args.config.database).show(
        truncate=False
    )


def _cmd_validate(args: argparse.Namespace) -> None:
    """quarantine invalid source rows and show the counts by verdict"""
    spark, books, _ = _load_job_context(args)
    counts_df = validate_sources(spark, books, f"{args.config.warehouse}/validated")
    counts_df.orderBy("source", "verdict").show(100, truncate=False)


def _cmd_merge(args: argparse.Namespace) -> None:
    """merge a Parquet batch of new ledger entries into the table of daily balances"""
    spark, books, rules = _load_job_context(args)
    balances_table = VersionedTable.inside(spark, args.config.warehouse, DAILY_BALANCES)
    merge_entries(
        balances_table,
        ExternalTable(args.entries).read(spark, LEDGER_ENTRIES),
        books.accounts,
        rules,
        args.batch,
    )


def _close(args: argparse.Namespace) -> None:
    """append a Parquet batch of entries to the warehouse ledger and archive entries before the cutoff"""
    spark = _create_session(args)
    rules = args.config.rules(args.as_of)
    ledger = ClosableLedger(spark, args.config.warehouse)
    ledger.add(ExternalTable(args.entries).read(spark, LEDGER_ENTRIES), args.batch)
    ledger.close(rules.cutoff, rules)


def _live(args: argparse.Namespace) -> None:
    """update a table incrementally by streaming from the sources"""
    spark, books, rules = _load_job_context(args)
    streams = [
        args.config.sources[feed.name].read_stream(spark, feed)
        for feed in STREAMING_JOBS[args.table].feeds
    ]
    streaming_table = open_streaming_table(
        args.table, streams, books, f"{args.config.warehouse}/live", rules
    )
    if args.every:
        streaming_table.start(args.every).awaitTermination()
    else:
        streaming_table.catch_up()


def _cmd_query(args: argparse.Namespace) -> None:
    """run a built-in query on a directory of Parquet tables"""
    query = all_queries()[args.name]
    rules = args.config.rules(args.as_of) if args.config else Rules(args.as_of)
    query_kwargs = (
        {"rules": rules} if "rules" in inspect.signature(query).parameters else {}
    )
    _write_or_show(query(_create_session(args), args.data, **query_kwargs), args)


def _cmd_show(args: argparse.Namespace) -> None:
    """show or export the current version of a warehouse table"""
    table = VersionedTable(
        _create_session(args),
        f"{args.config.warehouse}/{args.table}",
        _WAREHOUSE_TABLES[args.table],
    )
    _write_or_show(table.read(), args)


def _cmd_list(_: argparse.Namespace) -> None:
    """list the built-in queries"""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _load_config(path: str) -> JobConfig:
    try:
        return JobConfig.load(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _option_parser(*flags: str, **kwargs) -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(*flags, **kwargs)
    return parent_parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tieout", description="Reconcile a ledger with its bank statements."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *options: argparse.ArgumentParser
    ) -> None:
        subparser = subparsers.add_parser(
            name, parents=options, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)

    config = _option_parser(
        "--config",
        type=_load_config,
        required=True,
        help="a TOML file of sources, targets and rules",
    )
    as_of = _option_parser(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="last day compared (default: today)",
    )
    landed = _option_parser(
        "--landed",
        action="store_true",
        help="read the latest extract in place of the sources",
    )
    output = _option_parser(
        "--output",
        help="a new folder for the rows as Parquet (default: show the first rows)",
    )
    closed_ledger = _option_parser(
        "--closed-ledger",
        action="store_true",
        help="read the ledger that the close command keeps",
    )
    job_options = (config, as_of, landed, closed_ledger)
    batch_options = (
        _option_parser("entries", help="path of the batch"),
        _option_parser(
            "--batch",
            required=True,
            help="name of the batch; one that was loaded before is skipped",
        ),
    )

    add_command(
        "run",
        _cmd_run,
        *job_options,
        _option_parser(
            "--replace-day",
            action="store_true",
            help="replace that day's indicator rows",
        ),
    )
    add_command("backfill", _cmd_backfill, *job_options)
    add_command("differences", _cmd_differences, *job_options)
    add_command("dashboard", _cmd_dashboard, *job_options)
    add_command("extract", _cmd_extract, config)
    add_command("validate", _cmd_validate, *job_options)
    add_command("merge", _cmd_merge, *job_options, *batch_options)
    add_command("close", _close, config, as_of, *batch_options)
    add_command(
        "live",
        _live,
        *job_options,
        _option_parser("table", choices=STREAMING_JOBS),
        _option_parser(
            "--every",
            help='keep running at an interval such as "1 minute" (default: catch up and stop)',
        ),
    )
    add_command(
        "show",
        _cmd_show,
        config,
        output,
        _option_parser("table", choices=_WAREHOUSE_TABLES),
    )
    add_command(
        "query",
        _cmd_query,
        as_of,
        output,
        _option_parser(
            "name", choices=all_queries(), metavar="name", help="see the list command"
        ),
        _option_parser(
            "--data",
            required=True,
            help="folder that holds each table as <name>.parquet",
        ),
        _option_parser(
            "--config", type=_load_config, help="a TOML file to take the rules from"
        ),
    )
    add_command("list", _cmd_list)
    return parser
