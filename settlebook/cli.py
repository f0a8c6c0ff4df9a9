"""Command-line interface: ``python -m settlebook <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from settlebook.jobs.catalog import JOBS
from settlebook.plans.close import Close, CloseOptions
from settlebook.plans.deliveries import close_delivery_folder, close_saved_statement
from settlebook.plans.run import run_close
from settlebook.session import build_session
from settlebook.sources.commits import CommitLog
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import SCHEMAS, InputError, Inputs
from settlebook.sources.tables import save
from settlebook.sources.versioned import VersionedTable
from settlebook.streaming import intake, open_items, totals
from settlebook.streaming.common import (
    AVAILABLE_NOW,
    read_file_stream,
    read_table_stream,
    await_queries,
)
from settlebook.terms import BATCH

_SWITCHES = {
    "clean_skus": "replace seller SKUs by catalogue SKUs first",
    "correct": "post what the journals differ from the statement as a levy",
    "retry_red": "match red orders again, against both payments and refunds",
    "match_loose_refunds": "match refunds without an order id by their customer",
}
_STREAM_NAMES = (
    "intake",
    "deduplicate",
    "fee-accruals",
    "daily-proceeds",
    "open-items",
)
_DISPLAY_COLUMNS = (
    "currency",
    "payout",
    "order_count",
    "red_orders",
    "rma_orders",
    "difference",
)


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=False)


def _close(args: argparse.Namespace) -> None:
    inputs = Inputs(build_session(), args.data)
    options = CloseOptions(
        batches=tuple(map(tuple, args.batch)) if args.batch else None,
        **{name: getattr(args, name) for name in _SWITCHES},
    )
    if args.delivery:
        fallback = tuple(args.fallback_batch) if args.fallback_batch else None
        summary = close_delivery_folder(
            inputs, args.delivery, args.output, options, fallback, args.consolidated_csv
        )
    elif args.saved_statement:
        summary = close_saved_statement(
            inputs, args.saved_statement, args.output, options
        )
    else:
        summary = run_close(inputs, args.output, options, args.resume)
    _show(summary.select(*BATCH, *_DISPLAY_COLUMNS).orderBy(*BATCH), args)


def _run(args: argparse.Namespace) -> None:
    spark, job = build_session(), JOBS[args.job]
    inputs = Inputs(spark, args.data)
    inputs.validate(*filter(inputs.has, SCHEMAS))
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, args.output)
        if accepts_output_dir
        else job(spark, args.data)
    )
    if args.output:
        result = save(result, Folder(spark, args.output) / "results" / args.job)
    _show(result, args)


def _start_stream(args: argparse.Namespace) -> list[StreamingQuery]:
    spark = build_session()
    inputs = Inputs(spark, args.data)
    folder = Folder(spark, args.output)
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    if args.stream == "intake":
        return intake.start_ingestion(
            read_file_stream(spark, args.inbox), folder, trigger, inputs.rules
        )
    lines = read_table_stream(spark, "statement_lines", f"{args.inbox}/statement_lines")
    if args.stream == "deduplicate":
        return intake.start_deduplication(lines, folder, trigger)
    if args.stream == "daily-proceeds":
        return totals.start_daily_proceeds(lines, folder, trigger)
    if args.stream == "fee-accruals":
        lookup_tables = (inputs["fee_accounts"], inputs["products"])
        return totals.start_fee_accruals(lines, *lookup_tables, folder, trigger)
    bookings = read_table_stream(spark, "erp_payments", f"{args.inbox}/erp_payments")
    close = Close(inputs)
    return open_items.start_reconciliation(
        lines,
        bookings,
        close.order_customers,
        close.booked_tax,
        folder,
        trigger,
        inputs.rules,
    )


def _history(args: argparse.Namespace) -> None:
    for commit in CommitLog(Folder(build_session(), args.table)).history():
        metadata = ", ".join(f"{name} {value}" for name, value in commit.facts.items())
        print(f"{commit.version:6}  {commit.committed_at}  {metadata}")


def _restore(args: argparse.Namespace) -> None:
    commit = VersionedTable(Folder(build_session(), args.table)).restore(args.version)
    print(f"version {commit.version} equals version {args.version}")


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="settlebook")
    commands = parser.add_subparsers(required=True)
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    show_parser = argparse.ArgumentParser(add_help=False)
    show_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    batch_kwargs = {"nargs": 2, "metavar": ("LABEL", "COUNTRY")}

    close = commands.add_parser(
        "close", parents=[data_parser, show_parser], help="run a whole close"
    )
    close.set_defaults(command=_close)
    close.add_argument(
        "--output", required=True, help="folder for journals, reports and audits"
    )
    close.add_argument(
        "--batch", action="append", help="a batch to close; repeatable", **batch_kwargs
    )
    for name, help_text in _SWITCHES.items():
        close.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    source = close.add_mutually_exclusive_group()
    source.add_argument(
        "--resume", action="store_true", help="continue a stopped close"
    )
    source.add_argument("--delivery", help="close the files below this folder instead")
    source.add_argument(
        "--saved-statement", help="close the statement that was saved here instead"
    )
    close.add_argument(
        "--fallback-batch", help="batch of files outside a batch folder", **batch_kwargs
    )
    close.add_argument(
        "--consolidated-csv",
        metavar="NAME",
        help="take the delivery's statement from these files",
    )

    run = commands.add_parser(
        "run", parents=[data_parser, show_parser], help="run a single job"
    )
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that 'jobs' lists"
    )
    run.add_argument("--output", help="folder for the job's outputs and its result")

    stream = commands.add_parser(
        "stream", parents=[data_parser], help="keep a table up to date"
    )
    stream.set_defaults(command=lambda args: await_queries(_start_stream(args)))
    stream.add_argument("stream", choices=_STREAM_NAMES)
    stream.add_argument(
        "--inbox", required=True, help="folder in which deliveries arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the table and its checkpoint"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    history = commands.add_parser("history", help="list the versions of a stored table")
    history.set_defaults(command=_history)
    history.add_argument("table", help="its folder, such as close/erp/products")

    restore = commands.add_parser(
        "restore", help="undo the later loads of a stored table"
    )
    restore.set_defaults(command=_restore)
    restore.add_argument("table", help="its folder, such as close/erp/products")
    restore.add_argument("version", type=int, help="the version to go back to")

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("settlebook").setLevel(logging.INFO)
    try:
        args.command(args)
    except InputError as error:
        parser.error(str(error))
