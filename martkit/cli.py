"""Run the jobs of a bank's warehouse, its streams and its reports."""

import argparse
import json
import logging
import os
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from martkit.jobs import balances, clients, file_loads, loans, nightly
from martkit.operators.reconcile import FULL_RELOAD_SHARE
from martkit.queries import exports
from martkit.queries.catalog import QUERIES
from martkit.runtime.session import create_cluster_session, create_local_session
from martkit.runtime.storage import Folder
from martkit.sources import inbox
from martkit.sources.jdbc import JdbcWarehouse
from martkit.sources.parquet import ParquetWarehouse
from martkit.sources.table import Table, columns
from martkit.sources.warehouse import MissingInput, StepFailed, Warehouse
from martkit.streaming.balances import (
    REPAIRED_BALANCES,
    close_daily_positions,
    feed_balance_mart,
    repair_arriving_balances,
)
from martkit.streaming.clients import LATEST_CLIENTS, keep_latest_versions
from martkit.streaming.loans import STREAMED_MART, load_deal_files, maintain_loan_mart
from martkit.streaming.runner import Feed
from martkit.tables import BALANCE, SOURCE_TABLES, TABLE_BY_FILE_NAME

log = logging.getLogger(__name__)

TABLES = {table.name: table for table in SOURCE_TABLES}
LOADS = {
    "if-absent": file_loads.load_if_absent,
    "upsert": file_loads.upsert,
    "history": file_loads.merge_history,
    "stage": file_loads.stage_records,
}
STEPS = {
    "repair-client-validity": clients.repair_client_validity,
    "restore-purged-clients": clients.restore_purged_clients,
    "validate-holidays": loans.validate_holidays,
    "refresh-loan-mart": loans.refresh_mart,
    "refresh-loan-months": loans.refresh_months,
    "refresh-dated-loan-mart": loans.refresh_dated_mart,
    "top-up-loan-mart": loans.top_up_mart,
    "store-balances-by-day": balances.store_balances_by_day,
    "write-repair-journal": balances.write_repair_journal,
    "repair-openings": balances.repair_openings,
    "repair-closings": balances.repair_closings,
    "repair-currency-codes": balances.repair_currency_codes,
    "refresh-balance-mart": balances.refresh_mart,
    "refresh-balance-days": balances.refresh_touched_days,
    "fold-client-versions": LATEST_CLIENTS.fold,
    "fold-loan-mart": STREAMED_MART.fold,
    "fold-balance-repair": REPAIRED_BALANCES.fold,
}
STREAMS = {
    "client-versions": keep_latest_versions,
    "deal-files": load_deal_files,
    "loan-mart": maintain_loan_mart,
    "balance-mart": feed_balance_mart,
    "balance-repair": repair_arriving_balances,
    "daily-position": close_daily_positions,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Print the command's figures as JSON and return 0, or log why it failed and return 1."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martkit").setLevel(logging.INFO)
    try:
        figures = args.command(args) or {}
    except (StepFailed, MissingInput):
        log.exception("the command failed")
        return 1
    if figures:
        print(json.dumps(figures))
    return 1 if figures.get("failed_jobs") else 0


def _nightly(args) -> dict:
    """Run the client, loan and balance jobs."""
    report = nightly.run_nightly(
        _open_warehouse(args), args.inbox, args.cleanup, args.run_id, dict(args.key)
    )
    return report.figures | {"failed_jobs": sorted(report.failures)}


def _clients(args) -> dict:
    """Rid the client table of repeated version keys."""
    return asdict(
        clients.clean_clients(_open_warehouse(args), args.cleanup, args.keep_previous)
    )


def _loans(args) -> dict:
    """Load deal and product files and bring the loan mart up to date."""
    options = {
        "conflict_keys": dict(args.key),
        "threshold": args.threshold,
        "top_up": args.top_up,
    }
    if not args.report:
        return asdict(loans.run_loan_job(_open_warehouse(args), args.inbox, **options))
    report = loans.attempt_loan_job(_open_warehouse(args), args.inbox, **options)
    report.write.parquet(args.report)
    return {
        "failed_jobs": [] if report.filter("status = 'absent'").isEmpty() else ["loans"]
    }


def _balances(args) -> dict:
    """Repair the balances and rebuild the balance mart."""
    return asdict(balances.run_balance_job(_open_warehouse(args), run_id=args.run_id))


def _load(args) -> dict:
    """Take in one kind of delivered file."""
    warehouse = _open_warehouse(args)
    load = LOADS[args.how](
        warehouse,
        inbox.read_folder(warehouse.spark, args.inbox, [args.file]),
        args.file,
    )
    return {
        "files": load.files,
        "faulty_files": load.faulty_files,
        "rows_inserted": load.rows_inserted,
    }


def _revise(args) -> None:
    """Load deal and product files, apply only their effect to the loan mart and publish the change set."""
    loans.load_and_revise_mart(_open_warehouse(args), args.inbox, dict(args.key))


def _deliver(args) -> None:
    """Append balances, repair around them, apply only their effect to the balance mart and publish the change set."""
    warehouse = _open_warehouse(args)
    balances.deliver_and_revise_mart(warehouse, warehouse.spark.read.parquet(args.rows))


def _faults(args) -> None:
    """Quarantine the records and fields that make delivered files fail."""
    warehouse = _open_warehouse(args)
    file_loads.quarantine_faults(
        warehouse, inbox.read_folder(warehouse.spark, args.inbox)
    )


def _merge(args) -> None:
    """Merge a delivery of balances into the table with one current row per account-day."""
    warehouse = _open_warehouse(args)
    balances.merge_delivery(
        warehouse, BALANCE.conform(warehouse.spark.read.parquet(args.rows))
    )


def _append(args) -> None:
    """Append Parquet data, such as the day's balances, to a source table."""
    warehouse = _open_warehouse(args)
    with warehouse.step(f"append to {args.table}") as step:
        step.append(
            warehouse.as_stored(TABLES[args.table]),
            warehouse.spark.read.parquet(args.rows),
        )


def _step(args) -> None:
    """Run one repair or refresh on its own."""
    STEPS[args.name](_open_warehouse(args))


def _stream(args) -> None:
    """Run a streaming job on Parquet files that arrive in INBOX/TABLE."""
    feed = Feed(
        args.inbox, args.checkpoint, args.interval, args.max_files, args.fold_every
    )
    STREAMS[args.name](_open_warehouse(args), feed).awaitTermination()


def _compact(args) -> None:
    """Rewrite a table that many appends have left in small pieces."""
    warehouse = _open_warehouse(args)
    with warehouse.step(f"compact {args.table}") as step:
        table = warehouse.as_stored(Table(args.table, columns(), starts_empty=True))
        if not table.columns:
            raise MissingInput(f"the warehouse has no rows of {args.table}", args.table)
        step.replace(table, warehouse.read(table))


def _unused(args) -> None:
    """List the folders of a Parquet warehouse that no table uses any more."""
    print(
        *ParquetWarehouse(_get_session(args), args.warehouse).unused_folders(), sep="\n"
    )


def _query(args) -> None:
    """Run a report, or a trial of a job, on a folder of exports."""
    result = QUERIES[args.name](_get_session(args), args.exports)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(args) -> None:
    """Describe the queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__}")


def _get_session(args) -> SparkSession:
    return SparkSession.getActiveSession() or (
        create_local_session(args.cores) if args.cores else create_cluster_session()
    )


def _open_warehouse(args) -> Warehouse:
    places = dict(args.at)
    if args.jdbc_url:
        login = {
            key: os.environ.get(f"MARTKIT_DB_{key.upper()}")
            for key in ("user", "password")
        }
        return JdbcWarehouse(
            _get_session(args),
            args.jdbc_url,
            places,
            {k: v for k, v in login.items() if v},
        )
    exported = exports.locations(args.exports) if args.exports else {}
    found = {
        name: place
        for name, place in exported.items()
        if Folder(_get_session(args), place).exists()
    }
    return ParquetWarehouse(_get_session(args), args.warehouse, found | places)


def _table_and_place(text: str) -> tuple[str, str]:
    table, place = text.split("=", 1)
    return table, place


def _table_and_columns(text: str) -> tuple[str, list[str]]:
    table, names = text.split("=", 1)
    return table, [name for name in names.split(",") if name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martkit", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with settings for small data"
    )
    commands = parser.add_subparsers(required=True)
    store, folder, cleanup, run, keys = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )

    where = store.add_mutually_exclusive_group(required=True)
    where.add_argument("--warehouse", help="the folder that jobs write their tables to")
    where.add_argument(
        "--jdbc-url",
        help="a database; the login comes from MARTKIT_DB_USER and MARTKIT_DB_PASSWORD",
    )
    store.add_argument(
        "--exports", help="a folder of TABLE.parquet that a --warehouse starts from"
    )
    store.add_argument(
        "--at",
        action="append",
        default=[],
        type=_table_and_place,
        metavar="TABLE=PLACE",
        help="a table's Parquet location, or its name in the database",
    )
    folder.add_argument(
        "--inbox", required=True, help="the folder that files are delivered to"
    )
    cleanup.add_argument(
        "--cleanup",
        required=True,
        choices=["purge", "keep_latest"],
        help="delete each client with a repeated key, or only its surplus rows",
    )
    run.add_argument(
        "--run-id",
        help="a name for the run; repeating a finished one changes no balance",
    )
    keys.add_argument(
        "--key",
        action="append",
        default=[],
        type=_table_and_columns,
        metavar="TABLE=COLUMN,...",
        help="the columns by which a delivered record collides with a stored row; with none, nothing collides",
    )

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        summary = command.__doc__
        added = commands.add_parser(
            command.__name__.strip("_"),
            help=summary,
            description=summary,
            parents=parents,
        )
        added.set_defaults(command=command)
        return added

    add(_nightly, store, folder, cleanup, run, keys)
    client = add(_clients, store, cleanup)
    client.add_argument(
        "--keep-previous",
        action="store_true",
        help="store the table as it was before a purge",
    )
    loan = add(_loans, store, folder, keys)
    loan.add_argument(
        "--report",
        help="a new Parquet folder for a report on every file, absent input and table",
    )
    loan.add_argument(
        "--threshold",
        type=float,
        default=FULL_RELOAD_SHARE,
        help="the missing share for a full load",
    )
    loan.add_argument(
        "--top-up", action="store_true", help="only append rows when few are missing"
    )
    add(_balances, store, run)
    load = add(_load, store, folder)
    load.add_argument("file", choices=TABLE_BY_FILE_NAME)
    load.add_argument("--how", choices=LOADS, default="if-absent")
    add(_revise, store, folder, keys)
    add(_deliver, store).add_argument(
        "rows", help="the Parquet location of the delivery"
    )
    add(_faults, store, folder)
    add(_merge, store).add_argument("rows", help="the Parquet location of the delivery")
    append = add(_append, store)
    append.add_argument("table", choices=TABLES)
    append.add_argument("rows", help="the Parquet location of the new rows")
    add(_step, store).add_argument("name", choices=STEPS)
    stream = add(_stream, store, folder)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--checkpoint", required=True, help="a lasting folder for the stream's position"
    )
    stream.add_argument(
        "--interval",
        help="such as '10 minutes'; by default the stream stops when it has caught up",
    )
    stream.add_argument("--max-files", type=int, help="the most files per micro-batch")
    stream.add_argument(
        "--fold-every",
        type=int,
        default=Feed.fold_every,
        help="batches between folds of a change log",
    )
    add(_compact, store).add_argument("table")
    add(_unused).add_argument("warehouse")
    query = add(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("exports")
    query.add_argument(
        "--output", help="a new Parquet folder; by default the first rows are shown"
    )
    add(_list)
    return parser
