"""Command-line interface to create, load, inspect and maintain tables, or run a job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame

from partwise.catalog import Table, TableName, Warehouse, define_table
from partwise.catalog.names import DEFAULT_DATABASE
from partwise.catalog.partitions import in_partitions
from partwise.errors import PartwiseError
from partwise.jobs import all_jobs
from partwise.models import forecast, propensity, segments
from partwise.operators.backup import BackupSet
from partwise.operators.compaction import compact
from partwise.operators.deduplication import remove_repeats
from partwise.operators.journal import LoadJournal
from partwise.operators.load_queue import Loader, load_files
from partwise.operators.migration import convert_format
from partwise.operators.retention import archive_definition, archive_expired
from partwise.operators.rewriting import erase
from partwise.operators.statistics import analyze, partition_sizes
from partwise.plans.explain import plan_text
from partwise.plans.loads import Outcome, Status, collect_requests
from partwise.reports import audits, events, logs, networks, sales
from partwise.runtime.scratch import discarding_scratch
from partwise.runtime.session import local_settings, start_session
from partwise.sources.datasets import SCHEMAS
from partwise.sources.export import export_text_partitions

Arguments = argparse.Namespace
Command = Callable[[Arguments], int | None]

REPORTS = {
    report.__name__: report
    for report in (
        sales.monthly_sales,
        sales.product_summary,
        sales.sales_detail,
        sales.product_sales_in_month,
        sales.sales_rollup,
        sales.top_products_per_month,
        sales.product_growth,
        sales.daily_sales_trend,
        audits.misfiled_sales,
        forecast.forecast_daily_sales,
        events.event_timeline,
        events.flatten_payloads,
        events.daily_activity,
        events.user_sessions,
        events.funnel,
        events.weekly_retention,
        events.purchases_with_login,
        networks.page_transitions,
        networks.page_importance,
        networks.linked_accounts,
        propensity.purchase_propensity,
        segments.user_segments,
        logs.search,
        logs.error_spikes,
        logs.message_patterns,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 on failure."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("partwise").setLevel(
        logging.INFO if arguments.verbose else logging.WARNING
    )
    try:
        return arguments.command(arguments) or 0
    except (PartwiseError, PySparkException, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _create(arguments: Arguments) -> None:
    """Create an empty partitioned table, and its database if needed."""
    definition = define_table(
        arguments.columns,
        arguments.partition_by,
        arguments.storage,
        free_text_column=arguments.free_text_column,
    )
    if arguments.bucket_by:
        definition = definition.bucketed(arguments.buckets, *arguments.bucket_by)
    table = _warehouse(arguments).create_table(
        _table_name(arguments),
        definition,
        location=arguments.location,
        comment=arguments.comment,
        replace=arguments.replace,
        adopt=arguments.adopt,
    )
    _print_table(table)


def _tables(arguments: Arguments) -> None:
    """List the partitioned tables in all databases."""
    warehouse = _warehouse(arguments)
    for database in warehouse.databases():
        for table in warehouse.tables(database):
            print(_format_table_header(table))


def _describe(arguments: Arguments) -> None:
    """Show a table's columns and partitions."""
    _print_table(_table(arguments))


def _add_partition(arguments: Arguments) -> None:
    """Register partitions before loading data into them."""
    table = _table(arguments)
    for partition in table.add_partitions(
        arguments.specs, if_not_exists=not arguments.strict
    ):
        print(f"added {partition.name}")


def _load(arguments: Arguments) -> int:
    """Load a file or directory into one partition."""
    outcome = load_files(
        _warehouse(arguments),
        arguments.table,
        arguments.file,
        arguments.partition,
        database_name=arguments.database,
        source_type=arguments.source,
        overwrite=arguments.overwrite,
        create_partition=arguments.create_partition,
        max_records_per_file=arguments.max_records_per_file,
    )
    return _print_outcomes([outcome])


def _load_queue(arguments: Arguments) -> int:
    """Process a JSON Lines file of load requests; rerun to resume after an interruption."""
    warehouse = _warehouse(arguments)
    df = warehouse.spark.read.json(
        arguments.requests, SCHEMAS["load_requests"], mode="FAILFAST"
    )
    loader = Loader(warehouse, journal=LoadJournal(warehouse.spark, arguments.journal))
    return _print_outcomes(loader.run(collect_requests(df)))


def _compact(arguments: Arguments) -> None:
    """Compact small files into fewer, larger files."""
    table = _table(arguments)
    for partition in compact(table, _partition_filter(table, arguments)):
        print(f"compacted {partition.name}")


def _dedupe(arguments: Arguments) -> None:
    """Remove exact duplicate rows."""
    table = _table(arguments)
    for partition in remove_repeats(table, _partition_filter(table, arguments)):
        print(f"removed repeats from {partition.name}")


def _analyze(arguments: Arguments) -> None:
    """Refresh table statistics and show row, file and byte counts per partition."""
    table = _table(arguments)
    analyze(table)
    _output_result(
        partition_sizes(table).orderBy(table.definition.partition_names), arguments
    )


def _convert(arguments: Arguments) -> None:
    """Convert a table to another storage format."""
    _print_table(
        convert_format(_warehouse(arguments), _table_name(arguments), arguments.storage)
    )


def _archive(arguments: Arguments) -> None:
    """Move old partitions to the Parquet table <table>_archive."""
    warehouse = _warehouse(arguments)
    live_table = warehouse.table(_table_name(arguments))
    definition = archive_definition(live_table.definition, arguments.levels)
    archive_table = warehouse.ensure_table(
        live_table.name.with_suffix("_archive"), definition
    )
    for partition in archive_expired(live_table, archive_table, arguments.keep_from):
        print(f"archived {partition.name}")


def _backup(arguments: Arguments) -> None:
    """Back up a table incrementally, copying only partitions changed since the last backup."""
    table = _table(arguments)
    backup = BackupSet(table.spark, arguments.folder).take(table)
    print(f"backup {backup.number}: copied {len(backup.copied)} partitions")


def _restore(arguments: Arguments) -> None:
    """Restore a backup into a new table."""
    warehouse = _warehouse(arguments)
    backups = BackupSet(warehouse.spark, arguments.folder)
    _print_table(backups.restore(warehouse, _table_name(arguments), arguments.number))


def _erase(arguments: Arguments) -> None:
    """Delete rows that match a query result, using the result's columns as the key."""
    table = _table(arguments)
    for partition in erase(
        table, table.warehouse.sql(arguments.query, arguments.database)
    ):
        print(f"erased rows from {partition.name}")


def _export(arguments: Arguments) -> None:
    """Export partitions as comma-separated files that the loader can ingest."""
    table = _table(arguments)
    df = table.scan(arguments.partition)
    exported_df = export_text_partitions(
        df, table.definition, arguments.to, arguments.refused_to
    )
    print(f"exported {exported_df.count()} of {df.count()} rows")


def _sql(arguments: Arguments) -> None:
    """Run a SQL statement against the warehouse tables."""
    result_df = _warehouse(arguments).sql(arguments.statement, arguments.database)
    _output_result(result_df, arguments)


def _report(arguments: Arguments) -> None:
    """Run a report or model on a table of sales, events or logs."""
    report = REPORTS[arguments.name]
    df = _table(arguments).scan(arguments.partition)
    type_hints = typing.get_type_hints(report)
    try:
        parameters = {
            key: int(value) if type_hints.get(key) is int else value
            for key, value in _pairs(arguments.set).items()
        }
        inspect.signature(report).bind(df, **parameters)
    except (TypeError, ValueError) as error:
        raise PartwiseError(f"{arguments.name}: {error}; use --set") from error
    with discarding_scratch():
        _output_result(report(df, **parameters), arguments)


def _jobs(arguments: Arguments) -> None:
    """List the end-to-end jobs."""
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: Arguments) -> None:
    """Run an end-to-end job on a directory of datasets."""
    job = all_jobs()[arguments.job]
    spark = _warehouse(arguments).spark
    with discarding_scratch() if arguments.discard else nullcontext():
        _output_result(job(spark, arguments.data_dir), arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="partwise", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    parser.add_argument("--warehouse", help="the folder that holds the databases")
    parser.add_argument("-v", "--verbose", action="store_true", help="log each step")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument("-d", "--database", default=DEFAULT_DATABASE)
    table_args.add_argument("-t", "--table", required=True)
    partition_args = argparse.ArgumentParser(add_help=False)
    partition_args.add_argument(
        "-p", "--partition", help="a full or partial spec; default: all"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    output_args.add_argument(
        "--explain", action="store_true", help="print the result's plan instead"
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_arg = add_command("create", _create, table_args)
    add_arg("-c", "--columns", required=True, help="like 'id bigint, amount double'")
    add_arg("-p", "--partition-by", required=True, help="like 'year int, month int'")
    add_arg("-s", "--storage", help="parquet (default), orc or textfile")
    add_arg("-l", "--location", help="a folder of your own, which is never removed")
    add_arg("--comment")
    add_arg("--free-text-column", help="the column that may hold commas in input files")
    add_arg("--bucket-by", nargs="+", metavar="COLUMN")
    add_arg("--buckets", type=int, default=32)
    add_arg("--replace", action="store_true", help="drop a table of that name first")
    add_arg(
        "--adopt", action="store_true", help="take over the folders at the location"
    )

    add_arg = add_command("load", _load, table_args)
    add_arg(
        "-f",
        "--file",
        required=True,
        help="a file; for hdfs and s3 also a folder or glob",
    )
    add_arg("-p", "--partition", required=True, help="like 'year=2024,month=01'")
    add_arg("-s", "--source", help="local (default), hdfs or s3")
    add_arg(
        "-a", "--append", action="store_true", help="add to the partition (default)"
    )
    add_arg(
        "-o",
        "--overwrite",
        action="store_true",
        help="replace the partition; wins over -a",
    )
    add_arg(
        "-c",
        "--create-partition",
        action="store_true",
        help="register it even if empty",
    )
    add_arg("--max-records-per-file", type=int)

    add_arg = add_command("load-queue", _load_queue)
    add_arg(
        "requests", help="one JSON object per line, with the fields of a load request"
    )
    add_arg("--journal", required=True, help="folder that records the queue's progress")

    add_arg = add_command("add-partition", _add_partition, table_args)
    add_arg("specs", nargs="+", metavar="SPEC")
    add_arg("--strict", action="store_true", help="refuse if one exists already")

    add_arg = add_command("archive", _archive, table_args)
    add_arg(
        "--keep-from",
        required=True,
        metavar="SPEC",
        help="the oldest partition that stays",
    )
    add_arg(
        "--levels", type=int, default=1, help="partition columns that the archive keeps"
    )

    add_arg = add_command("export", _export, table_args, partition_args)
    add_arg("--to", required=True, metavar="FOLDER")
    add_arg(
        "--refused-to",
        required=True,
        metavar="FOLDER",
        help="for rows that need quoting",
    )

    add_command("backup", _backup, table_args)(
        "folder", help="the folder of this table's backups"
    )
    add_arg = add_command("restore", _restore, table_args)
    add_arg("folder", help="the folder of a table's backups")
    add_arg("--number", type=int, help="which backup; default: the latest")

    add_command("erase", _erase, table_args)(
        "query", help="like 'SELECT user_id FROM closed_accounts'"
    )
    add_command("tables", _tables)
    add_command("describe", _describe, table_args)
    add_command("compact", _compact, table_args, partition_args)
    add_command("dedupe", _dedupe, table_args, partition_args)
    add_command("analyze", _analyze, table_args, output_args)
    add_command("convert", _convert, table_args)("-s", "--storage", required=True)

    add_arg = add_command("sql", _sql, output_args)
    add_arg("statement")
    add_arg("-d", "--database", default=DEFAULT_DATABASE)

    add_arg = add_command("report", _report, table_args, partition_args, output_args)
    add_arg("name", choices=list(REPORTS))
    add_arg(
        "--set",
        action="append",
        metavar="KEY=VALUE",
        help="a parameter, like year=2024",
    )

    add_command("jobs", _jobs)
    add_arg = add_command("run", _run, output_args)
    add_arg("job", choices=list(all_jobs()), metavar="JOB")
    add_arg("data_dir")
    add_arg(
        "--discard",
        action="store_true",
        help="remove the job's tables and scratch afterwards",
    )
    return parser


def _pairs(settings: Sequence[str] | None) -> dict[str, str]:
    return dict(setting.partition("=")[::2] for setting in settings or ())


def _warehouse(arguments: Arguments) -> Warehouse:
    cores = arguments.local
    settings = local_settings(cores) if cores else {}
    if arguments.warehouse:
        settings["spark.sql.warehouse.dir"] = (
            f"{arguments.warehouse}/{DEFAULT_DATABASE}.db"
        )
    settings |= _pairs(arguments.conf)
    spark = start_session(f"local[{cores}]" if cores else None, settings)
    return Warehouse(spark, arguments.warehouse)


def _table_name(arguments: Arguments) -> TableName:
    return TableName.of(arguments.database, arguments.table)


def _table(arguments: Arguments) -> Table:
    return _warehouse(arguments).table(_table_name(arguments))


def _partition_filter(table: Table, arguments: Arguments) -> Column:
    return in_partitions(
        [table.definition.partition(arguments.partition or {}, partial=True)]
    )


def _format_table_header(table: Table) -> str:
    return f"{table.name}: {table.definition.storage_format} at {table.location.uri}"


def _print_table(table: Table) -> None:
    print(_format_table_header(table))
    for _, name, data_type, is_partition in table.definition.describe():
        print(f"  {name} {data_type}{' (partition)' if is_partition else ''}")
    partitions = table.partitions()
    print(f"partitions: {len(partitions)}")
    for partition in partitions:
        print(f"  {partition.name}")


def _print_outcomes(outcomes: Sequence[Outcome]) -> int:
    for outcome in outcomes:
        detail = outcome.reason or (
            f"{outcome.rows_loaded} rows into {outcome.table_name} {outcome.partition_name}, "
            f"which now holds {outcome.rows_in_partition}"
        )
        print(f"{outcome.status}: {detail}")
    return int(any(outcome.status != Status.LOADED for outcome in outcomes))


def _output_result(df: DataFrame, arguments: Arguments) -> None:
    if arguments.explain:
        print(plan_text(df))
    elif arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.show, truncate=80)
