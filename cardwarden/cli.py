"""The command line. It exits with 1 if the input is at fault, so that a scheduler notices."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardwarden.dates import as_date, as_dates
from cardwarden.errors import EmptyInputError, FeedError, LoadError
from cardwarden.plans.loads import (
    STEPS,
    LoadOptions,
    backfill_archive,
    backfill_files,
    publish_report,
)
from cardwarden.plans.withdrawal import roll_back_delivery as withdraw_delivery
from cardwarden.quality.checks import check_delivery_status
from cardwarden.queries.catalog import (
    JOBS,
    bind_date_arguments,
    describe,
    accepts_warehouse,
)
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.schemas import BLACKLIST, CARDS, TERMINALS, TRANSACTIONS
from cardwarden.session import start_session
from cardwarden.sources.database import BANK_SCHEMA, Database
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.feeds import DEFAULT_DATE_FORMAT, DEFAULT_TEMPLATES, FeedNaming
from cardwarden.sources.landing import LandingZone
from cardwarden.streaming.alerts import (
    BlacklistLookback,
    CityAlerts,
    DocumentAlerts,
    GuessingHits,
)
from cardwarden.streaming.jobs import StreamJob, watch_deliveries
from cardwarden.streaming.loading import DimensionUpdates, FactLoad, FileIngest
from cardwarden.streaming.monitors import CardBursts, TerminalFailures
from cardwarden.warehouse.layout import FACT_TRANSACTIONS
from cardwarden.warehouse.mart import read_reports
from cardwarden.warehouse.mending import reprocess_transactions
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.upkeep import TARGET_FILE_BYTES, run_maintenance

log = logging.getLogger("cardwarden")

# Each streaming job with the table whose deliveries it follows.
STREAMS = {
    "facts": (TRANSACTIONS, lambda warehouse: FactLoad(warehouse, warehouse.records())),
    "documents": (
        TRANSACTIONS,
        lambda warehouse: DocumentAlerts(warehouse, warehouse.records()),
    ),
    "cities": (
        TRANSACTIONS,
        lambda warehouse: CityAlerts(warehouse, warehouse.records()),
    ),
    "guessing": (TRANSACTIONS, GuessingHits),
    "terminal-failures": (TRANSACTIONS, TerminalFailures),
    "bursts": (TRANSACTIONS, CardBursts),
    "terminals": (TERMINALS, lambda warehouse: DimensionUpdates(warehouse, TERMINALS)),
    "blacklist": (
        BLACKLIST,
        lambda warehouse: BlacklistLookback(warehouse, warehouse.records()),
    ),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or start_session(), options)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the landed files of one or more dates and the bank's extract, and store the fraud report."""
    days = as_dates(options.dates)
    if options.bank_url:
        properties = (
            json.loads(options.bank_properties.read_text("utf-8"))
            if options.bank_properties
            else {}
        )
        database = Database(
            options.bank_url, options.bank_schema, properties=properties
        )
        bank = database.bank_extract(spark, options.extract_date or days[0])
    else:
        bank = Deliveries.from_parquet(spark, options.bank_archive)
    warehouse = _warehouse(spark, options)
    landing = _build_landing_zone(spark, options)
    _show_summary(
        backfill_files(
            warehouse,
            landing,
            bank,
            days,
            options.extract_date,
            _build_load_options(options),
        )
    )


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load many dates of all six tables from a Parquet archive, and store one fraud report."""
    warehouse = _warehouse(spark, options)
    deliveries = Deliveries.from_parquet(spark, options.archive)
    _show_summary(
        backfill_archive(
            warehouse,
            deliveries,
            options.dates,
            options.report_date,
            _build_load_options(options),
        )
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or replace one date's fraud report from what the warehouse holds."""
    warehouse = _open_loaded_warehouse(spark, options)
    day = as_date(options.report_date)
    publish_report(
        warehouse,
        ReportSettings(day, _parse_rules(options), first_day=options.first_day),
    )
    _show_summary(read_reports(warehouse, day))


def withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take one date's delivery back out of a warehouse that was loaded from an archive, and restate a report."""
    warehouse = _open_loaded_warehouse(spark, options)
    deliveries = Deliveries.from_parquet(spark, options.archive)
    settings = ReportSettings(
        as_date(options.report_date), _parse_rules(options), first_day=options.first_day
    )
    _write_or_show(
        withdraw_delivery(warehouse, deliveries, options.date, settings), options.output
    )


def reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mend the quarantined transactions, and load those that are valid and of a known card by now."""
    warehouse = _open_loaded_warehouse(spark, options)
    reprocess_transactions(warehouse, warehouse.records().known(CARDS)).groupBy(
        "status"
    ).count().show()


def upkeep(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move old transactions to the archive table, and merge the small files of both fact tables."""
    run_maintenance(
        _open_loaded_warehouse(spark, options),
        options.first_live_day,
        options.file_megabytes << 20,
    )


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the missing, empty and unexpected files of the landing zone; fail if one is owed."""
    landing = _build_landing_zone(spark, options)
    status = check_delivery_status(landing.inventory(), options.dates, landing.naming)
    status.groupBy("status").count().show()
    owed = status.filter("status IN ('missing', 'empty')")
    if not owed.isEmpty():
        owed.show(truncate=False)
        raise FeedError(f"{landing.root} lacks files")


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each new transaction file of the landing zone into the fact table, once."""
    warehouse = _warehouse(spark, options)
    job = FileIngest(
        warehouse, warehouse.records(), _build_landing_zone(spark, options)
    )
    _run_stream(job, job.watch(), options.every)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet deliveries that appear in an inbox."""
    spec, make_job = STREAMS[options.job]
    _run_stream(
        make_job(_warehouse(spark, options)),
        watch_deliveries(spark, options.inbox, spec),
        options.every,
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables, and show or store its result."""
    _warehouse(spark, options).register_views()
    _write_or_show(spark.sql(options.query), options.output)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder or a warehouse, and show or store its result."""
    job = JOBS[options.job]
    if options.warehouse and not accepts_warehouse(job):
        raise LoadError(f"{options.job} needs the raw deliveries; give --data")
    source = options.data or _open_loaded_warehouse(spark, options)
    _write_or_show(
        job(spark, source, **bind_date_arguments(job, as_dates(options.dates))),
        options.output,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardwarden",
        description="A card-fraud warehouse on Spark.",
        epilog="@FILE stands for the arguments in FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_group in groups:
            add_group(subparser)
        return subparser

    add(
        load,
        _add_warehouse,
        _add_landing,
        _add_bank,
        _add_dates,
        _add_rules,
        _add_load_options,
    )
    add(
        backfill,
        _add_warehouse,
        _add_archive,
        _add_dates,
        _add_report_date,
        _add_rules,
        _add_load_options,
    )
    add(report, _add_warehouse, _add_report_date, _add_rules)
    add(check, _add_landing, _add_dates)
    add(ingest, _add_warehouse, _add_landing, _add_interval)
    add(sql, _add_warehouse, _add_output).add_argument("query")
    add(reprocess, _add_warehouse)

    undo = add(
        withdraw,
        _add_warehouse,
        _add_archive,
        _add_report_date,
        _add_rules,
        _add_output,
    )
    undo.add_argument(
        "--date",
        required=True,
        type=as_date,
        metavar="YYYY-MM-DD",
        help="of the faulty delivery",
    )

    tidy = add(upkeep, _add_warehouse)
    tidy.add_argument(
        "--first-live-day", required=True, type=as_date, metavar="YYYY-MM-DD"
    )
    tidy.add_argument(
        "--file-megabytes",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="default: %(default)s",
    )

    live = add(stream, _add_warehouse, _add_interval)
    live.add_argument("job", choices=STREAMS)
    live.add_argument(
        "--inbox", required=True, help="folder in which Parquet deliveries appear"
    )

    ready_made = add(run, _add_dates, _add_output, _add_table_settings)
    ready_made.formatter_class = argparse.RawDescriptionHelpFormatter
    ready_made.epilog = "\n".join(map(describe, JOBS.values()))
    ready_made.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    source = ready_made.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--data", help="folder with one Parquet table per delivered table"
    )
    source.add_argument(
        "--warehouse",
        help="read its stored facts and versions; for the jobs marked with *",
    )
    return parser


def _add_warehouse(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    _add_table_settings(parser)


def _add_table_settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--staging", help="folder or URI of the staging tables; default: the warehouse"
    )
    parser.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("USUAL", "OWN"),
        help="once per renamed table",
    )


def _add_archive(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--archive",
        required=True,
        help="folder with one Parquet table per delivered table",
    )


def _add_dates(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dates", nargs="+", type=as_date, metavar="YYYY-MM-DD", help="default: today"
    )


def _add_report_date(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--report-date",
        type=as_date,
        metavar="YYYY-MM-DD",
        help="default: the last date, or today",
    )


def _add_rules(parser: argparse.ArgumentParser) -> None:
    names = [rule.name.lower() for rule in Rule]
    parser.add_argument(
        "--rules", nargs="+", choices=names, default=names, help="default: all"
    )
    parser.add_argument(
        "--first-day",
        type=as_date,
        metavar="YYYY-MM-DD",
        help="to report on; default: all history",
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on any faulty file or row"
    )
    parser.add_argument(
        "--allow-empty",
        action="store_true",
        help="go on without any transactions or cards",
    )
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="store only the hits that this load adds",
    )
    parser.add_argument(
        "--stop-after",
        choices=STEPS,
        default=STEPS[-1],
        help="end the run after this step",
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )


def _add_interval(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: catch up, stop",
    )


def _add_landing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder or URI into which feed files arrive"
    )
    parser.add_argument(
        "--flat",
        action="store_true",
        help="the files lie at its top, not in branch folders",
    )
    parser.add_argument(
        "--by-header",
        action="store_true",
        help="find the columns of text files by their names",
    )
    parser.add_argument(
        "--date-format",
        default=DEFAULT_DATE_FORMAT,
        help="of file names; default: %(default)s",
    )
    for feed, template in DEFAULT_TEMPLATES.items():
        flag = f"--{feed.replace('_', '-')}-name"
        parser.add_argument(
            flag,
            dest=feed,
            default=template,
            metavar="TEMPLATE",
            help="default: %(default)s",
        )


def _add_bank(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--bank-url", help="JDBC URL of the bank's database")
    source.add_argument(
        "--bank-archive", help="folder with dated Parquet extracts of the bank's tables"
    )
    parser.add_argument(
        "--bank-schema", default=BANK_SCHEMA, help="default: %(default)s"
    )
    parser.add_argument(
        "--bank-properties",
        type=Path,
        help="JSON file of JDBC properties, such as user and password",
    )
    parser.add_argument(
        "--extract-date",
        type=as_date,
        metavar="YYYY-MM-DD",
        help="if not that of the files",
    )


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        staging_location=options.staging,
        table_names=dict(options.table_name),
    )


def _open_loaded_warehouse(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    warehouse = _warehouse(spark, options)
    if not warehouse.table(FACT_TRANSACTIONS).exists():
        raise EmptyInputError(f"There is no warehouse at {warehouse.location}")
    return warehouse


def _build_landing_zone(
    spark: SparkSession, options: argparse.Namespace
) -> LandingZone:
    templates = {feed: getattr(options, feed) for feed in DEFAULT_TEMPLATES}
    naming = FeedNaming(templates, options.date_format, per_branch=not options.flat)
    return LandingZone(spark, options.landing, naming, options.by_header)


def _parse_rules(options: argparse.Namespace) -> tuple[Rule, ...]:
    return tuple(Rule[name.upper()] for name in options.rules)


def _build_load_options(options: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        _parse_rules(options),
        options.first_day,
        options.strict,
        options.stop_after,
        options.allow_empty,
        options.incremental,
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _show_summary(hits: DataFrame) -> None:
    hits.groupBy("report_dt", "event_type").count().orderBy("event_type").show(
        truncate=False
    )


def _run_stream(job: StreamJob, rows: DataFrame, every: str | None) -> None:
    if every:
        job.start(rows, every)
        rows.sparkSession.streams.awaitAnyTermination()
    else:
        job.catch_up(rows)
