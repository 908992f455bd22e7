"""The load pipeline, from deliveries to a stored fraud report.

Every step is idempotent and passes data on only through stored tables, so an interrupted run can be
recovered by rerunning it. A failed run truncates all staging tables before raising.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cardwarden.concurrency import map_concurrently, run_concurrently
from cardwarden.dates import DateLike, as_date, as_dates
from cardwarden.errors import EmptyInputError
from cardwarden.functions.sql import literal
from cardwarden.plans.added_hits import publish_added_hits, read_added_hits
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.rules.report import compute_report_hits
from cardwarden.schemas import BLACKLIST, CARDS, TRANSACTIONS, DeliverySpec
from cardwarden.scratch import passing_spills
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.landing import LandingZone
from cardwarden.warehouse.facts import load_and_reconcile, load_blacklist, require_input
from cardwarden.warehouse.layout import DIMENSIONS, LOAD_LOG
from cardwarden.warehouse.mart import read_reports, write_report
from cardwarden.warehouse.staging import StagingLoader
from cardwarden.warehouse.store import Warehouse

log = logging.getLogger(__name__)

STEPS = (
    "tables",
    "staging",
    "dimensions",
    "transaction_facts",
    "blacklist_facts",
    "report",
    "cleanup",
)


@dataclass(frozen=True)
class LoadOptions:
    """Options for a load. `rules` and `first_day` are passed to its `ReportSettings`.

    `strict` fails on any invalid file or row; by default they are quarantined and the load continues. A load
    without transactions or cards fails after the dimensions step, unless `allow_empty` is set. An `incremental`
    load writes only the hits it adds instead of a full report. `stop_after` ends the run after one of `STEPS`.
    """

    rules: tuple[Rule, ...] = tuple(Rule)
    first_day: date | None = None
    strict: bool = False
    stop_after: str = STEPS[-1]
    allow_empty: bool = False
    incremental: bool = False

    def __post_init__(self):
        if self.stop_after not in STEPS:
            raise ValueError(
                f"{self.stop_after!r} is not one of the steps {', '.join(STEPS)}"
            )
        if self.incremental and self.first_day:
            raise ValueError(
                "An incremental report follows changes through all history and has no first day"
            )


def load_day(
    warehouse: Warehouse,
    landing: LandingZone,
    bank_extracts: Deliveries,
    business_date: DateLike | None = None,
    extract_date: DateLike | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the files for `business_date` (today by default) and return the stored report.

    Uses the bank extract for the business date unless `extract_date` specifies an earlier one.
    """
    return backfill_files(
        warehouse,
        landing,
        bank_extracts,
        [as_date(business_date)],
        extract_date,
        options,
    )


def backfill_files(
    warehouse: Warehouse,
    landing: LandingZone,
    bank_extracts: Deliveries,
    dates: Sequence[DateLike] | None,
    extract_date: DateLike | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load the files and extracts for several dates in one pass, and report as of the last date.

    As in daily loads, a resent transaction is loaded if the earlier rows with its id reference unknown cards.
    """
    batch_dates = as_dates(dates)
    extract_dates = [as_date(extract_date)] if extract_date else batch_dates

    def stage() -> None:
        run_concurrently(
            warehouse.spark,
            lambda: StagingLoader(warehouse, batch_dates, options.strict).stage_feeds(
                landing
            ),
            lambda: StagingLoader(
                warehouse, extract_dates, options.strict
            ).stage_bank_extract(bank_extracts),
        )

    return _run_load(
        warehouse,
        stage,
        ["is_known DESC", "batch_date"] if len(batch_dates) > 1 else [],
        batch_dates[-1],
        options,
    )


def backfill_archive(
    warehouse: Warehouse,
    deliveries: Deliveries,
    dates: Sequence[DateLike] | None,
    report_date: DateLike | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Load several dates of all six archived tables in one pass. `report_date` defaults to the last date.

    Only the first delivery of a transaction can be loaded as a fact, whichever card a resend references.
    """
    batch_dates = as_dates(dates)

    def stage() -> None:
        StagingLoader(warehouse, batch_dates, options.strict).stage_archive(deliveries)

    return _run_load(
        warehouse,
        stage,
        ["batch_date"],
        as_date(report_date or batch_dates[-1]),
        options,
    )


def publish_report(warehouse: Warehouse, settings: ReportSettings) -> None:
    """Apply the rules to the stored facts and current dimension versions, and write the report for its date."""
    write_report(
        warehouse,
        compute_report_hits(warehouse.records(), settings),
        settings.report_date,
    )


def _run_load(
    warehouse: Warehouse,
    stage: Callable[[], None],
    dedupe_order: Sequence[str],
    report_date: date,
    options: LoadOptions,
) -> DataFrame:
    """Run the load steps and return the stored report.

    `stage` populates the staging tables, and `dedupe_order` ranks staged transactions with the same id.
    """
    counts: dict[str, int] = {}

    def append_transactions() -> None:
        staged = warehouse.staged(TRANSACTIONS)
        cards = warehouse.records().known(CARDS)
        if not options.allow_empty:
            require_input(staged, cards)
        counts.update(
            load_and_reconcile(warehouse, staged, cards, dedupe_order)._asdict()
        )

    def generate_report() -> None:
        if options.incremental:
            publish_added_hits(warehouse, report_date, options.rules)
        else:
            publish_report(
                warehouse,
                ReportSettings(report_date, options.rules, first_day=options.first_day),
            )

    actions = {
        "tables": warehouse.create_tables,
        "staging": stage,
        "dimensions": lambda: _merge_dimensions(warehouse),
        "transaction_facts": append_transactions,
        "blacklist_facts": lambda: load_blacklist(
            warehouse, warehouse.staged(BLACKLIST)
        ),
        "report": generate_report,
        "cleanup": lambda: _finalize_load(warehouse, report_date, "loaded", counts),
    }
    for step in STEPS[: STEPS.index(options.stop_after) + 1]:
        start_time = time.monotonic()
        try:
            with passing_spills(warehouse.spark):
                actions[step]()
        except Exception as error:
            if step not in ("tables", "cleanup"):
                outcome = (
                    "empty_input"
                    if isinstance(error, EmptyInputError)
                    else f"{step}_failed"
                )
                _finalize_load(
                    warehouse,
                    report_date,
                    outcome,
                    counts or {"staged": warehouse.staged(TRANSACTIONS).count()},
                )
            raise
        log.info(
            "Load for %s: %s done in %.1f s",
            report_date,
            step,
            time.monotonic() - start_time,
        )
    if options.incremental:
        return read_added_hits(warehouse).filter(f"report_dt = {literal(report_date)}")
    return read_reports(warehouse, report_date)


def _finalize_load(
    warehouse: Warehouse, report_date: date, outcome: str, counts: Mapping[str, int]
) -> None:
    """Append the outcome and transaction counts to the load log, and truncate all staging tables."""
    log.info("Load for %s: %s, transactions %s", report_date, outcome, dict(counts))
    values = {
        "report_dt": report_date,
        "outcome": outcome,
        **{f"transactions_{status}": n for status, n in counts.items()},
    }
    log_entry = warehouse.spark.sql(
        f"SELECT {', '.join(f'{literal(value)} AS {name}' for name, value in values.items())}"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(LOAD_LOG).append(log_entry),
        warehouse.clear_staging,
    )


def _merge_dimensions(warehouse: Warehouse) -> None:
    def merge(spec: DeliverySpec) -> None:
        warehouse.dimension(DIMENSIONS[spec]).merge(warehouse.staged(spec))

    map_concurrently(warehouse.spark, DIMENSIONS, merge)
