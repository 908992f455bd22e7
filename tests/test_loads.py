"""End-to-end load tests, driven through the CLI."""

import pyarrow.parquet as pq
import pytest

from cardwarden.cli import main
from cardwarden.plans.loads import backfill_archive, load_day
from cardwarden.rules.definitions import Rule
from cardwarden.schemas import DELIVERED_TABLES, TERMINALS, TRANSACTIONS
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.landing import LandingZone
from cardwarden.warehouse.layout import (
    CORE_TABLES,
    FRAUD_REPORT,
    LOAD_LOG,
    QUARANTINE,
    STAGING,
)
from cardwarden.warehouse.mart import read_reports
from cardwarden.warehouse.store import Warehouse
from tests.support import (
    BASE_DATE,
    to_multiset,
    data_files,
    date_at,
    write_landing_files,
    make_transaction,
    make_single_client_deliveries,
    make_terminal,
    values,
)


@pytest.fixture
def archive(spark, tmp_path) -> str:
    deliveries = make_single_client_deliveries(
        spark, [make_transaction(7)], blacklist=["p1"]
    )
    for spec in DELIVERED_TABLES:
        pq.write_table(
            deliveries.raw(spec).toArrow(), tmp_path / f"{spec.name}.parquet"
        )
    return str(tmp_path)


@pytest.fixture
def landing(tmp_path):
    terminals = [make_terminal("t1", "A"), make_terminal("t2", "B")]
    write_landing_files(
        tmp_path / "in",
        lines=[make_transaction(1), make_transaction(2, 60, terminal="t2")],
        terminals=terminals,
        passports=["p1"],
    )
    return ["--landing", str(tmp_path / "in"), "--flat"]


def test_load_is_resumable_and_idempotent(warehouse, archive, landing):
    load_args = [
        "load",
        "--warehouse",
        warehouse.location,
        *landing,
        "--bank-archive",
        archive,
        "--dates",
        str(BASE_DATE),
    ]
    persistent_paths = [
        warehouse.table(spec).path
        for spec in CORE_TABLES
        if spec not in (*STAGING.values(), FRAUD_REPORT)
    ]

    assert main([*load_args, "--stop-after", "transaction_facts"]) == 0
    assert (
        warehouse.staged(TRANSACTIONS).count() == 2
        and read_reports(warehouse).isEmpty()
    )

    assert main(load_args) == 0
    files = list(map(data_files, persistent_paths))
    report = to_multiset(warehouse.table(FRAUD_REPORT).read())
    expected_events = [
        Rule.PASSPORT.value,
        Rule.PASSPORT.value,
        Rule.DIFFERENT_CITIES.value,
    ]
    assert values(read_reports(warehouse, BASE_DATE), "event_type") == expected_events
    assert warehouse.staged(TRANSACTIONS).isEmpty()

    assert main([*load_args, "--strict"]) == 0
    assert (
        list(map(data_files, persistent_paths)) == files
        and to_multiset(warehouse.table(FRAUD_REPORT).read()) == report
    )


def test_backfill_then_ingest_then_report(warehouse, archive, landing, tmp_path):
    warehouse_args = ["--warehouse", warehouse.location]
    report_args = [
        "report",
        *warehouse_args,
        "--report-date",
        str(date_at(1)),
        "--rules",
        "passport",
    ]
    assert main(report_args) == 1
    assert (
        main(
            [
                "backfill",
                *warehouse_args,
                "--archive",
                archive,
                "--dates",
                str(BASE_DATE),
                "--rules",
                "passport",
            ]
        )
        == 0
    )
    for _ in range(2):
        assert main(["ingest", *warehouse_args, *landing]) == 0
    assert main(report_args) == 0
    query = "SELECT report_dt, transaction_id FROM rep_fraud"
    assert main(["sql", *warehouse_args, query, "--output", str(tmp_path / "out")]) == 0
    assert to_multiset(pq.read_table(tmp_path / "out")) == to_multiset(
        [(BASE_DATE, 7), (date_at(1), 7), (date_at(1), 1), (date_at(1), 2)]
    )


def test_stream_runs_by_name(spark, warehouse, tmp_path):
    make_single_client_deliveries(spark).raw(TERMINALS).write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        main(
            [
                "stream",
                "terminals",
                "--warehouse",
                warehouse.location,
                "--inbox",
                str(tmp_path / "inbox"),
            ]
        )
        == 0
    )
    assert values(warehouse.records().terminals, "terminal_city") == ["A", "B"]


def test_malformed_date_fails_before_any_write(spark, warehouse, tmp_path):
    with pytest.raises(ValueError):
        backfill_archive(
            warehouse,
            make_single_client_deliveries(spark),
            ["2021-03-01", "2021-13-01"],
        )
    assert not list(tmp_path.iterdir())


def test_check_fails_when_file_is_missing(spark, landing):
    assert main(["check", *landing, "--dates", str(BASE_DATE)]) == 0
    assert main(["check", *landing, "--dates", str(date_at(1))]) == 1


def test_builtin_job_runs_by_name(archive, tmp_path):
    assert (
        main(
            [
                "run",
                "fraud_passport",
                "--data",
                archive,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out")["transaction_id"].to_pylist() == [7]


def test_builtin_job_accepts_dates_from_cli(archive, tmp_path):
    assert (
        main(
            [
                "run",
                "fraud_passport",
                "--data",
                archive,
                "--dates",
                "2030-01-02",
                "--output",
                f"{tmp_path}/a",
            ]
        )
        == 0
    )
    assert list(map(str, pq.read_table(tmp_path / "a")["report_dt"])) == ["2030-01-02"]
    assert (
        main(["run", "fraud_report_delta", "--data", archive, "--dates", "2030-01-02"])
        == 1
    )


def test_point_in_time_rules_run_from_stored_versions(spark, warehouse, tmp_path):
    terminal_versions = [
        make_terminal("t1", "A"),
        make_terminal("t2", "B"),
        make_terminal("t2", "A", batch_date=date_at(1)),
    ]
    transactions = [
        make_transaction(1),
        make_transaction(2, 60, terminal="t2"),
        make_transaction(3, 86400),
        make_transaction(4, 86460, terminal="t2"),
    ]
    assert backfill_archive(
        warehouse,
        make_single_client_deliveries(spark, transactions, terminals=terminal_versions),
        [BASE_DATE, date_at(1)],
    ).isEmpty()
    common_args = ["--warehouse", warehouse.location, "--output", str(tmp_path / "out")]
    assert main(["run", "check_not_null", *common_args]) == 1
    assert main(["run", "fraud_cities_point_in_time", *common_args]) == 0
    assert to_multiset(pq.read_table(tmp_path / "out")) == to_multiset(
        [(1, 2, "k1", "A", "B", 60)]
    )


def test_load_reconciles_staged_rows_and_fails_without_cards(spark, archive, tmp_path):
    write_landing_files(
        tmp_path / "in",
        BASE_DATE,
        [make_transaction(1), make_transaction(2, card="?")],
        [make_terminal()],
    )
    write_landing_files(
        tmp_path / "in",
        date_at(1),
        [
            make_transaction(1, card="?"),
            make_transaction(2),
            make_transaction(3),
            make_transaction(4, card="?"),
        ],
        [make_terminal()],
    )
    location = str(tmp_path / "warehouse")
    staging = str(tmp_path / "staging")
    warehouse = Warehouse(
        spark, location, None, staging, {"fact_transactions": "payments"}
    )
    load_args = [
        "load",
        "--warehouse",
        location,
        "--staging",
        staging,
        "--table-name",
        "fact_transactions",
        "payments",
    ]
    load_args += [
        "--landing",
        str(tmp_path / "in"),
        "--flat",
        "--by-header",
        "--bank-archive",
        archive,
    ]

    assert main([*load_args, "--dates", str(date_at(1))]) == 1
    assert to_multiset(warehouse.row_counts().filter("row_count > 0")) == to_multiset(
        [("dim_terminals", 1)]
    )
    for business_date in (BASE_DATE, date_at(1)):
        assert (
            main([*load_args, "--rules", "contract", "--dates", str(business_date)])
            == 0
        )
    assert to_multiset(
        warehouse.table(LOAD_LOG).read().drop("loaded_at")
    ) == to_multiset(
        [
            (date_at(1), "empty_input", 4, None, None, None),
            (BASE_DATE, "loaded", 2, 0, 1, 1),
            (date_at(1), "loaded", 4, 1, 1, 2),
        ]
    )
    assert to_multiset(
        warehouse.table(QUARANTINE).read(), "batch_date", "row_id", "reason"
    ) == to_multiset([(BASE_DATE, 3, "unknown_card"), (date_at(1), 5, "unknown_card")])
    assert (
        spark.read.parquet(f"{location}/payments").count() == 3
        and (tmp_path / "staging" / "stg_cards").exists()
    )


def test_bank_staging_failure_leaves_all_staging_tables_empty(
    spark, warehouse, tmp_path
):
    write_landing_files(
        tmp_path / "in" / "north",
        lines=[make_transaction(1)],
        terminals=[make_terminal()],
        passports=["p1"],
    )
    with pytest.raises(KeyError):
        load_day(
            warehouse,
            LandingZone(spark, str(tmp_path / "in")),
            Deliveries(spark, {}.__getitem__),
            BASE_DATE,
        )
    assert set(values(warehouse.row_counts(), "row_count")) == {0}
    assert to_multiset(
        warehouse.table(LOAD_LOG).read(), "outcome", "transactions_staged"
    ) == to_multiset([("staging_failed", 1)])
