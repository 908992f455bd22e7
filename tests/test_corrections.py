"""Tests for jobs that modify a loaded warehouse: constraints, maintenance, reprocessing, rollback and incremental reports."""

import pytest

from cardwarden.cli import main
from cardwarden.errors import ConstraintError
from cardwarden.plans.added_hits import publish_added_hits, read_added_hits
from cardwarden.plans.loads import LoadOptions, backfill_archive
from cardwarden.plans.withdrawal import roll_back_delivery
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    Field,
)
from cardwarden.warehouse.facts import get_fact_tables, load_transactions
from cardwarden.warehouse.layout import QUARANTINE, VIOLATIONS
from cardwarden.warehouse.mart import read_reports
from cardwarden.warehouse.mending import reprocess_transactions
from cardwarden.warehouse.quarantine import append_or_quarantine
from cardwarden.warehouse.tables import TableSpec
from tests.support import (
    BASE_DATE,
    timestamp_at,
    to_multiset,
    make_deliveries,
    data_files,
    date_at,
    make_df,
    make_transaction,
    make_single_client_deliveries,
    make_terminal,
    values,
)

NO_REPORT_OPTIONS = LoadOptions(stop_after="blacklist_facts", allow_empty=True)


def test_constraints_validate_only_new_rows_and_rejected_batch_writes_nothing(
    spark, warehouse
):
    spec = TableSpec(
        "codes",
        (
            Field("place", "int"),
            Field("code", unique=True),
            Field("flag", "int", allowed=(0, 1)),
        ),
    )
    table = warehouse.table(spec)
    existing_rows = [(0, "old", 7), (0, "old", 0)]
    table.create(make_df(spark, "place int, code string, flag int", existing_rows))
    incoming_rows = [
        (1, "a", 2),
        (2, "old", 0),
        (3, "a", None),
        (4, "a", 1),
        (5, None, 0),
        (6, None, 0),
    ]
    incoming_df = make_df(spark, "place int, code string, flag int", incoming_rows)
    for positions, expected_error in (
        ("1", "flag: 2 is not allowed"),
        ("2, 3", "already stored"),
        ("3, 4", "'a' is repeated"),
    ):
        with pytest.raises(ConstraintError, match=expected_error):
            table.append(incoming_df.filter(f"place IN ({positions})"))
    assert to_multiset(table.read()) == to_multiset(existing_rows)
    append_or_quarantine(warehouse, spec, incoming_df, ["place"])
    assert values(table.read(), "place") == [0, 0, 3, 5, 6]
    assert to_multiset(
        warehouse.table(VIOLATIONS).read(), "column_name", "kind"
    ) == to_multiset(
        [("flag", "not_allowed"), ("code", "already_stored"), ("code", "repeated")]
    )


def test_interrupted_maintenance_resumes_without_loss_or_duplicates_and_skips_compacted_partitions(
    spark, warehouse
):
    def load(*transactions):
        load_transactions(
            warehouse,
            make_single_client_deliveries(spark, transactions).operations,
            make_single_client_deliveries(spark).known(CARDS),
        )

    live_table, archive_table = get_fact_tables(warehouse)
    load(make_transaction(1, -86400), make_transaction(2), make_transaction(3, 86400))
    load(make_transaction(4, -86400), make_transaction(5))
    compacted_files = data_files(f"{live_table.path}/transaction_day={date_at(1)}")
    archive_table.append(live_table.read().filter("transaction_id = 1"))
    assert (
        main(
            [
                "upkeep",
                "--warehouse",
                warehouse.location,
                "--first-live-day",
                str(BASE_DATE),
            ]
        )
        == 0
    )
    assert {
        len(sizes)
        for table in (live_table, archive_table)
        for sizes in table.file_sizes().values()
    } == {1}
    assert (
        data_files(f"{live_table.path}/transaction_day={date_at(1)}") == compacted_files
    )
    load(make_transaction(1), make_transaction(6, -86400))
    assert [
        values(table.read(), "transaction_id") for table in (live_table, archive_table)
    ] == [[2, 3, 5, 6], [1, 4]]


def test_reprocessing_loads_recovered_rows_once_and_keeps_unrecoverable_rows_quarantined(
    spark, warehouse
):
    card = "1111 2222 3333 4444"
    transactions = [
        make_transaction(1, card=card),
        make_transaction(1, amount="1 0", card=card),
        make_transaction(2, card="11112222 33334444"),
    ]
    transactions += [
        make_transaction(
            3, amount="1 250,5", card=card, transaction_date="01.03.2021 12:01"
        )
    ]
    transactions += [
        make_transaction(3, amount="7 ", card=card),
        make_transaction(4, amount="?", card=card),
        make_transaction(5, card="1111"),
        make_transaction(1, card=card),
    ]
    deliveries = make_deliveries(
        spark,
        {TRANSACTIONS: transactions, CARDS: [{"card_num": card, "account": "a1"}]},
    )
    backfill_archive(warehouse, deliveries, [BASE_DATE], options=NO_REPORT_OPTIONS)
    outcomes_df = reprocess_transactions(warehouse, deliveries.known(CARDS))
    assert to_multiset(outcomes_df, "row_id", "status") == to_multiset(
        enumerate(
            [
                "duplicate",
                "recovered",
                "recovered",
                "duplicate",
                "invalid",
                "unknown_card",
            ],
            start=1,
        )
    )
    assert main(["reprocess", "--warehouse", warehouse.location]) == 0
    assert to_multiset(
        warehouse.records().operations,
        "transaction_id",
        "transaction_date",
        "amount",
        "card_num",
    ) == to_multiset(
        [
            (1, timestamp_at(0), 100, card),
            (2, timestamp_at(0), 100, card),
            (3, timestamp_at(60), 1250.5, card),
        ]
    )
    assert to_multiset(
        warehouse.table(QUARANTINE).read(), "row_id", "reason"
    ) == to_multiset([(5, "invalid"), (6, "unknown_card"), (7, "duplicate_key")])


def test_rollback_changes_only_rows_affected_by_delivery(spark, warehouse):
    bad_batch = {"batch_date": date_at(1)}
    later_batch = {"batch_date": date_at(2)}
    transactions = [
        make_transaction(1, -86400),
        make_transaction(2, card="c2"),
        make_transaction(3, **bad_batch),
        make_transaction(4, **bad_batch),
        make_transaction(5, **bad_batch),
    ]
    rows_by_table = {
        TRANSACTIONS: [
            *transactions,
            make_transaction(4, **later_batch),
            make_transaction(5, amount="9", **later_batch),
        ],
        CARDS: [
            {"card_num": "c1", "account": "a1"},
            {"card_num": "c2", "account": "a1", **bad_batch},
        ],
        ACCOUNTS: [{"account": "a1", "client": "k1"}],
        CLIENTS: [{"client_id": "k1", "passport_num": "p1"}],
        TERMINALS: [
            make_terminal(city="A"),
            make_terminal(city="B", **bad_batch),
            make_terminal(city="B", **later_batch),
        ],
        BLACKLIST: [{"passport": "p1", "entry_date": BASE_DATE, **bad_batch}],
    }
    deliveries = make_deliveries(spark, rows_by_table)
    settings = ReportSettings(date_at(2), (Rule.PASSPORT,))
    assert (
        backfill_archive(
            warehouse,
            deliveries,
            [BASE_DATE, date_at(1), date_at(2)],
            options=LoadOptions(settings.rules),
        ).count()
        == 5
    )
    unaffected_files = data_files(
        f"{get_fact_tables(warehouse)[0].path}/transaction_day={date_at(-1)}"
    )
    assert to_multiset(
        roll_back_delivery(warehouse, deliveries, date_at(1), settings)
    ) == to_multiset(
        [
            ("dim_cards", "c2", "2021-03-02", "removed"),
            ("dim_terminals", "t1", "2021-03-01", "changed"),
            ("dim_terminals", "t1", "2021-03-02", "removed"),
            ("dim_terminals", "t1", "2021-03-03", "added"),
            ("fact_transactions", "2", None, "removed"),
            ("fact_transactions", "3", None, "removed"),
            ("fact_transactions", "5", None, "changed"),
            ("fact_passport_blacklist", "p1", None, "removed"),
        ]
    )
    facts_df = warehouse.records().operations
    assert to_multiset(facts_df, "transaction_id", "batch_date") == to_multiset(
        [(1, BASE_DATE), (4, date_at(2)), (5, date_at(2))]
    )
    assert (
        unaffected_files.items() < data_files(warehouse.location).items()
        and read_reports(warehouse).isEmpty()
    )
    assert roll_back_delivery(warehouse, deliveries, date_at(1), settings).isEmpty()


def test_incremental_report_contains_only_new_hits_per_date(spark, warehouse):
    day1_batch = {"batch_date": date_at(1)}
    day2_batch = {"batch_date": date_at(2)}
    guessing_transactions = [
        make_transaction(
            10 + n, n - 9 * 86400, str(9 - n), "REJECT" if n < 3 else "SUCCESS", "c2"
        )
        for n in range(4)
    ]
    rows_by_table = {
        TRANSACTIONS: [
            make_transaction(1),
            make_transaction(2, 60, terminal="t2"),
            *guessing_transactions,
            make_transaction(3, -60, terminal="t3", **day1_batch),
        ],
        CARDS: [
            {"card_num": "c1", "account": "a1"},
            {"card_num": "c2", "account": "a2"},
        ],
        ACCOUNTS: [
            {"account": "a1", "client": "k1", "valid_to": date_at(1)},
            {"account": "a2", "client": "k2", **day1_batch},
        ],
        CLIENTS: [
            {"client_id": "k1"},
            {"client_id": "k2"},
            {"client_id": "k1", "phone": "new", **day2_batch},
        ],
        TERMINALS: [
            make_terminal("t1", "A"),
            make_terminal("t2", "A"),
            make_terminal("t3", "B"),
            make_terminal("t2", "C", **day2_batch),
        ],
    }
    for offset in (0, 1, 2, 2):
        backfill_archive(
            warehouse,
            make_deliveries(spark, rows_by_table),
            [date_at(offset)],
            options=NO_REPORT_OPTIONS,
        )
        publish_added_hits(warehouse, date_at(offset))
    cities_rule = Rule.DIFFERENT_CITIES.value
    contract_rule = Rule.CONTRACT.value
    assert to_multiset(
        read_added_hits(warehouse),
        "report_dt",
        "event_type",
        "transaction_id",
        "later_transaction_id",
    ) == to_multiset(
        [
            (date_at(1), cities_rule, 3, 1),
            (date_at(1), cities_rule, 3, 2),
            (date_at(1), Rule.AMOUNT_GUESSING.value, 12, None),
            (date_at(2), cities_rule, 1, 2),
            *(
                (date_at(2), contract_rule, transaction_id, None)
                for transaction_id in (1, 2, 3)
            ),
        ]
    )
