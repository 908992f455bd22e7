"""Test the data quality reports against manually calculated results."""

from datetime import timedelta

import pytest

from cardwarden.quality import checks, reconciliation, snapshots
from cardwarden.quality.dimension_health import audit_versions
from cardwarden.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, TRANSACTIONS
from tests.support import (
    BASE_DATE,
    timestamp_at,
    to_multiset,
    make_deliveries,
    date_at,
    make_raw_df,
    make_df,
    make_transaction,
    make_single_client_deliveries,
    make_terminal,
)


def test_only_nulls_and_empty_trimmed_values_are_missing(spark):
    cards = [{"card_num": "", "account": ""}, {"card_num": " "}]
    deliveries = make_deliveries(
        spark,
        {
            CARDS: cards,
            TRANSACTIONS: [make_transaction(None, amount="?", card="", terminal=None)],
        },
    )
    assert to_multiset(
        checks.find_missing_values(deliveries),
        "left(source_table, 4)",
        "row_id",
        "column_name",
    ) == to_multiset(
        [
            ("bank", 0, "card_num"),
            ("bank", 1, "account"),
            ("card", 0, "transaction_id"),
            ("card", 0, "terminal"),
        ]
    )


def test_detects_invalid_values_at_range_length_and_format_boundaries(spark):
    amounts = ["99999999,994", "99999999,995", "1,2,3", "1 0", "12,345"]
    transactions = [make_transaction(1, amount=amount) for amount in amounts] + [
        make_transaction(1, card="ё" * 20),
        make_transaction(1, card="x" * 20 + " "),
    ]
    transactions += [make_transaction(1, transaction_date="2021-02-29 10:00:00")]
    deliveries = make_deliveries(
        spark,
        {
            TRANSACTIONS: transactions,
            CARDS: [{"card_num": "x" * 20 + " ", "account": "a"}],
        },
    )
    assert to_multiset(
        checks.find_invalid_values(deliveries), "row_id", "column_name", "reason"
    ) == to_multiset(
        [
            (1, "amount", "out_of_range"),
            (2, "amount", "bad_format"),
            (3, "amount", "bad_format"),
            (6, "card_num", "too_long"),
            (7, "transaction_date", "bad_format"),
        ]
    )


def test_detects_duplicate_trimmed_keys_per_batch_and_ignores_nulls(spark):
    cards = [{"card_num": card_num} for card_num in ("c ", "", " ", "c", "", "\t")]
    cards += [{"card_num": "c", "batch_date": date_at(1)}]
    assert to_multiset(
        checks.find_duplicate_keys(make_deliveries(spark, {CARDS: cards}))
    ) == to_multiset(
        [
            ("bank_cards", "card_num", BASE_DATE, "c", 2, 0),
            ("bank_cards", "card_num", BASE_DATE, "", 2, 2),
        ]
    )


def test_orphan_check_requires_same_batch_parents_but_allows_late_arriving_cards(spark):
    tables = {
        CARDS: [{"card_num": "c1 ", "account": "a1", "batch_date": date_at(1)}],
        ACCOUNTS: [{"account": "a1", "client": "k1"}] * 2,
        TRANSACTIONS: [
            make_transaction(1),
            make_transaction(2, card="c1 "),
            make_transaction(3, card="invalid row", amount="?"),
        ],
        TERMINALS: [make_terminal(batch_date=date_at(5))],
    }
    assert to_multiset(
        checks.find_orphan_keys(make_deliveries(spark, tables))
    ) == to_multiset(
        [
            ("card_account", "a1", 1, date_at(1)),
            ("account_client", "k1", 2, BASE_DATE),
            ("transaction_card", "c1 ", 1, BASE_DATE),
        ]
    )


def test_version_audit_reports_each_defect_and_accepts_valid_history(spark):
    just_before_next_version = timestamp_at(10) - timedelta(microseconds=1)
    histories = {
        "sound": [
            (timestamp_at(0), timestamp_at(10), None),
            (timestamp_at(10), timestamp_at(99), 0),
        ],
        "gap": [
            (timestamp_at(0), just_before_next_version, 2),
            (timestamp_at(10), timestamp_at(99), 0),
        ],
        "twice": [
            (timestamp_at(0), timestamp_at(99), 0),
            (timestamp_at(10), timestamp_at(99), 0),
        ],
        "closed": [(timestamp_at(5), timestamp_at(5), 1), (None, timestamp_at(9), 1)],
    }
    rows = [
        (f"{key}{i}", key, *version)
        for key, history in histories.items()
        for i, version in enumerate(history)
    ]
    schema = "version_id string, key string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int"
    assert to_multiset(
        audit_versions(make_df(spark, schema, rows), ["key"]), "version_id", "problem"
    ) == to_multiset(
        [
            *(("gap0", problem) for problem in ("gap", "bad_flag")),
            *(("twice0", problem) for problem in ("overlap", "several_open")),
            ("twice1", "several_open"),
            *(("closed0", problem) for problem in ("empty_span", "none_open")),
            *(("closed1", problem) for problem in ("null_time", "none_open")),
        ]
    )


@pytest.fixture
def with_resends(spark):
    next_batch = {"batch_date": date_at(1)}
    transactions = [
        make_transaction(1, amount="5,5"),
        make_transaction(2, amount="?"),
        make_transaction(3, amount="7", card="?"),
        make_transaction(4, 86400, "1"),
    ]
    transactions += [
        make_transaction(1, amount="5.50", **next_batch),
        make_transaction(2, amount="20", **next_batch),
        make_transaction(3, amount="4", **next_batch),
    ]
    return make_single_client_deliveries(spark, transactions)


def test_reconciliation_assigns_each_row_to_first_matching_category(with_resends):
    assert to_multiset(reconciliation.reconcile_load(with_resends)) == to_multiset(
        [(BASE_DATE, 4, 1, 0, 1, 2, 0, 7, 6.5), (date_at(1), 3, 0, 2, 0, 1, 9.5, 0, 20)]
    )


def test_resend_conflicts_ignore_formatting_differences(with_resends):
    assert to_multiset(
        reconciliation.find_conflicting_resends(with_resends)
    ) == to_multiset([(6, date_at(1), 3, 2, "amount,card_num", -3)])


def test_arrival_delays_ignore_resends_and_may_be_negative(with_resends):
    assert to_multiset(
        reconciliation.compute_arrival_delays(with_resends.operations)
    ) == to_multiset(
        [
            (BASE_DATE, 0, 2, 12.5, 2 / 3),
            (BASE_DATE, 1, 1, 20, 1.0),
            (date_at(1), -1, 1, 1, 1.0),
        ]
    )


def test_change_log_flags_changes_missed_by_watermark(spark):
    history = [
        {"phone": "a"},
        {"phone": "a", "update_dt": timestamp_at(1)},
        {"update_dt": timestamp_at(1)},
        {"phone": "b"},
    ]
    rows = [
        {"client_id": "k", "batch_date": date_at(offset), **row}
        for offset, row in enumerate(history)
    ]
    assert to_multiset(
        snapshots.build_change_log(
            make_raw_df(spark, CLIENTS, rows), "client_id", ["phone", "last_name"]
        )
    ) == to_multiset(
        [
            ("k", date_at(2), "phone", "a", None, True),
            ("k", date_at(3), "phone", None, "b", False),
        ]
    )


def test_snapshot_gaps_count_snapshots_not_calendar_days(spark):
    offsets_by_key = {"back": (0, 9), "gone": (0, 2), "late": (5, 9), None: (0,)}
    rows = [
        {"terminal_id": key, "batch_date": date_at(offset)}
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    assert to_multiset(
        snapshots.find_snapshot_gaps(make_raw_df(spark, TERMINALS, rows), "terminal_id")
    ) == to_multiset(
        [("back", date_at(2), 2, date_at(9)), ("gone", date_at(5), 2, None)]
    )
