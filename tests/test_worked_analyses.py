"""Test the casework, rule tuning, exposure and contagion analytics against hand-calculated results."""

import pytest

from cardwarden.analytics import casework, contagion, exposure, rule_tuning
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.rules.report import flag_operations
from cardwarden.schemas import ACCOUNTS, BLACKLIST, TERMINALS, TRANSACTIONS
from cardwarden.scratch import spill
from tests.support import (
    BASE_DATE,
    timestamp_at,
    to_multiset,
    make_deliveries,
    date_at,
    make_df,
    make_transaction,
    make_single_card_clients,
    make_single_client_deliveries,
    make_terminal,
)

PASSPORT = Rule.PASSPORT.value
CITIES = Rule.DIFFERENT_CITIES.value


def make_fraud_labels(
    spark, fraud_ids: list[int], legitimate_ids: tuple[int, ...] = ()
):
    rows = [
        (transaction_id, transaction_id in fraud_ids)
        for transaction_id in (*fraud_ids, *legitimate_ids)
    ]
    return make_df(spark, "transaction_id bigint, is_fraud boolean", rows)


@pytest.fixture(scope="module")
def bank(spark):
    """Deliveries in which client k0 is blacklisted, so transactions 1 to 4 are flagged.

    Transactions 1 and 5 start city pairs spanning ten minutes and exactly one hour, respectively.
    """
    transactions = [
        make_transaction(1, 0, "10", card="c0"),
        make_transaction(2, 600, "20", "REJECT", "c0", "t2"),
    ]
    transactions += [
        make_transaction(3, 87_000, "40", card="c0"),
        make_transaction(4, 173_401, "80", card="c0", terminal="?"),
    ]
    transactions += [
        make_transaction(5, 0, "500", card="c1"),
        make_transaction(6, 3600, "1", card="c1", terminal="t2"),
    ]
    clients = [{"passport_num": "p"}, {"passport_valid_to": date_at(29)}]
    clients += [{"passport_num": "p", "passport_valid_to": date_at(30)}]
    tables = make_single_card_clients(clients) | {
        TRANSACTIONS: transactions,
        TERMINALS: [make_terminal("t1", "A"), make_terminal("t2", "B")],
        BLACKLIST: [{"passport": "p", "entry_date": date_at(1)}],
    }
    tables[ACCOUNTS].append(
        {"account": "idle", "client": "unknown", "valid_to": BASE_DATE}
    )
    return make_deliveries(spark, tables).prepared()


@pytest.fixture(scope="module")
def flags(bank):
    return spill(flag_operations(bank, ReportSettings(BASE_DATE)))


def test_gap_of_exactly_one_day_does_not_split_case(flags):
    assert to_multiset(casework.build_cases(flags)) == to_multiset(
        [
            ("k0", 1, timestamp_at(0), timestamp_at(87_000), 3, 1, 2, 50),
            ("k0", 4, timestamp_at(173_401), timestamp_at(173_401), 1, 1, 1, 80),
            ("k1", 5, timestamp_at(0), timestamp_at(0), 1, 1, 1, 500),
        ]
    )


def test_ranks_clients_by_rule_count_before_amount(flags):
    assert to_multiset(casework.rank_riskiest_clients(flags)) == to_multiset(
        [
            (BASE_DATE, 1, "k0", 2, 2, 10),
            (BASE_DATE, 2, "k1", 1, 1, 500),
            (date_at(1), 1, "k0", 1, 1, 40),
            (date_at(2), 1, "k0", 1, 1, 80),
        ]
    )


def test_totals_across_rules_count_each_operation_once(flags):
    assert to_multiset(
        casework.aggregate_alert_totals(flags)
        .filter("total_level > 4")
        .drop("transaction_day")
    ) == to_multiset(
        [
            (5, PASSPORT, None, 4, 1, 150),
            (5, CITIES, None, 2, 2, 510),
            (6, None, "A", 3, 2, 550),
            (6, None, "B", 1, 1, 20),
            (6, None, None, 1, 1, 80),
            (7, None, None, 5, 2, 650),
        ]
    )


def test_audit_sample_selects_smallest_hash_per_stratum(flags):
    # The SHA-256 digests of "1", "2" and "5" begin with 6b, d4 and ef.
    sample_df = casework.sample_alerts_for_audit(flags, per_stratum=1)
    assert to_multiset(
        sample_df, "event_type", "transaction_id", "weight"
    ) == to_multiset(
        [(PASSPORT, 1, 2), (CITIES, 1, 2), (PASSPORT, 3, 1), (PASSPORT, 4, 1)]
    )


def test_diff_reports_new_and_withdrawn_alerts(flags):
    changes_df = casework.diff_alerts(
        flags.filter("transaction_id <> 5"), flags.filter("transaction_id <> 2")
    )
    assert to_multiset(changes_df) == to_multiset(
        [
            (5, CITIES, timestamp_at(0), "new"),
            (2, PASSPORT, timestamp_at(600), "withdrawn"),
        ]
    )


def test_precision_and_recall_exclude_unlabelled_operations(spark, flags):
    assert to_multiset(
        rule_tuning.compute_precision_recall(
            flags, make_fraud_labels(spark, [1, 2, 5, 6], (3, 4))
        )
    ) == to_multiset(
        [
            ("fraud_passport", 4, 2, 2, 2, 0.5, 0.5),
            ("fraud_contract", 0, 0, 0, 4, None, 0.0),
            ("fraud_different_cities", 2, 2, 0, 2, 1.0, 0.5),
            ("fraud_amount_guessing", 0, 0, 0, 4, None, 0.0),
            ("any", 5, 3, 2, 1, 0.6, 0.75),
        ]
    )


def test_time_limit_is_inclusive(bank):
    hit_counts_df = rule_tuning.count_hits_by_time_limit(bank, (9, 10, 59, 60)).filter(
        "rule_name = 'fraud_different_cities'"
    )
    assert to_multiset(hit_counts_df.drop("rule_name")) == to_multiset(
        [(9, 0, 0, 0), (10, 1, 1, 1), (59, 1, 1, 1), (60, 2, 2, 2)]
    )


def test_exposure_counts_successful_operations_on_or_after_blacklist_date(bank):
    assert to_multiset(exposure.compute_blacklist_exposure(bank)) == to_multiset(
        [
            ("k0", "p", date_at(1), 1, 2, 120, timestamp_at(173_401)),
            ("k2", "p", date_at(1), 1, 0, 0, None),
        ]
    )


def test_finds_documents_expiring_in_thirty_day_window(bank):
    assert to_multiset(
        exposure.find_expiring_documents(bank, BASE_DATE)
    ) == to_multiset(
        [
            ("passport", "k1", "k1", date_at(29), 2, timestamp_at(3600)),
            ("contract", "idle", "unknown", BASE_DATE, 0, None),
        ]
    )


def test_compromised_terminal_lookback_is_exactly_one_week(spark):
    week_seconds = 7 * 86400
    fraud_transactions = [
        make_transaction(n, week_seconds, card=f"v{n}", terminal="shop")
        for n in range(4)
    ]
    skimmer_visits = [
        make_transaction(10 + n, offset_seconds, card=f"v{n}", terminal="skimmer")
        for n, offset_seconds in enumerate([0, 1, week_seconds - 1, -1])
    ]
    operations_df = make_single_client_deliveries(
        spark, fraud_transactions + skimmer_visits
    ).operations
    compromised_df = contagion.find_compromised_terminals(
        operations_df, make_fraud_labels(spark, [0, 1, 2, 3])
    )
    assert to_multiset(compromised_df) == to_multiset([("skimmer", 3, 4, 2)])


def test_risk_propagation_is_weighted_by_operation_count(spark):
    transactions = [
        make_transaction(1),
        *(make_transaction(transaction_id, card="c2") for transaction_id in (2, 3, 4)),
        make_transaction(5, card="c3", terminal="t2"),
    ]
    risk_df = contagion.propagate_risk(
        make_single_client_deliveries(spark, transactions).operations,
        make_fraud_labels(spark, [1]),
        steps=2,
        restart=0.5,
    )
    assert to_multiset(risk_df, "node_key", "risk") == to_multiset(
        [("c1", 0.5625), ("c2", 0.1875), ("t1", 0.25), ("c3", 0), ("t2", 0)]
    )
