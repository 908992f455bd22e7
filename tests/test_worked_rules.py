"""Test fraud rule variants and analytics against manually calculated results."""

from cardwarden.analytics import enrichment, patterns
from cardwarden.analytics.velocity import with_velocity_features
from cardwarden.rules.documents import (
    find_point_in_time_document_hits,
    find_legacy_passport_hits,
)
from cardwarden.rules.guessing import find_decreasing_amounts
from cardwarden.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support import (
    BASE_DATE,
    timestamp_at,
    to_multiset,
    make_deliveries,
    date_at,
    make_transaction,
    make_single_card_clients,
    make_single_client_deliveries,
    make_terminal,
)


def test_legacy_passport_rule_flags_any_client_with_a_passport(spark):
    clients = [
        {"passport_num": "clean", "passport_valid_to": BASE_DATE},
        {"passport_num": " listed "},
        {"passport_num": "  "},
        {"passport_num": ""},
        {"passport_valid_to": date_at(-1)},
        {"passport_valid_to": BASE_DATE},
    ]
    tables = make_single_card_clients(clients) | {
        BLACKLIST: [{"passport": "listed", "entry_date": date_at(9)}]
    }
    deliveries = make_deliveries(
        spark,
        tables
        | {
            TRANSACTIONS: [
                make_transaction(transaction_id, card=f"c{transaction_id}")
                for transaction_id in range(7)
            ]
        },
    )
    assert to_multiset(
        find_legacy_passport_hits(deliveries, BASE_DATE),
        "transaction_id",
        "passport",
        "confirmed",
    ) == to_multiset(
        [(0, "clean", False), (1, "listed", True), (2, "", False), (4, None, True)]
    )


def test_decreasing_amounts_ignore_time_gaps_and_prior_results_but_exclude_ties_and_lowercase_success(
    spark,
):
    def make_attempts(first_id, card, amounts, last_result):
        results = ["SUCCESS", "REJECT", "SUCCESS", last_result]
        return [
            make_transaction(first_id + i, i // 2 * 86400, amounts[i], results[i], card)
            for i in range(4)
        ]

    transactions = make_attempts(0, "?", "9879", "SUCCESS") + make_attempts(
        10, "c1", "9881", "SUCCESS"
    )
    hits_df = find_decreasing_amounts(
        make_single_client_deliveries(
            spark, transactions + make_attempts(20, "c2", "9871", "success")
        ).operations
    )
    assert to_multiset(hits_df) == to_multiset(
        [(2, "?", timestamp_at(86400), 7, 8, 9, timestamp_at(0))]
    )


def make_deliveries_with_card_changes(spark):
    """Build deliveries for a card whose account expires after a day, is renewed, and is transferred to a client who is later blacklisted."""
    account_changes = [
        {"valid_to": BASE_DATE},
        {"batch_date": date_at(2)},
        {"client": "k2", "batch_date": date_at(3)},
    ]
    return make_deliveries(
        spark,
        {
            TRANSACTIONS: [
                make_transaction(offset, offset * 86400) for offset in range(-1, 6)
            ],
            CARDS: [{"card_num": "c1", "account": "a1"}],
            ACCOUNTS: [
                {"account": "a1", "client": "k1", **change}
                for change in account_changes
            ],
            CLIENTS: [
                {"client_id": "k1"},
                {
                    "client_id": "k2",
                    "passport_num": "p2",
                    "passport_valid_to": date_at(4),
                },
            ],
            TERMINALS: [
                make_terminal(city="A", batch_date=date_at(1)),
                make_terminal(city="B", batch_date=date_at(4)),
            ],
            BLACKLIST: [
                {"passport": "p2", "entry_date": date_at(4), "batch_date": date_at(30)}
            ],
        },
    )


def test_document_rules_use_records_as_of_transaction_date(spark):
    assert to_multiset(
        find_point_in_time_document_hits(make_deliveries_with_card_changes(spark)).drop(
            "event_dt"
        )
    ) == to_multiset(
        [
            (1, "k1", False, False, True),
            (4, "k2", True, False, False),
            (5, "k2", True, True, False),
        ]
    )


def test_current_and_point_in_time_enrichment(spark):
    deliveries = make_deliveries_with_card_changes(spark)
    columns = ("transaction_id", "client_id", "terminal_city")
    current_df = enrichment.enrich_with_current_dimensions(deliveries)
    assert to_multiset(current_df, *columns, "blacklist_date") == to_multiset(
        (transaction_id, "k2", "B", date_at(4)) for transaction_id in range(-1, 6)
    )
    assert to_multiset(
        enrichment.with_records_of_the_day(deliveries), *columns
    ) == to_multiset(
        zip(
            range(-1, 6),
            [None, "k1", "k1", "k1", "k2", "k2", "k2"],
            [None, None, "A", "A", "A", "B", "B"],
        )
    )
    assert to_multiset(
        enrichment.get_ownership_periods(deliveries),
        "client_id",
        "effective_from",
        "string(effective_to)",
    ) == to_multiset(
        [("k1", BASE_DATE, "2021-03-04"), ("k2", date_at(3), "2300-12-31")]
    )


def test_velocity_windows_include_lower_bound_and_exclude_current_second(spark):
    transactions = [
        make_transaction(1, 0, "5"),
        make_transaction(2, 0, "7", "REJECT"),
        make_transaction(3, 1200, "1"),
        make_transaction(4, 1201, "2", "TIMEOUT"),
    ]
    transactions += [
        make_transaction(5, 3600, "10"),
        make_transaction(6, 86400, "20"),
        make_transaction(7, 86401),
        make_transaction(8, 30 * 86400),
    ]
    features_df = with_velocity_features(
        make_single_client_deliveries(spark, transactions).operations
    )
    assert to_multiset(
        features_df,
        "transaction_id",
        "count_1h",
        "failures_20m",
        "spent_24h",
        "seconds_since_previous",
    ) == to_multiset(
        [
            (1, 0, 0, 0, None),
            (2, 0, 0, 0, None),
            (3, 2, 1, 5, 1200),
            (4, 3, 0, 6, 1),
            (5, 4, 0, 6, 2399),
            (6, 0, 0, 16, 82800),
            (7, 1, 0, 31, 1),
            (8, 0, 0, 0, 29 * 86400 - 1),
        ]
    )


def test_overlapping_withdrawal_windows_merge_into_one_episode(spark):
    offsets = [
        0,
        900,
        1800,
        2700,
        9000,
        9001,
        9002,
        20_000,
        20_900,
        21_801,
        *range(100_000, 200_000, 500),
    ]
    transactions = [
        make_transaction(transaction_id, offset_seconds, "10", oper_type="WITHDRAW")
        for transaction_id, offset_seconds in enumerate(offsets)
    ]
    transactions += [
        make_transaction(-1, 20_001),
        make_transaction(-2, 20_002, result="REJECT", oper_type="WITHDRAW"),
    ]
    assert to_multiset(
        patterns.find_rapid_withdrawals(
            make_single_client_deliveries(spark, transactions).operations
        )
    ) == to_multiset(
        [
            ("c1", timestamp_at(0), timestamp_at(2700), 4, 40),
            ("c1", timestamp_at(9000), timestamp_at(9002), 3, 30),
            ("c1", timestamp_at(100_000), timestamp_at(199_500), 200, 2000),
        ]
    )


def test_refunds_without_payments_are_classified_separately(spark):
    transactions = [
        make_transaction(1, amount="5"),
        make_transaction(2, amount="5", card="c2"),
        make_transaction(3, amount="9", result="REJECT", terminal="t2"),
    ]
    refunds = [
        dict(amount="5,01"),
        dict(amount="5", card="c2"),
        dict(amount="1", terminal="t2"),
    ]
    transactions += [
        make_transaction(transaction_id, oper_type="REFUND", **refund)
        for transaction_id, refund in enumerate(refunds, 10)
    ]
    excess_refunds_df = patterns.find_excess_refunds(
        make_single_client_deliveries(spark, transactions).operations
    )
    assert to_multiset(
        excess_refunds_df, "card_num", "terminal_id", "amount_paid", "finding"
    ) == to_multiset(
        [("c1", "t1", 5, "above_payments"), ("c1", "t2", 0, "no_payment_seen")]
    )


def test_unlisted_terminal_usage_is_checked_only_on_snapshot_dates(spark):
    transactions = [
        make_transaction(1),
        make_transaction(2, 86400),
        make_transaction(3, 86400, result="REJECT"),
        make_transaction(4, 2 * 86400),
    ]
    deliveries = make_single_client_deliveries(
        spark,
        transactions,
        terminals=[make_terminal("t1"), make_terminal("t2", batch_date=date_at(1))],
    )
    assert to_multiset(
        patterns.find_unlisted_terminal_usage(deliveries)
    ) == to_multiset([("t1", date_at(1), 2, 100)])


def test_spending_uses_point_in_time_cardholder_and_only_observed_days(spark):
    phones = {0: "a", 2: "b", 3: None, 4: "c"}
    tables = {
        TRANSACTIONS: [
            make_transaction(
                offset, offset * 86400, str(10**offset), batch_date=date_at(offset)
            )
            for offset in range(4)
        ],
        CARDS: [{"card_num": "c1", "account": "a1"}],
        ACCOUNTS: [
            {"account": "a1", "client": "k0"},
            {"account": "a1", "client": "k1", "batch_date": date_at(1)},
        ],
        CLIENTS: [
            {"client_id": "k1", "phone": phone, "batch_date": date_at(offset)}
            for offset, phone in phones.items()
        ],
    }
    assert to_multiset(
        patterns.compare_spending_around_changes(make_deliveries(spark, tables))
    ) == to_multiset(
        [
            ("k1", date_at(2), "phone", 2, 10, 2, 1100),
            ("k1", date_at(4), "phone", 4, 1110, 0, None),
        ]
    )
