"""Boundary tests for each fraud rule."""

import pytest

from cardwarden.plans.timed_hits import TIMED_HITS, add_delivery, rebuild_timed_hits
from cardwarden.rules.cities import find_city_hits, find_point_in_time_city_pairs
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.rules.documents import find_document_hits
from cardwarden.rules.guessing import find_guessing_episodes, find_last_attempts
from cardwarden.rules.report import explode_alerts, flag_operations, compute_report_hits
from tests.support import (
    BASE_DATE,
    timestamp_at,
    to_multiset,
    data_files,
    date_at,
    make_transaction,
    make_single_client_deliveries,
    make_terminal,
    values,
)

SECONDS_TO_MIDNIGHT = 12 * 3600


def make_attempts(
    first_id, times=(0, 1, 2, 3), amounts=(900, 800, 700, 950), results="---+", **kwargs
) -> list[dict]:
    return [
        make_transaction(
            first_id + i,
            offset_seconds,
            str(amount),
            "SUCCESS" if result == "+" else "REJECT",
            **kwargs,
        )
        for i, (offset_seconds, amount, result) in enumerate(
            zip(times, amounts, results)
        )
    ]


@pytest.mark.parametrize(
    "bank, expected",
    [
        (
            {
                "client": {"passport_valid_to": BASE_DATE},
                "account": {"valid_to": BASE_DATE},
                "blacklist": [" p1"],
            },
            [],
        ),
        (
            {"client": {"passport_num": " p1 "}, "blacklist": ["p1"]},
            [(Rule.PASSPORT, "Last First")],
        ),
        (
            {"client": {"passport_valid_to": date_at(-1)}, "blacklist": ["p1"]},
            [(Rule.PASSPORT, "Last First")],
        ),
        (
            {
                "client": {"passport_valid_to": date_at(-1), "first_name": None},
                "account": {"valid_to": date_at(-1)},
            },
            [(Rule.PASSPORT, None), (Rule.CONTRACT, "Last  Middle")],
        ),
    ],
)
def test_document_rules(spark, bank, expected):
    hits_df = find_document_hits(
        make_single_client_deliveries(
            spark, [make_transaction(1), make_transaction(2, card="unknown")], **bank
        ),
        BASE_DATE,
    )
    assert to_multiset(hits_df, "event_type", "fio") == to_multiset(
        [(rule.value, name) for rule, name in expected]
    )


def test_city_pairs_span_cards_and_need_not_be_consecutive(spark):
    city_a_transactions = [
        make_transaction(1, -1),
        make_transaction(2, 0),
        make_transaction(3, 1800, card="c2"),
        make_transaction(4, 3600),
    ]
    deliveries = make_single_client_deliveries(
        spark,
        [
            *city_a_transactions,
            make_transaction(5, 3600, terminal="t2"),
            make_transaction(6, 3601, terminal="?"),
        ],
    )
    hits_df = find_city_hits(deliveries, ReportSettings(BASE_DATE))
    assert to_multiset(
        hits_df,
        "transaction_id",
        "later_transaction_id",
        "destination_terminal_address",
    ) == to_multiset([(2, 5, "B street"), (3, 5, "B street")])


def test_point_in_time_city_rule_ignores_later_terminal_relocation(spark):
    terminals = [
        make_terminal("t1", "A"),
        make_terminal("t2", "A"),
        make_terminal("t2", "B", batch_date=date_at(1)),
    ]
    deliveries = make_single_client_deliveries(
        spark,
        [make_transaction(1), make_transaction(2, 60, terminal="t2")],
        terminals=terminals,
    )
    assert (
        find_city_hits(deliveries, ReportSettings(BASE_DATE)).count() == 1
        and find_point_in_time_city_pairs(deliveries).isEmpty()
    )


def test_amount_guessing(spark):
    cases = {
        "on the limit": {"times": (0, 400, 800, 1200)},
        "over midnight": {
            "times": range(SECONDS_TO_MIDNIGHT - 2, SECONDS_TO_MIDNIGHT + 2)
        },
        "one second": {"times": (0, 0, 0, 0)},
        "too slow": {"times": (0, 400, 800, 1201)},
        "equal amounts": {"amounts": (900, 800, 800, 700)},
        "no success": {"results": "----"},
        "early success": {"results": "+--+"},
    }
    transactions = [
        row
        for n, (card, case) in enumerate(cases.items())
        for row in make_attempts(10 * n, card=card, **case)
    ]
    transactions += [
        *make_attempts(100, card="first half")[:2],
        *make_attempts(100, card="second half")[2:],
    ]
    operations_df = make_single_client_deliveries(spark, transactions).operations
    assert values(find_last_attempts(operations_df), "transaction_id") == [2, 12, 22]
    assert values(
        find_last_attempts(operations_df, require_failed=False), "transaction_id"
    ) == [2, 12, 22, 62]


def test_guessing_episode_is_truncated_to_time_limit(spark):
    transactions = make_attempts(
        0,
        times=(-1, 0, 10, 20, 30, 1200),
        amounts=(9, 8, 7, 6, 5, 50),
        results="-----+",
    )
    episodes_df = find_guessing_episodes(
        make_single_client_deliveries(spark, transactions).operations
    )
    assert to_multiset(episodes_df) == to_multiset(
        [(5, "c1", timestamp_at(1200), 50, 4, timestamp_at(0), 8)]
    )


def test_rules_and_limits_are_configurable(spark):
    transactions = [
        *make_attempts(0, times=(0, 1, 2, 2000)),
        make_transaction(9, 2001, terminal="t2"),
    ]
    deliveries = make_single_client_deliveries(spark, transactions, blacklist=["p1"])
    rules = (Rule.DIFFERENT_CITIES, Rule.AMOUNT_GUESSING)
    settings = ReportSettings(
        BASE_DATE, rules, city_limit_seconds=5, guessing_limit_seconds=2000
    )
    expected = to_multiset(
        [(3, Rule.DIFFERENT_CITIES.value), (2, Rule.AMOUNT_GUESSING.value)]
    )
    assert (
        to_multiset(
            compute_report_hits(deliveries, settings), "transaction_id", "event_type"
        )
        == expected
    )
    assert (
        to_multiset(
            explode_alerts(flag_operations(deliveries, settings)),
            "transaction_id",
            "event_type",
        )
        == expected
    )


def test_report_includes_patterns_starting_before_first_day(spark):
    deliveries = make_single_client_deliveries(
        spark,
        make_attempts(0, times=range(SECONDS_TO_MIDNIGHT - 2, SECONDS_TO_MIDNIGHT + 2)),
        blacklist=["p1"],
    )
    hits_df = compute_report_hits(
        deliveries,
        ReportSettings(
            date_at(1), (Rule.PASSPORT, Rule.AMOUNT_GUESSING), first_day=date_at(1)
        ),
    )
    assert values(hits_df, "transaction_id") == [2, 2, 3]


def test_late_row_retracts_next_day_hit_without_rewriting_other_partitions(
    spark, warehouse
):
    week_ago_offsets = range(-7 * 86400, -7 * 86400 + 4)
    existing_transactions = [
        *make_attempts(0, times=week_ago_offsets),
        *make_attempts(
            10,
            times=(
                SECONDS_TO_MIDNIGHT - 9,
                SECONDS_TO_MIDNIGHT - 5,
                SECONDS_TO_MIDNIGHT,
                SECONDS_TO_MIDNIGHT + 1,
            ),
        ),
    ]
    extreme_date_transactions = [
        make_transaction(21, transaction_date="0001-01-01 00:00:00"),
        make_transaction(22, transaction_date="9999-12-31 23:59:59"),
    ]
    deliveries = make_single_client_deliveries(
        spark,
        [
            *existing_transactions,
            make_transaction(20, SECONDS_TO_MIDNIGHT - 3),
            *extreme_date_transactions,
        ],
    )
    rebuild_timed_hits(
        warehouse, deliveries, deliveries.operations.filter("transaction_id < 20")
    )
    table = warehouse.table(TIMED_HITS)
    files_before = data_files(f"{table.path}/event_day={date_at(-7)}")

    changes_df = add_delivery(
        warehouse, deliveries, deliveries.operations.filter("transaction_id >= 20")
    )
    assert to_multiset(changes_df, "transaction_id", "change_type") == to_multiset(
        [(12, "withdrawn")]
    )
    assert values(table.read(), "transaction_id") == [2]
    assert (
        files_before
        and data_files(f"{table.path}/event_day={date_at(-7)}") == files_before
    )
