"""Test shuffle volume when no table is small enough to broadcast. All bank data is synthetic."""

import uuid
from datetime import datetime

import pytest

from cardwarden.analytics.rule_tuning import count_hits_by_time_limit
from cardwarden.analytics.velocity import with_velocity_features
from cardwarden.learning.fraud_score import build_operation_features
from cardwarden.operators.lookup import lookup_join
from cardwarden.operators.pairs import find_cross_label_pairs
from cardwarden.plans import withdrawal
from cardwarden.plans.timed_hits import add_delivery
from cardwarden.quality.checks import find_orphan_keys
from cardwarden.rules.cities import find_city_hits, find_point_in_time_city_pairs
from cardwarden.rules.definitions import ReportSettings
from cardwarden.rules.guessing import mark_last_attempts
from cardwarden.rules.report import explode_alerts, flag_operations
from cardwarden.rules.travel import filter_city_pair_candidates
from cardwarden.schemas import CARDS, TERMINALS, TRANSACTIONS
from cardwarden.scratch import spill
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.landing import LandingZone
from cardwarden.streaming.alerts import CityAlerts
from cardwarden.streaming.loading import FactLoad, FileIngest
from cardwarden.warehouse.facts import (
    LoadCounts,
    get_fact_tables,
    load_and_reconcile,
    load_transactions,
    split_for_validation,
)
from cardwarden.warehouse.partial_refresh import RefreshScope
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.upkeep import run_maintenance
from tests.support import (
    timestamp_at,
    to_multiset,
    make_deliveries,
    data_files,
    date_at,
    make_df,
    write_landing_files,
    make_transaction,
    make_single_card_clients,
    make_single_client_deliveries,
    make_terminal,
    values,
)

ROWS = 20_000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def store(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"), datetime(2021, 3, 1))


@pytest.fixture
def operations(session):
    """One operation per minute, 200 in a row for each of 100 cards. The first four match the amount-guessing rule."""
    return spill(
        session.range(0, ROWS, 1, 2).selectExpr(
            "id AS transaction_id",
            "id AS row_id",
            "TIMESTAMP_NTZ '2021-03-01' + id * INTERVAL '1' MINUTE AS transaction_date",
            "date(transaction_date) AS transaction_day",
            "transaction_day AS batch_date",
            "CAST(900 - id % 200 AS decimal(12,2)) AS amount",
            "concat('c', id div 200) AS card_num",
            "'t1' AS terminal_id",
            "'PAYMENT' AS oper_type",
            "IF(id < 3, 'REJECT', 'SUCCESS') AS oper_result",
        )
    )


def measure_shuffle_rows(session, action) -> tuple:
    """Run `action` and return its result and the number of shuffle records written."""
    sc, tag = session.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    status_store = sc._jsc.sc().statusStore()
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return result, sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_join_without_shuffling_most_facts(session, how):
    facts_df = session.range(0, ROWS, 1, 2).selectExpr(
        "id", "nullif(id div 2, 7) AS key"
    )
    dimension_df = make_df(
        session,
        "key int, value int",
        [(1, 1), (1, 2), (None, 3), *((n, n) for n in range(5, 300))],
    )
    rows, shuffle_rows = measure_shuffle_rows(
        session,
        lambda: to_multiset(
            lookup_join(facts_df, dimension_df, ["key"], how, sparse=True)
        ),
    )
    assert rows == to_multiset(facts_df.join(dimension_df, "key", how))
    assert shuffle_rows < ROWS / 3


def test_load_shuffles_rows_and_ids_once_each(session, store, operations):
    staged_df = spill(operations.union(operations.filter("transaction_id < 5")))
    cards_df = session.range(99).selectExpr("concat('c', id) AS card_num")
    load_counts, shuffle_rows = measure_shuffle_rows(
        session, lambda: load_and_reconcile(store, staged_df, cards_df, ["batch_date"])
    )
    assert load_counts == LoadCounts(ROWS + 5, 5, 200, ROWS - 200)
    assert values(store.records().operations, "transaction_id") == list(
        range(ROWS - 200)
    )
    assert shuffle_rows < 2.4 * ROWS


def test_amount_guessing_shuffles_only_operations_near_repeated_failures(
    session, operations
):
    failure_condition = (
        "transaction_id IN (0, 1, 2, 218, 219, 220, 417, 418, 419, 601, 602, 604)"
    )
    attempts_df = operations.selectExpr(
        "* EXCEPT (oper_result)",
        f"IF({failure_condition}, 'REJECT', 'SUCCESS') AS oper_result",
    )
    result_columns = ("transaction_id", "success_transaction_id")
    rows, shuffle_rows = measure_shuffle_rows(
        session, lambda: to_multiset(mark_last_attempts(attempts_df), *result_columns)
    )
    assert rows == to_multiset(
        [(n, n + 1 if n in (2, 220, 419) else None) for n in range(ROWS)]
    )
    assert shuffle_rows < ROWS / 3


def test_refresh_context_includes_each_operation_in_range_once(session, operations):
    cardholders_df = session.range(100).selectExpr(
        "concat('c', id) AS card_num", "'k1' AS client_id"
    )
    incoming_df = make_df(
        session,
        "client_id string, transaction_date timestamp_ntz",
        [("k1", timestamp_at(36 * 3600))],
    )
    context_df = RefreshScope(incoming_df, "client_id", 3600).held_context(
        operations, cardholders_df
    )
    assert to_multiset(context_df, "transaction_id", "client_id") == to_multiset(
        [(n, "k1") for n in range(1440 - 60, 3 * 1440 + 60)]
    )


@pytest.fixture
def bank(session, operations):
    """Deliveries built from `operations`, with one client per card. Transaction 10 occurs in a different city."""
    terminal_expr = "IF(transaction_id = 10, 't2', 't1') AS terminal"
    string_casts = (
        f"string({column}) AS {column}" for column in TRANSACTIONS.source_columns[1:-1]
    )
    raw_df = spill(
        operations.selectExpr(
            "row_id", "batch_date", "transaction_id", *string_casts, terminal_expr
        )
    )
    reference_data = make_deliveries(
        session,
        {
            **make_single_card_clients([{}] * 100),
            TERMINALS: [make_terminal("t1", "A"), make_terminal("t2", "B")],
        },
    )
    return Deliveries(
        session,
        lambda spec: raw_df if spec is TRANSACTIONS else reference_data.raw(spec),
    ).prepared()


def test_delivery_withdrawal_does_not_shuffle_facts_from_other_days(
    session, store, bank
):
    load_transactions(store, bank.operations, bank.known(CARDS))
    change_count, shuffle_rows = measure_shuffle_rows(
        session,
        lambda: withdrawal._correct_facts(
            store, bank.on([date_at(13)]), bank.without(date_at(13))
        ).count(),
    )
    assert (change_count, store.records().operations.count()) == (
        ROWS - 13 * 1440,
        13 * 1440,
    )
    assert shuffle_rows < 1.5 * ROWS


def test_features_for_low_volume_cards_need_one_shuffle_after_city_lookup(
    session, bank
):
    row_count, shuffle_rows = measure_shuffle_rows(
        session, lambda: len(build_operation_features(bank).toArrow())
    )
    assert row_count == ROWS and shuffle_rows < 2.5 * ROWS


def test_velocity_features_match_with_and_without_skew_handling(operations):
    df = operations.union(operations.filter("transaction_id % 7 = 0")).withColumn(
        "card_num", operations.row_id % 3
    )
    assert to_multiset(
        with_velocity_features(df, has_busy_cards=False), "*"
    ) == to_multiset(
        with_velocity_features(df),
        *df.columns,
        "count_1h",
        "failures_20m",
        "spent_24h",
        "seconds_since_previous",
    )


def test_micro_batch_of_many_small_files_uses_few_tasks(session, store, tmp_path):
    for i in range(300):
        write_landing_files(
            tmp_path / "in" / f"branch {i}", lines=[make_transaction(i)]
        )
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    job = FileIngest(
        store, make_deliveries(session, {}), LandingZone(session, str(tmp_path / "in"))
    )
    batch_stats = []
    job.process = lambda batch_df, _: batch_stats.append(
        (batch_df.count(), batch_df.rdd.getNumPartitions())
    )
    job.catch_up(job.watch())
    ((line_count, task_count),) = batch_stats
    assert (
        line_count == 2 * 300
        and task_count <= 2 * session.sparkContext.defaultParallelism
    )


def test_few_late_operations_do_not_shuffle_other_clients_history(session, store, bank):
    late_condition = "card_num = 'c0' AND transaction_id > 5 OR transaction_id IN (5000, 9000, 13500, 18000)"
    load_transactions(
        store, bank.operations.filter(f"NOT ({late_condition})"), bank.known(CARDS)
    )
    hit_count, shuffle_rows = measure_shuffle_rows(
        session,
        lambda: add_delivery(
            store, bank, bank.operations.filter(late_condition)
        ).count(),
    )
    assert hit_count == 70 + 1 and shuffle_rows < ROWS


def test_micro_batch_looks_up_clients_at_most_twice(session, store, bank):
    job = CityAlerts(store, bank)
    _, shuffle_rows = measure_shuffle_rows(
        session, lambda: job.process(bank.raw(TRANSACTIONS), 0)
    )
    assert job.result().count() == 70 and shuffle_rows < 4.7 * ROWS


def test_time_limit_sweep_applies_windows_only_to_candidate_hits(session, bank):
    hit_counts, shuffle_rows = measure_shuffle_rows(
        session, lambda: values(count_hits_by_time_limit(bank, [2, 60]), "hit_count")
    )
    assert hit_counts == [0, 1, 4, 70] and shuffle_rows < 2.5 * ROWS


def test_flagging_shuffles_operations_only_for_cardholder_and_city_lookups(
    session, bank
):
    flagged_ids, shuffle_rows = measure_shuffle_rows(
        session,
        lambda: values(
            explode_alerts(flag_operations(bank, ReportSettings(date_at(14)))),
            "transaction_id",
        ),
    )
    assert flagged_ids == sorted([2, *range(11)]) and shuffle_rows < 2.5 * ROWS


def test_finds_orphan_keys_without_join_or_sort(session):
    orphans_df = find_orphan_keys(
        make_single_client_deliveries(
            session,
            [
                make_transaction(1),
                make_transaction(2, card="?"),
                make_transaction(2, card="?", batch_date=date_at(1)),
            ],
        )
    )
    assert to_multiset(orphans_df) == to_multiset(
        [("transaction_card", "?", 2, date_at(0))]
    )
    plan = orphans_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Sort" not in plan


def test_micro_batch_is_not_shuffled_to_find_unknown_cards(session, store, bank):
    job = FactLoad(store, make_deliveries(session, make_single_card_clients([{}] * 99)))
    _, shuffle_rows = measure_shuffle_rows(
        session, lambda: job.process(bank.raw(TRANSACTIONS), 0)
    )
    assert (job.result().count(), store.table(job.strangers).read().count()) == (
        ROWS - 200,
        200,
    )
    assert shuffle_rows < 3.6 * ROWS


def test_archived_ids_need_validation_and_most_new_ids_skip_it(store, operations):
    live_table, archive_table = get_fact_tables(store)
    archive_table.append(operations.filter("transaction_id < 500"))
    cards_df = operations.select("card_num")
    valid_ids = values(
        split_for_validation(operations, live_table, archive_table, cards=cards_df)[1],
        "transaction_id",
    )
    assert min(valid_ids) >= 500 and len(valid_ids) > 0.9 * ROWS
    load_transactions(store, operations, cards_df)
    assert values(live_table.read(), "transaction_id") == list(range(500, ROWS))


def test_cross_label_pairing_does_not_shuffle_rows_far_from_other_labels(
    session, operations
):
    visits_df = operations.selectExpr(
        "card_num", "transaction_id = 10 AS city", "transaction_date"
    )
    pair_count, shuffle_rows = measure_shuffle_rows(
        session,
        lambda: find_cross_label_pairs(visits_df, *visits_df.columns, 3600).count(),
    )
    assert pair_count == 70 and shuffle_rows < ROWS / 3


def test_load_shuffles_only_ids_when_input_is_clustered_by_day(
    session, store, operations
):
    _, shuffle_rows = measure_shuffle_rows(
        session, lambda: load_transactions(store, operations, make_cards_df(session))
    )
    assert values(store.records().operations, "transaction_id") == list(range(ROWS))
    assert shuffle_rows < 1.4 * ROWS


def test_load_writes_few_files_when_input_is_not_clustered_by_day(
    session, store, operations
):
    interleaved_df = operations.filter("transaction_id < 4000").selectExpr(
        "* EXCEPT (transaction_date)",
        "TIMESTAMP_NTZ '2021-03-01' + make_dt_interval(transaction_id % 20) AS transaction_date",
    )
    load_transactions(
        store,
        interleaved_df.repartition(20, "transaction_id").checkpoint(),
        make_cards_df(session),
    )
    assert store.records().operations.count() == 4000
    assert len(data_files(get_fact_tables(store)[0].path)) <= 20 + 2


def make_cards_df(session):
    return session.range(100).selectExpr("concat('c', id) AS card_num")


def test_city_rule_shuffles_only_candidates_for_cardholder_join(session, bank):
    pairs, shuffle_rows = measure_shuffle_rows(
        session,
        lambda: to_multiset(
            find_city_hits(bank, ReportSettings(date_at(14))),
            "transaction_id",
            "later_transaction_id",
        ),
    )
    assert pairs == to_multiset([sorted((n, 10)) for n in range(71) if n != 10])
    assert shuffle_rows < 1.5 * ROWS


def test_finds_city_pair_candidates_across_cards_and_hour_boundaries(spark):
    # Client n is in A in hour n, in B with another card an hour later, and back in A after five hours.
    itinerary = (("a", "t1", 0), ("b", "t2", 1), ("a", "t1", 5))
    visits = [
        (f"{card}{n}", terminal_id, timestamp_at(3600 * (n + hours)), hours)
        for n in range(130)
        for card, terminal_id, hours in itinerary
    ]
    candidates_df = filter_city_pair_candidates(
        make_df(
            spark,
            "card_num string, terminal_id string, transaction_date timestamp_ntz, hours int",
            visits,
        ),
        make_df(
            spark,
            "card_num string, client_id string",
            [(f"{c}{n}", f"k{n}") for n in range(130) for c in "ab"],
        ),
        make_df(
            spark,
            "terminal_id string, terminal_city string",
            [("t1", "A"), ("t2", "B")],
        ),
        3600,
    )
    candidate_hours = values(candidates_df, "hours")
    assert (
        candidate_hours.count(0) == candidate_hours.count(1) == 130
        and candidate_hours.count(5) < 20
    )


def test_maintenance_archives_and_compacts_partitions_without_shuffling_them(
    session, store, operations
):
    live_table, archive_table = get_fact_tables(store)
    for parity in (0, 1):
        live_table.append(
            operations.filter(
                f"transaction_id < 4 * 1440 AND transaction_id % 2 = {parity}"
            )
        )
    _, shuffle_rows = measure_shuffle_rows(
        session, lambda: run_maintenance(store, date_at(2))
    )
    assert values(archive_table.read(), "transaction_id") == list(range(2 * 1440))
    assert values(live_table.read(), "transaction_id") == list(
        range(2 * 1440, 4 * 1440)
    )
    assert {
        len(sizes)
        for table in (live_table, archive_table)
        for sizes in table.file_sizes().values()
    } == {1}
    assert shuffle_rows < 100


def test_deduplication_shuffles_only_resent_transactions(session, bank):
    raw_df = bank.raw(TRANSACTIONS)
    # Ten transactions were also sent the day before. Half of those rows are invalid, so their resends are kept.
    previous_day_df = raw_df.filter("transaction_id < 10").selectExpr(
        "* EXCEPT (batch_date, amount)",
        "batch_date - 1 AS batch_date",
        "IF(transaction_id < 5, '1', '?') AS amount",
    )
    deduplicated_df = Deliveries.of(
        {TRANSACTIONS: spill(raw_df.unionByName(previous_day_df))}
    ).operations
    rows, shuffle_rows = measure_shuffle_rows(
        session, lambda: to_multiset(deduplicated_df, "transaction_id", "int(amount)")
    )
    assert rows == to_multiset(
        [(n, 1 if n < 5 else 900 - n % 200) for n in range(ROWS)]
    )
    assert shuffle_rows < ROWS / 3


def test_point_in_time_pairs_skip_non_candidates_and_detect_overnight_terminal_move(
    session, bank
):
    terminal_rows = [
        make_terminal("t1", "A"),
        make_terminal("t2", "B"),
        make_terminal("t1", "C", batch_date=date_at(1)),
    ]
    terminal_deliveries = make_deliveries(
        session, {TERMINALS: [*terminal_rows, make_terminal("t3", "A")]}
    )
    # Only the two operations around the first midnight use the relocated terminal.
    terminal_expr = "IF(terminal = 't1' AND transaction_id NOT IN (1439, 1440), 't3', terminal) AS terminal"
    tables = {
        TRANSACTIONS: bank.raw(TRANSACTIONS).selectExpr(
            "* EXCEPT (terminal)", terminal_expr
        ),
        TERMINALS: terminal_deliveries.raw(TERMINALS),
    }
    deliveries = Deliveries(
        session, lambda spec: tables[spec] if spec in tables else bank.raw(spec)
    ).prepared()
    pairs, shuffle_rows = measure_shuffle_rows(
        session,
        lambda: to_multiset(
            find_point_in_time_city_pairs(deliveries),
            "transaction_id",
            "later_transaction_id",
        ),
    )
    ids_within_hour = {10: range(71), 1440: range(1400, 1501)}
    assert pairs == to_multiset(
        [
            sorted((n, other_city_id))
            for other_city_id, nearby_ids in ids_within_hour.items()
            for n in nearby_ids
            if n != other_city_id
        ]
    )
    assert shuffle_rows < 1.5 * ROWS
