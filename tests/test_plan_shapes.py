"""Test the query plan properties that jobs rely on to scale to production data volumes."""

import re

import pytest
from pyspark.sql.functions import expr

from cardwarden import scratch
from cardwarden.operators.timelines import point_in_time_join
from cardwarden.queries.catalog import JOBS
from cardwarden.rules.cities import find_leading_visits
from cardwarden.rules.definitions import ReportSettings, Rule
from cardwarden.rules.documents import find_document_hits
from cardwarden.rules.guessing import (
    find_decreasing_amounts,
    find_guessing_episodes,
    bucket_for_guessing,
    mark_last_attempts,
)
from cardwarden.rules.report import flag_operations, compute_report_hits
from cardwarden.schemas import BLACKLIST, CARDS, TERMINALS, TRANSACTIONS
from cardwarden.sources.deliveries import Deliveries
from cardwarden.streaming.alerts import operations_since_listing
from cardwarden.warehouse.facts import (
    load_blacklist,
    load_transactions,
    filter_new_transactions,
    read_candidate_ids,
)
from cardwarden.warehouse.layout import DIMENSIONS, FACT_TRANSACTIONS
from cardwarden.warehouse.store import Warehouse
from tests.support import (
    BASE_DATE,
    to_multiset,
    date_at,
    make_df,
    make_transaction,
    make_single_client_deliveries,
    make_terminal,
    values,
)


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    deliveries = make_single_client_deliveries(
        spark,
        [make_transaction(1), make_transaction(2, 60, terminal="t2")],
        blacklist=["p1"],
    )
    for spec, dimension in DIMENSIONS.items():
        warehouse.dimension(dimension).merge(deliveries.kept(spec))
    load_transactions(warehouse, deliveries.operations, deliveries.known(CARDS))
    load_blacklist(warehouse, deliveries.valid(BLACKLIST))
    return warehouse


@pytest.mark.parametrize(
    "build",
    [
        lambda records: compute_report_hits(records, ReportSettings(BASE_DATE)),
        lambda records: flag_operations(records, ReportSettings(BASE_DATE)),
        lambda records: find_decreasing_amounts(records.operations),
        lambda records: find_guessing_episodes(records.operations),
    ],
)
def test_rules_avoid_python_udfs_and_partitioning_by_card_alone(loaded, build):
    plan = get_formatted_plan(build(loaded.records()))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)
    assert re.search(r"hashpartitioning\(card_num#\d+, lane", plan)
    assert not re.search(r"hashpartitioning\(card_num#\d+, \d+\)", plan)


def test_document_rules_scan_three_fact_columns_once_without_shuffle(loaded):
    plan = get_formatted_plan(find_document_hits(loaded.records(), BASE_DATE))
    assert (
        plan.count(
            "struct<transaction_id:bigint,transaction_date:timestamp_ntz,card_num:string>"
        )
        == 1
    )
    assert "hashpartitioning" not in plan


def test_current_versions_scan_only_open_partition(loaded):
    assert re.search(
        r"PartitionFilters: .*closed_in#\d+ = open",
        get_formatted_plan(loaded.records().current(CARDS)),
    )


def test_existing_id_lookup_pushes_down_range_filter(spark, loaded):
    incoming_df = make_single_client_deliveries(
        spark, [make_transaction(70), make_transaction(90)]
    ).operations
    plan = get_formatted_plan(
        filter_new_transactions(incoming_df, loaded.table(FACT_TRANSACTIONS))
    )
    assert (
        "GreaterThanOrEqual(transaction_id,70), LessThanOrEqual(transaction_id,90)"
        in plan
    )


def test_old_outlier_ids_scan_only_their_own_days(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse(session, str(tmp_path))
    deliveries = make_single_client_deliveries(session, [make_transaction(0)])
    history_df = deliveries.operations.drop("transaction_id").selectExpr(
        "*", "explode(sequence(0L, 59999)) AS transaction_id"
    )
    shifted_date = expr("transaction_date + make_dt_interval(transaction_id div 2000)")
    load_transactions(
        warehouse,
        history_df.withColumn("transaction_date", shifted_date),
        deliveries.known(CARDS),
    )
    ids = [-(2**63), 5, 20_001, *range(59_990, 62_000)]
    batch_df = make_df(session, "transaction_id bigint", zip(ids))

    candidates_df = read_candidate_ids(batch_df, warehouse.table(FACT_TRANSACTIONS))
    assert {row[0] for row in candidates_df.collect()} >= {
        5,
        20_001,
        *range(59_990, 60_000),
    }
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    # The scan reads three of the thirty days, or fewer rows if one of those days is split across two files.
    assert 12 <= scan.metrics().apply("numOutputRows").value() <= 3 * 2000


@pytest.mark.parametrize(
    "name", ["enrich_transactions", "fraud_different_cities", "learn_amount_baselines"]
)
def test_large_joins_materialize_facts_at_most_once(
    spark, data_dirs, monkeypatch, name
):
    session, written_counts = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def track_row_counts(write):
        def write_and_count(df, *args):
            written_df = write(df, *args)
            if (
                df.sparkSession is session
                and "transaction_id" in df.schema.simpleString()
            ):
                written_counts.append(written_df.count())
            return written_df

        return write_and_count

    dataframe_cls = type(session.range(0))
    monkeypatch.setattr(scratch, "_write", track_row_counts(scratch._write))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", track_row_counts(dataframe_cls.checkpoint)
    )
    assert "_salt" in get_formatted_plan(JOBS[name](session, data_dirs["sample"]))
    fact_count = Deliveries.from_parquet(
        session, data_dirs["sample"]
    ).operations.count()
    assert sum(row_count > fact_count / 2 for row_count in written_counts) <= 1


def test_guessing_buckets_are_independent_of_time_limit(spark):
    hot_card_df = make_single_client_deliveries(
        spark, [make_transaction(i, 10 * i) for i in range(1500)]
    ).operations
    assert (
        max(values(bucket_for_guessing(hot_card_df).groupBy("lane").count(), "count"))
        == 25 * 6
    )
    for limit in (60, 7200):
        assert re.search(
            r"div 600\) AS _slice",
            get_formatted_plan(mark_last_attempts(hot_card_df, limit)),
        )


def test_city_flags_deduplicate_same_second_visits_before_bucketing(spark):
    deliveries = make_single_client_deliveries(
        spark,
        [
            *(make_transaction(i) for i in range(300)),
            make_transaction(300, 60, terminal="t2"),
        ],
    )
    assert find_leading_visits(deliveries).count() == 1
    flags_df = flag_operations(deliveries, ReportSettings(BASE_DATE))
    assert not re.search(
        r"hashpartitioning\(client_id#\d+, lane", get_formatted_plan(flags_df)
    )
    assert values(
        flags_df.filter(Rule.DIFFERENT_CITIES.flag), "transaction_id"
    ) == list(range(300))


def test_point_in_time_join_adds_time_bucket_to_join_key(spark):
    terminal_versions = [
        make_terminal(city=f"city {offset}", batch_date=date_at(offset))
        for offset in range(40)
    ]
    deliveries = make_single_client_deliveries(
        spark,
        [make_transaction(offset, offset * 86400) for offset in range(-1, 42)],
        terminals=terminal_versions,
    )
    joined_df = point_in_time_join(
        deliveries.operations,
        deliveries.timeline(TERMINALS, ["terminal_city"]),
        "terminal_id",
        "transaction_day",
    )
    expected = [
        (offset, None if offset < 0 else f"city {min(offset, 39)}")
        for offset in range(-1, 42)
    ]
    assert to_multiset(joined_df, "transaction_id", "terminal_city") == to_multiset(
        expected
    )
    assert re.search(
        r"Left keys \[2\]: \[terminal_id#\d+, _era", get_formatted_plan(joined_df)
    )


def test_lookback_prunes_partitions_before_earliest_blacklist_date(spark, loaded):
    blacklist_df = make_df(
        spark,
        "passport string, blacklist_date date",
        [("p1", date_at(-3)), ("nobody's", date_at(-900))],
    )
    plan = get_formatted_plan(operations_since_listing(loaded.records(), blacklist_df))
    assert re.search(r"PartitionFilters: .*transaction_day#\d+ >= 2021-02-26", plan)


def test_date_filter_is_pushed_down_and_timestamp_is_parsed_once(spark, data_dirs):
    plan = get_formatted_plan(
        Deliveries.from_parquet(spark, data_dirs["sample"])
        .until(BASE_DATE)
        .valid(TRANSACTIONS)
    )
    assert "LessThanOrEqual(batch_date,2021-03-01)" in plan
    assert plan.count("as timestamp_ntz") == 1
