import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cardwarden.errors import (
    ConstraintError,
    EmptyInputError,
    FolderOwnershipError,
    MissingColumnsError,
    IncompleteWriteError,
)
from cardwarden.schemas import BLACKLIST, CARDS, Field
from cardwarden.sources.landing import LandingZone
from cardwarden.warehouse.facts import load_blacklist, load_transactions
from cardwarden.warehouse.keyed_tables import BucketedTable
from cardwarden.warehouse.layout import (
    CORE_TABLES,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    STAGING,
    VALIDITY_FIELDS,
)
from cardwarden.warehouse.parking import (
    HELD_TRANSACTIONS,
    hold_and_release_transactions,
)
from cardwarden.warehouse.tables import TableSpec
from cardwarden.warehouse.whole_files import append_valid_files
from tests.conftest import LOAD_TIME
from tests.support import (
    to_multiset,
    data_files,
    date_at,
    make_df,
    write_landing_files,
    make_transaction,
    make_single_client_deliveries,
    values,
)

NOTES_SPEC = TableSpec(
    "notes",
    (
        Field("note", required=True, max_length=3),
        *VALIDITY_FIELDS,
        Field("part", "int"),
    ),
    ("part",),
)


@pytest.fixture
def notes(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(
        make_df(spark, "note string, part int", [("a", 1), ("b", 2), ("c", 3)])
    )
    return table


def test_created_and_cleared_tables_are_readable_as_plain_parquet(spark, warehouse):
    warehouse.create_tables()
    warehouse.clear_staging()
    assert len(CORE_TABLES) == 13
    for spec in (STAGING[CARDS], FACT_TRANSACTIONS):
        assert spark.read.parquet(warehouse.table(spec).path).columns == spec.columns


def test_rejects_path_traversal_in_table_name():
    with pytest.raises(ValueError):
        TableSpec("../elsewhere", ())


def test_does_not_overwrite_unmanaged_directory(spark, warehouse):
    table = warehouse.table(STAGING[CARDS])
    spark.range(3).write.parquet(table.path)
    with pytest.raises(FolderOwnershipError):
        warehouse.clear_staging()
    assert spark.read.parquet(table.path).count() == 3


def test_append_defaults_omitted_columns_and_preserves_explicit_nulls(spark, notes):
    notes.append(
        make_df(spark, "note string, part int, deleted_flg int", [("d", 1, None)])
    )
    assert to_multiset(notes.read().filter("part = 1").drop("part")) == to_multiset(
        [
            ("a", LOAD_TIME, datetime(2300, 12, 31), 0),
            ("d", LOAD_TIME, datetime(2300, 12, 31), None),
        ]
    )


@pytest.mark.parametrize(
    "note, message",
    [(None, "notes.note is required"), ("long", "notes.note is too long")],
)
def test_invalid_row_aborts_entire_write(spark, notes, note, message):
    files_before = data_files(notes.path)
    df = make_df(spark, "note string, part int", [("ok", 1), (note, 2)]).repartition(2)
    for write in (
        notes.append,
        notes.replace,
        lambda batch_df: notes.replace_partitions(batch_df, [1, 2], regroup=False),
    ):
        with pytest.raises(PySparkException, match=message):
            write(df)
    assert (
        values(notes.read(), "note") == ["a", "b", "c"]
        and files_before.items() <= data_files(notes.path).items()
    )


def test_append_does_not_commit_temporary_files_from_killed_write(spark, notes):
    shutil.copytree(
        f"{notes.path}/part=1", f"{notes.path}/_temporary/0/task_1_0001_m_000000/part=9"
    )
    notes.append(make_df(spark, "note string, part int", [("d", 9)]))
    assert values(notes.read(), "note") == ["a", "b", "c", "d"]


def test_read_fails_after_interrupted_overwrite_commit(notes):
    staging_dir = Path(notes.path, ".spark-staging-1")
    staging_dir.mkdir()
    assert notes.read().count() == 3
    (staging_dir / "_SUCCESS").touch()
    with pytest.raises(IncompleteWriteError):
        notes.read()


def test_append_rejects_missing_required_column(spark, notes):
    with pytest.raises(MissingColumnsError, match="note"):
        notes.append(make_df(spark, "part int", [(1,)]))


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    spark, notes
):
    files_before = data_files(f"{notes.path}/part=3")
    notes.replace_partitions(
        make_df(spark, "note string, part int", [("new", 1)]), [1, 2]
    )
    assert values(notes.read(), "note") == ["c", "new"]
    assert data_files(f"{notes.path}/part=3") == files_before


def test_upsert_updates_only_listed_columns_and_fails_atomically(spark, warehouse):
    def make_people_df(*rows):
        return make_df(spark, "id int, name string, phone string", rows)

    table = BucketedTable(
        warehouse,
        "people",
        [Field("id", "int"), Field("name"), Field("phone", max_length=2)],
        ["id"],
    )
    table.upsert(make_people_df((1, "one", "+1"), (2, "two", None)), ["phone"])
    updates_df = make_people_df(
        (1, "other", None), (2, "other", None), (3, "three", "+3")
    )
    assert to_multiset(table.upsert(updates_df, ["phone"])) == to_multiset(
        [(1, "updated"), (2, "unchanged"), (3, "inserted")]
    )

    files_before = data_files(table.table.path)
    table.upsert(updates_df, ["phone"])
    with pytest.raises(ConstraintError):
        table.upsert(make_people_df((1, "a", "+4"), (1, "b", "+5")), ["phone"])
    with pytest.raises(PySparkException):
        table.upsert(make_people_df((1, "a", "+4"), (2, "b", "too long")), ["phone"])
    assert data_files(table.table.path) == files_before
    assert to_multiset(table.read()) == to_multiset(
        [(1, "one", None), (2, "two", None), (3, "three", "+3")]
    )


def test_fact_load_rejects_empty_inputs_without_writing(spark, warehouse):
    deliveries = make_single_client_deliveries(spark, [make_transaction(1)])
    operations_df = deliveries.operations
    cards_df = deliveries.known(CARDS)
    for inputs in (
        (operations_df.limit(0), cards_df),
        (operations_df, cards_df.limit(0)),
    ):
        with pytest.raises(EmptyInputError):
            load_transactions(warehouse, *inputs)
    assert not warehouse.table(FACT_TRANSACTIONS).exists()


def test_transaction_resent_with_different_date_is_not_reloaded(spark, warehouse):
    for transactions in (
        [make_transaction(1, amount="5")],
        [
            make_transaction(1, 9 * 86400, amount="6"),
            make_transaction(2, amount="7"),
            make_transaction(3, card="?"),
        ],
    ):
        deliveries = make_single_client_deliveries(spark, transactions)
        load_transactions(warehouse, deliveries.operations, deliveries.known(CARDS))
    assert to_multiset(
        warehouse.records().operations, "transaction_id", "amount"
    ) == to_multiset([(1, 5), (2, 7)])


def test_blacklist_load_without_new_entries_writes_nothing(spark, warehouse):
    blacklist_df = make_single_client_deliveries(
        spark, blacklist=["p1", "p2", "p1"]
    ).valid(BLACKLIST)
    load_blacklist(warehouse, blacklist_df)
    files_before = data_files(warehouse.table(FACT_BLACKLIST).path)
    load_blacklist(warehouse, blacklist_df)
    assert data_files(warehouse.table(FACT_BLACKLIST).path) == files_before
    assert values(warehouse.records().blacklist, "passport") == ["p1", "p2"]


def test_held_transactions_are_released_once(spark, warehouse):
    operations_df = make_single_client_deliveries(
        spark,
        [
            make_transaction(1, card="on time"),
            make_transaction(2, card="late"),
            make_transaction(3, card="never"),
        ],
    ).operations
    cards_df = make_df(
        spark,
        "card_num string, batch_date date",
        [("on time", date_at(0)), ("late", date_at(2))],
    )
    hold_and_release_transactions(
        warehouse, operations_df, cards_df.filter("card_num = 'on time'")
    )
    assert values(warehouse.table(HELD_TRANSACTIONS).read(), "transaction_id") == [2, 3]
    for incoming_df in (operations_df.limit(0), operations_df):
        hold_and_release_transactions(warehouse, incoming_df, cards_df)
        assert values(warehouse.records().operations, "transaction_id") == [2]
        assert values(warehouse.table(HELD_TRANSACTIONS).read(), "transaction_id") == [
            3
        ]


def test_append_valid_files_is_idempotent(spark, warehouse, tmp_path):
    write_landing_files(
        tmp_path / "in" / "sound", lines=[make_transaction(1), make_transaction(2)]
    )
    write_landing_files(
        tmp_path / "in" / "unsound",
        lines=[make_transaction(3), make_transaction(4), make_transaction(4)],
    )
    content = LandingZone(spark, str(tmp_path / "in")).read("transactions")
    for _ in range(2):
        assert to_multiset(
            append_valid_files(warehouse, content), "accepted", "rows_stored"
        ) == to_multiset([(True, 2), (False, 0)])
