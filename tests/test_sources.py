from datetime import date
from functools import reduce

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cardwarden import folders
from cardwarden.errors import FeedError, MissingColumnsError
from cardwarden.schemas import ACCOUNTS, TERMINALS
from cardwarden.sources import object_export
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.feeds import DEFAULT_TEMPLATES, FeedNaming, apply_transforms
from cardwarden.sources.landing import LandingZone, restore_objects
from cardwarden.sources.xlsx import decode_together, read_sheet
from tests.support import (
    BASE_DATE,
    to_multiset,
    date_at,
    make_raw_df,
    make_df,
    write_landing_files,
    make_transaction,
    pack_workbook,
    make_transaction_file,
    values,
    make_workbook,
)


@pytest.fixture
def branch(tmp_path):
    branch_dir = tmp_path / "landing zone" / "north"
    branch_dir.mkdir(parents=True)
    return branch_dir


@pytest.fixture
def landing(spark, branch):
    return LandingZone(spark, str(branch.parent))


def test_splits_fields_using_csv_quoting_rules(landing, branch):
    lines = [
        '1;t;"5,5";"a;""b""";"";;x"y',
        "",
        " ",
        "2;too;few",
        '3;t;5;c;p;r;"never closed',
        "4;t;5;c\rd;p;r;t\r",
    ]
    (branch / "transactions_01032021.txt").write_bytes(
        b"\xef\xbb\xbf" + make_transaction_file(*lines)
    )
    df = landing.read("transactions").rows
    assert to_multiset(
        df, "row_id", "transaction_id", "amount", "card_num", "oper_type", "terminal"
    ) == to_multiset(
        [
            (2, "1", "5,5", 'a;"b"', None, 'x"y'),
            *((row_id, None, None, None, None, None) for row_id in (4, 5, 6)),
            (7, "4", "5", "c\rd", "p", "t"),
        ]
    )


def test_preserves_line_numbers_across_file_splits(spark, branch):
    (branch / "transactions_01032021.txt").write_bytes(
        make_transaction_file(*(make_transaction(i) for i in range(2, 500)))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    df = LandingZone(session, str(branch.parent)).read("transactions").rows
    assert df.rdd.getNumPartitions() > 5
    assert to_multiset(df, "row_id", "bigint(transaction_id)") == to_multiset(
        [(i, i) for i in range(2, 500)]
    )


def test_each_unreadable_workbook_is_reported_by_path(landing, branch):
    valid_workbook = make_workbook([TERMINALS.columns, ["t1", "POS", None, " street "]])
    # The corrupt files are synthetic.
    workbooks_by_day = {
        1: valid_workbook,
        2: b"",
        3: valid_workbook[:100],
        4: make_workbook([TERMINALS.columns[:3]]),
    }
    for day, content in workbooks_by_day.items():
        (branch / f"terminals_0{day}032021.xlsx").write_bytes(content)
    content = landing.read("terminals")
    assert to_multiset(content.rows, "row_id", *TERMINALS.columns) == to_multiset(
        [(2, "t1", "POS", None, " street ")]
    )
    errors_by_key = dict(
        landing.unreadable("terminals", content)
        .select("object_key", "problem")
        .collect()
    )
    assert sorted(errors_by_key) == [
        f"north/terminals_0{day}032021.xlsx" for day in (2, 3, 4)
    ]
    assert "terminal_address" in errors_by_key["north/terminals_04032021.xlsx"]


def test_reads_only_workbooks_for_requested_dates(landing, branch):
    for day in (1, 2):
        (branch / f"terminals_0{day}032021.xlsx").write_bytes(
            make_workbook([TERMINALS.columns, [f"t{day}"]])
        )
    content = landing.read("terminals", [BASE_DATE])
    assert values(content.rows, "terminal_id") == ["t1"]
    assert values(content.files, "object_key") == ["north/terminals_01032021.xlsx"]


def test_checking_one_date_does_not_list_files_for_other_dates(
    landing, branch, monkeypatch
):
    for offset in range(-100, 1):
        write_landing_files(
            branch,
            date_at(offset),
            [make_transaction(offset)],
            leave_out="" if offset else "terminals",
        )
    (branch / "passport_blacklist_01032021.xlsx").write_bytes(b"")
    listed_paths = []
    list_files = folders.listed_files
    monkeypatch.setattr(
        folders,
        "listed_files",
        lambda scan: listed_paths.extend(scan.inputFiles()) or list_files(scan),
    )
    files_df = reduce(
        DataFrame.union,
        (landing.read(feed, [BASE_DATE]).files for feed in DEFAULT_TEMPLATES),
    )
    errors_df = landing.faults(landing.owed([BASE_DATE]), files_df)
    assert to_multiset(errors_df, "feed", "problem") == to_multiset(
        [("terminals", "is missing"), ("passport_blacklist", "is empty")]
    )
    assert sum(branch.parents[1].name in path for path in listed_paths) == 2


def test_many_small_files_are_listed_and_read_by_few_tasks(spark, tmp_path):
    for i in range(600):
        write_landing_files(tmp_path / f"branch {i}", lines=[make_transaction(i)])
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    sc.addJobTag("small files")
    try:
        df = LandingZone(session, str(tmp_path)).read("transactions", [BASE_DATE]).rows
    finally:
        sc.removeJobTag("small files")
    assert values(df, "int(transaction_id)") == list(range(600))
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag("small files")
    status_store = sc._jsc.sc().statusStore()
    assert (
        max(status_store.job(job_id).numCompletedTasks() for job_id in job_ids)
        <= 2 * sc.defaultParallelism
    )
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_expects_files_only_in_non_hidden_directories(spark, tmp_path):
    for name in ("a b+%41", "я", "_hidden", ".hidden"):
        (tmp_path / name).mkdir()
    (tmp_path / "stray.txt").touch()
    assert set(
        values(LandingZone(spark, str(tmp_path)).owed([BASE_DATE]), "folder")
    ) == {"a b+%41/", "я/"}
    assert LandingZone(spark, str(tmp_path / "я")).owed([BASE_DATE]).isEmpty()


def test_readers_handle_overlong_names_and_preserve_object_keys(spark, tmp_path):
    long_name = "ж" * 200
    objects = {
        f"{long_name}/transactions_01032021.txt": make_transaction_file(
            make_transaction(1)
        ),
        f"{long_name}я/{long_name}": b"x",
        f"b/{long_name * 20}": b"",
    }
    restore_objects(
        make_df(spark, "object_key string, file_bytes binary", objects.items()),
        str(tmp_path / "[in]"),
    )
    landing = LandingZone(spark, str(tmp_path / "[in]"))
    assert values(landing.inventory(), "object_key") == sorted(objects)
    assert set(values(landing.owed([BASE_DATE]), "folder")) == {
        "b/",
        f"{long_name}/",
        f"{long_name}я/",
    }
    for batch_dates in (None, [BASE_DATE]):
        assert values(landing.read("transactions", batch_dates).rows, "object_key") == [
            f"{long_name}/transactions_01032021.txt"
        ]


def test_large_objects_are_sent_to_python_in_small_batches(
    spark, tmp_path, monkeypatch
):
    def record_batch_sizes(root, batches):
        for batch in batches:
            (tmp_path / str(batch.nbytes)).touch()
            yield batch.select(["object_key"])

    monkeypatch.setattr(object_export, "write_objects", record_batch_sizes)
    ids_df = spark.newSession().range(20 * spark.sparkContext.defaultParallelism)
    objects_df = ids_df.selectExpr(
        "concat('a/', id) AS object_key",
        "binary(rpad(string(id), 1000000)) AS file_bytes",
    )
    restore_objects(objects_df, str(tmp_path))
    assert max(int(size_marker.name) for size_marker in tmp_path.iterdir()) < 7_000_000


def test_resolves_columns_by_header_name(spark, branch):
    content_by_day = {
        1: '\ufeffterminal;note;oper_result;oper_type;card_num;"amount";transaction_date;transaction_id\n'
        't;"a;b";r;p;c;5;d;1\nt;r;p;c;5;d;2',
        2: "transaction_id;transaction_date;Amount;card_num;oper_type;oper_result;terminal\n3;d;5;c;p;r;t",
        3: make_transaction_file("4;d;6;c;p;r;t").decode(),
    }
    for day, content in content_by_day.items():
        (branch / f"transactions_0{day}032021.txt").write_text(content, "utf-8")
    content = LandingZone(spark, str(branch.parent), by_header=True).read(
        "transactions"
    )
    assert to_multiset(
        content.rows, "transaction_id", "amount", "terminal", "problem"
    ) == to_multiset(
        [
            ("1", "5", "t", None),
            (None, None, None, "does not split into 8 fields"),
            ("4", "6", "t", None),
        ]
    )
    assert values(content.files, "problem") == [None, None, "lacks the column amount"]


def test_read_sheet_handles_missing_cell_references_and_escaped_characters():
    def make_text_cell(value: str) -> str:
        return f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    rows_xml = f'<row>{make_text_cell("a")}{make_text_cell("b")}</row><row><c/>{make_text_cell("x_x000D_y")}</row><row r="9"><c><v>7</v></c></row>'
    assert list(read_sheet(pack_workbook(rows_xml), ["b", "a"])) == [
        (2, [("x\ry", False), None]),
        (9, [None, ("7", True)]),
    ]


def test_supports_custom_file_names_and_flat_layout(spark, branch):
    naming = FeedNaming(
        {**DEFAULT_TEMPLATES, "transactions": "ops ({date}).csv"},
        "%Y-%m-%d",
        per_branch=False,
    )
    for i, file_name in enumerate(
        ["ops (2021-03-01).csv", "ops (2021-03-02).csv", "ops (2021-03-01)xcsv"]
    ):
        (branch / file_name).write_bytes(make_transaction_file(make_transaction(i)))
    df = LandingZone(spark, str(branch), naming).read("transactions", [BASE_DATE]).rows
    assert to_multiset(df, "object_key", "batch_date", "transaction_id") == to_multiset(
        [("ops (2021-03-01).csv", BASE_DATE, "0")]
    )


@pytest.mark.parametrize(
    "settings",
    [{"templates": {"terminals": "terminals.xlsx"}}, {"date_format": "%d%m"}],
)
def test_feed_naming_requires_full_date(settings):
    with pytest.raises(ValueError):
        FeedNaming(**settings)


def test_transform_error_includes_feed_name(spark):
    feeds = {"first": spark.range(1), "second": spark.range(1)}
    assert list(apply_transforms(feeds, {"second": lambda df: df})) == ["second"]
    with pytest.raises(FeedError, match="second"):
        apply_transforms(feeds, {"second": lambda df: df.select("no_such_column")})


def test_rejects_archived_table_with_missing_column(spark, tmp_path):
    make_raw_df(spark, ACCOUNTS, [{}]).drop("valid_to").write.parquet(
        str(tmp_path / "bank_accounts.parquet")
    )
    with pytest.raises(MissingColumnsError, match="valid_to"):
        Deliveries.from_parquet(spark, str(tmp_path)).kept(ACCOUNTS)


def test_read_skips_redundant_branch_globs_and_parses_paths_on_executors(
    landing, branch, monkeypatch
):
    write_landing_files(branch, BASE_DATE, [make_transaction(1)])
    checked_globs, has_match = [], folders.has_match
    monkeypatch.setattr(
        folders,
        "has_match",
        lambda spark, glob: checked_globs.append(glob) or has_match(spark, glob),
    )
    files_df = landing.read("transactions", [BASE_DATE]).files
    assert not [glob for glob in checked_globs if branch.parents[1].name in glob]
    assert (
        "LocalRelation" not in files_df._jdf.queryExecution().optimizedPlan().toString()
    )
    with_missing_date_df = landing.read("transactions", [BASE_DATE, date_at(1)]).files
    assert (
        to_multiset(files_df)
        == to_multiset(with_missing_date_df)
        == to_multiset([("north/transactions_01032021.txt", BASE_DATE, None)])
    )


def test_small_workbooks_are_combined_into_bounded_batches():
    content = make_workbook([["passport"], *([f"p{i}"] for i in range(99))])
    input_batch = pa.RecordBatch.from_pylist(
        [
            dict(object_key=f"b{n}", batch_date=BASE_DATE, content=content)
            for n in range(60)
        ]
    )
    batches = list(decode_together(["passport"], iter([input_batch])))
    assert [len(batch) for batch in batches] == [5000, 1000]
    row_keys = pa.Table.from_batches(batches).select(["object_key", "row_id"])
    assert to_multiset(row_keys) == to_multiset(
        [(f"b{n}", row_id) for n in range(60) for row_id in (0, *range(2, 101))]
    )
