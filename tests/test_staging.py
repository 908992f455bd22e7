import pytest

from cardwarden.errors import ConstraintError, FeedError
from cardwarden.schemas import (
    ACCOUNTS,
    BANK_TABLES,
    CARDS,
    CLIENTS,
    FEED_TABLES,
    TRANSACTIONS,
)
from cardwarden.sources.deliveries import Deliveries
from cardwarden.sources.landing import LandingZone
from cardwarden.warehouse.layout import FILE_FAULTS, QUARANTINE
from cardwarden.warehouse.staging import StagingLoader
from tests.support import (
    BASE_DATE,
    to_multiset,
    make_raw_df,
    write_landing_files,
    make_transaction,
    values,
)


@pytest.fixture
def stage_feeds(spark, warehouse, tmp_path):
    def stage(strict: bool = False):
        return StagingLoader(warehouse, [BASE_DATE], strict).stage_feeds(
            LandingZone(spark, str(tmp_path / "in"))
        )

    return stage


def test_row_and_file_errors_are_recorded_and_cleared_after_correction(
    warehouse, stage_feeds, tmp_path
):
    write_landing_files(
        tmp_path / "in" / "east",
        lines=[
            make_transaction(1),
            make_transaction(2, amount="?", card=""),
            make_transaction(1, amount="9"),
        ],
    )
    write_landing_files(
        tmp_path / "in" / "west", lines=[make_transaction(3)], leave_out="terminals"
    )
    stage_feeds()
    assert to_multiset(
        warehouse.staged(TRANSACTIONS), "transaction_id", "amount", "terminal_id"
    ) == to_multiset([(1, 100, "t1")])
    quarantine_df = warehouse.table(QUARANTINE).read()
    assert to_multiset(quarantine_df, "row_id", "reason", "faults") == to_multiset(
        [
            (3, "invalid", "amount bad_format, card_num missing"),
            (4, "duplicate_key", None),
        ]
    )
    assert "2;2021-03-01 12:00:00;?;;PAYMENT;SUCCESS;t1" in values(
        quarantine_df, "raw_text"
    )
    assert to_multiset(warehouse.table(FILE_FAULTS).read()) == to_multiset(
        [("terminals", "west/terminals_01032021.xlsx", "is missing", BASE_DATE)]
    )

    write_landing_files(tmp_path / "in" / "east", lines=[make_transaction(2)])
    write_landing_files(tmp_path / "in" / "west", lines=[make_transaction(3)])
    stage_feeds(strict=True)
    assert values(warehouse.staged(TRANSACTIONS), "transaction_id") == [2, 3]
    assert (
        warehouse.table(QUARANTINE).read().isEmpty()
        and warehouse.table(FILE_FAULTS).read().isEmpty()
    )


@pytest.mark.parametrize(
    "files, error, message",
    [
        (
            {"leave_out": "passport"},
            FeedError,
            "passport_blacklist file .*east/passport_blacklist_01032021.xlsx",
        ),
        (
            {"lines": [make_transaction(1), make_transaction(1)]},
            ConstraintError,
            "Row 3 of east/transactions_01032021.txt",
        ),
    ],
)
def test_strict_load_error_identifies_failing_file_or_row(
    warehouse, stage_feeds, tmp_path, files, error, message
):
    write_landing_files(tmp_path / "in" / "east", **files)
    with pytest.raises(error, match=message):
        stage_feeds(strict=True)
    assert all(warehouse.staged(spec).isEmpty() for spec in FEED_TABLES)


def test_bank_constraints_quarantine_rows_or_fail_and_clear_staging_when_strict(
    spark, warehouse
):
    passports = [" p1", "p1\t", None, None]
    tables = {
        CLIENTS: [
            {"client_id": f"k{i}", "passport_num": passport}
            for i, passport in enumerate(passports)
        ],
        ACCOUNTS: [{"account": "a1", "client": "unknown"}],
        CARDS: [
            {"card_num": "c1 ", "account": "a1"},
            {"card_num": "c2", "account": "unknown"},
        ],
    }
    deliveries = Deliveries.of(
        {spec: make_raw_df(spark, spec, rows) for spec, rows in tables.items()}
    )
    StagingLoader(warehouse, [BASE_DATE]).stage_bank_extract(deliveries)
    assert [values(warehouse.staged(spec), spec.key) for spec in BANK_TABLES] == [
        ["k0", "k2", "k3"],
        ["a1"],
        ["c1"],
    ]
    assert values(warehouse.table(QUARANTINE).read(), "reason") == [
        "duplicate_passport",
        "unknown_account",
    ]

    with pytest.raises(ConstraintError):
        StagingLoader(warehouse, [BASE_DATE], strict=True).stage_bank_extract(
            deliveries
        )
    assert all(warehouse.staged(spec).isEmpty() for spec in BANK_TABLES)
