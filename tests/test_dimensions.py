from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from cardwarden.errors import MissingColumnsError
from cardwarden.quality.dimension_health import (
    audit_versions,
    removed_versions_table,
    repair_dimension,
)
from cardwarden.schemas import Field
from cardwarden.warehouse.layout import DimensionSpec
from tests.support import (
    timestamp_at,
    to_multiset,
    data_files,
    date_at,
    make_df,
    values,
)

PLACES_SPEC = DimensionSpec(
    "dim_places", (Field("key"),), (Field("city", max_length=5),)
)
OPEN_END_DATE = datetime(2300, 12, 31).date()


@pytest.fixture
def places(warehouse):
    return warehouse.dimension(PLACES_SPEC)


@pytest.fixture
def snapshots(spark):
    return lambda *rows: make_df(
        spark,
        "key string, city string, batch_date date",
        [(key, city, date_at(offset)) for key, city, offset in rows],
    )


def collect_history(dimension):
    return to_multiset(
        dimension.versions(),
        "key",
        "city",
        "date(effective_from)",
        "date(effective_to)",
        "deleted_flg",
    )


@pytest.mark.parametrize("runs", [[[0, 1, 2, 3]], [[0], [1], [2, 3]]])
def test_reverted_change_creates_three_versions(places, snapshots, runs):
    rows = [
        ("k", "A", 0),
        ("k", None, 1),
        ("k", None, 2),
        ("k", "A", 3),
        ("gone", "", 0),
    ]
    for day_offsets in runs:
        places.merge(snapshots(*(row for row in rows if row[2] in day_offsets)))
    assert collect_history(places) == to_multiset(
        [
            ("k", "A", date_at(0), date_at(1), 1),
            ("k", None, date_at(1), date_at(3), 1),
            ("k", "A", date_at(3), OPEN_END_DATE, 0),
        ]
        + [("gone", "", date_at(0), OPEN_END_DATE, 0)]
    )
    assert audit_versions(places.versions(), places.keys).isEmpty()


def test_replayed_and_failed_merges_do_not_modify_files(places, snapshots):
    snapshots_df = snapshots(("k", "A", 0), ("k", "B", 1))
    places.merge(snapshots_df)
    files_before = data_files(places.table.path)
    places.merge(snapshots_df)
    with pytest.raises(MissingColumnsError, match="city"):
        places.merge(snapshots_df.drop("city"))
    with pytest.raises(PySparkException):
        places.merge(snapshots(("k", "C", 2), ("new", "far too long", 2)))
    assert data_files(places.table.path) == files_before


def test_merge_does_not_rewrite_earlier_month_partitions(places, snapshots):
    places.merge(snapshots(("k", "A", 0), ("k", "B", 1)))
    march_files = data_files(f"{places.table.path}/closed_in=2021-03")
    places.merge(snapshots(("k", "C", 40)))
    assert (
        march_files
        and data_files(f"{places.table.path}/closed_in=2021-03") == march_files
    )


def test_merge_uses_effective_from_provided_by_snapshot(spark, places):
    places.merge(
        make_df(
            spark,
            "key string, city string, effective_from timestamp_ntz",
            [("k", "A", timestamp_at(5))],
        )
    )
    assert values(places.current(), "effective_from") == [timestamp_at(5)]


def test_late_arriving_snapshot_restates_history(places, snapshots):
    archive_df = snapshots(
        ("blip", "A", 0),
        ("blip", "A", 2),
        ("early", "A", 0),
        ("early", "B", 2),
        ("other", "A", 0),
    )
    places.merge(archive_df)
    places.restate(snapshots(("blip", "B", 1), ("early", "B", 1)), archive_df)
    assert collect_history(places) == to_multiset(
        [
            ("blip", "A", date_at(0), date_at(1), 1),
            ("blip", "B", date_at(1), date_at(2), 1),
            ("blip", "A", date_at(2), OPEN_END_DATE, 0),
        ]
        + [
            ("early", "A", date_at(0), date_at(1), 1),
            ("early", "B", date_at(1), OPEN_END_DATE, 0),
            ("other", "A", date_at(0), OPEN_END_DATE, 0),
        ]
    )


def test_repair_passes_audit_is_idempotent_and_archives_removed_versions(
    spark, warehouse, places
):
    corrupt_rows = [
        ("1", "A", timestamp_at(0)),
        ("2", "A", timestamp_at(1)),
        ("3", "C", timestamp_at(2)),
        ("4", "B", timestamp_at(2)),
        ("5", "D", None),
    ]
    corrupt_df = make_df(
        spark,
        "version_id string, city string, effective_from timestamp_ntz",
        corrupt_rows,
    )
    places.table.append(corrupt_df.selectExpr("*", "'k' AS key"))
    assert values(places.current(), "version_id") == ["4"]
    for _ in range(2):
        repair_dimension(warehouse, PLACES_SPEC)
        assert values(places.versions(), "version_id") == ["1", "4"]
        assert values(
            warehouse.table(removed_versions_table(PLACES_SPEC)).read(), "version_id"
        ) == ["2", "3", "5"]
    assert audit_versions(places.versions(), places.keys).isEmpty()
