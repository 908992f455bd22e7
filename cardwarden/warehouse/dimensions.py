"""Slowly changing dimension (SCD) Type 2 tables."""

from pyspark.sql import DataFrame

from cardwarden.operators.dedupe import first_per_key
from cardwarden.operators.history import (
    build_versions,
    compute_version_changes,
    compare_histories,
)
from cardwarden.operators.lookup import lookup_join
from cardwarden.scratch import materialize, spill
from cardwarden.warehouse.layout import (
    VERSION_PARTITION_EXPR,
    OPEN_PARTITION,
    DimensionSpec,
)
from cardwarden.warehouse.tables import Table


class Dimension:
    """An SCD Type 2 dimension. Input snapshots must have one row per key and `batch_date`."""

    def __init__(self, table: Table, spec: DimensionSpec):
        self.table = table
        self.keys = spec.keys
        self.tracked = spec.tracked

    def versions(self) -> DataFrame:
        """Return all stored versions."""
        return self.table.read().drop("closed_in")

    def open_versions(self) -> DataFrame:
        """Return the versions flagged as open, scanning only the open partition."""
        return (
            self.table.read()
            .filter(f"closed_in = '{OPEN_PARTITION}'")
            .drop("closed_in")
        )

    def current(self) -> DataFrame:
        """Return the open version of each key, picking the latest if manual edits left several open."""
        return first_per_key(
            self.open_versions(), self.keys, ["effective_from DESC", "version_id DESC"]
        )

    def merge(self, snapshots: DataFrame) -> None:
        """Merge snapshots for any number of dates, skipping the write if nothing changed.

        Only `current` versions are ever closed. All other stored rows are preserved, even inconsistent ones.
        """
        changes = spill(
            compute_version_changes(
                self.current(), self._versioned_part(snapshots), self.keys, self.tracked
            )
        )
        closed_versions = changes.filter("version_id IS NOT NULL")
        self._swap(closed_versions, changes, touched=changes)

    def restate(self, late_snapshots: DataFrame, archive: DataFrame) -> DataFrame:
        """Apply late-arriving snapshots that predate stored versions and return the history diff.

        History does not record snapshots that left a version unchanged, so the affected keys are
        rebuilt from `archive`, which must contain every other snapshot applied so far.
        """
        return self.rebuild(late_snapshots, archive.unionByName(late_snapshots))

    def rebuild(self, target_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Rebuild the history of the keys in `target_rows` from `snapshots` and return the history diff."""
        target_keys = spill(target_rows.select(*self.keys).distinct())
        target_snapshots = self._versioned_part(
            lookup_join(snapshots, target_keys, self.keys, "left_semi")
        )
        new_versions = materialize(
            build_versions(target_snapshots, self.keys, self.tracked)
        )
        old_versions = lookup_join(self.versions(), target_keys, self.keys, "left_semi")
        differences = spill(compare_histories(old_versions, new_versions, self.keys))

        join_keys = [*self.keys, "effective_from"]
        obsolete = lookup_join(old_versions, differences, join_keys, "left_semi")
        corrected = lookup_join(new_versions, differences, join_keys, "left_semi")
        self._swap(
            obsolete,
            corrected,
            touched=obsolete.unionByName(corrected, allowMissingColumns=True),
        )
        return differences

    def _versioned_part(self, snapshots: DataFrame) -> DataFrame:
        columns_to_keep = {
            *self.keys,
            *self.tracked,
            "batch_date",
            "effective_from",
            "row_id",
        }
        columns_to_drop = [
            column for column in snapshots.columns if column not in columns_to_keep
        ]
        return snapshots.drop(*columns_to_drop).withColumnRenamed(
            "row_id", "source_row_id"
        )

    def _swap(self, obsolete: DataFrame, added: DataFrame, touched: DataFrame) -> None:
        """Replace `obsolete` versions with `added` in one write, overwriting only the partitions of `touched` rows."""
        partitions = [
            row[0]
            for row in touched.selectExpr(VERSION_PARTITION_EXPR).distinct().collect()
        ]
        if partitions:
            existing = self.table.read()
            existing = existing.filter(existing.closed_in.isin(partitions))
            retained = lookup_join(
                existing,
                obsolete.select("version_id"),
                ["version_id"],
                "left_anti",
                sparse=True,
            )
            merged = retained.unionByName(added, allowMissingColumns=True)
            self.table.replace_partitions(merged, partitions, regroup=False)
