"""Tables with one row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.errors import ConstraintError
from cardwarden.functions.sql import is_in
from cardwarden.operators.guards import require_columns
from cardwarden.operators.upsert import upsert
from cardwarden.schemas import Field
from cardwarden.scratch import materialize
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec


class BucketedTable:
    """A table hash-partitioned into buckets by key. An upsert rewrites only the buckets it changes.

    Always open a table with the bucket count it was first written with.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        fields: Sequence[Field],
        keys: Sequence[str],
        buckets: int = 8,
    ):
        self.keys = list(keys)
        self.columns = [field.name for field in fields]
        self._bucket = f"int(pmod(xxhash64({', '.join(keys)}), {buckets}))"
        bucket_field = Field("key_bucket", "int", generated=self._bucket)
        self.table = warehouse.table(
            TableSpec(name, (*fields, bucket_field), partition_by=(bucket_field.name,))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("key_bucket")

    def upsert(self, updates: DataFrame, update_columns: Sequence[str]) -> DataFrame:
        """Insert full rows for new keys and update only `update_columns` for existing keys.

        Returns the `outcome` for every key in the table. Keys must be unique in `updates`; use
        `collapse_updates` to prepare a batch that spans several deliveries.
        """
        require_columns(updates, self.columns, f"the rows for {self.table.spec.name}")
        existing = self.read()
        updates = materialize(updates.to(existing.schema))
        if duplicate := updates.groupBy(*self.keys).count().filter("count > 1").first():
            raise ConstraintError(
                f"The key {tuple(duplicate[:-1])} comes {duplicate[-1]} times in one upsert"
            )
        merged = materialize(upsert(existing, updates, self.keys, update_columns))
        changed_buckets = (
            merged.filter("outcome <> 'unchanged'").selectExpr(self._bucket).distinct()
        )
        if buckets := [row[0] for row in changed_buckets.collect()]:
            self.table.replace_partitions(
                merged.filter(is_in(self._bucket, buckets)), buckets
            )
        return merged.select(*self.keys, "outcome")
