"""Insert new keys and update the listed columns of existing ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns, struct
from cardwarden.operators.guards import require_columns


def collapse_updates(
    df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Collapse each key's rows into one row equivalent to upserting them all in `order`.

    The update columns come from the key's last row, the others from its first.
    """
    value_columns = [column for column in df.columns if column not in keys]
    first_and_last = df.groupBy(*keys).agg(
        *aliased_columns(
            _first=f"min_by({struct(value_columns)}, {struct(order)})",
            _last=f"max_by({struct(update_columns)}, {struct(order)})",
        )
    )
    return first_and_last.selectExpr(
        *keys,
        *(
            f"{'_last' if name in update_columns else '_first'}.{name}"
            for name in value_columns
        ),
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert `source` into `target` and return all rows, with `outcome` 'inserted', 'updated' or 'unchanged'.

    Both inputs must have one row per key, and `target` must have all columns of `source`. An update may
    set a value to null.
    """
    require_columns(source, [*keys, *update_columns], "the incoming rows")
    require_columns(target, source.columns, "the stored rows")
    value_columns = [column for column in source.columns if column not in keys]

    def merge_expr(column: str) -> str:
        keep_target = "_new IS NULL" if column in update_columns else "_old IS NOT NULL"
        return f"IF({keep_target}, _old.{column}, _new.{column}) AS {column}"

    is_unchanged = (
        " AND ".join(f"_old.{column} <=> _new.{column}" for column in update_columns)
        or "true"
    )
    outcome = f"CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL OR {is_unchanged} THEN 'unchanged' ELSE 'updated' END"
    return (
        target.selectExpr(*keys, f"{struct(value_columns)} AS _old")
        .join(
            source.selectExpr(*keys, f"{struct(value_columns)} AS _new"),
            list(keys),
            "full",
        )
        .selectExpr(*keys, *map(merge_expr, value_columns), f"{outcome} AS outcome")
    )
