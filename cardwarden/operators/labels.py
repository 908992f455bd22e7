"""Label rows by the conditions they match or by how they differ between two DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cardwarden.functions.sql import literal, aliased_columns


def explode_labels(
    df: DataFrame, conditions: Mapping[str, str], label_column: str
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in `label_column`."""
    labels_sql = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return (
        df.filter(" OR ".join(f"({condition})" for condition in conditions.values()))
        .selectExpr("*", f"explode(array({labels_sql})) AS {label_column}")
        .filter(f"{label_column} IS NOT NULL")
    )


def symmetric_diff(
    old_df: DataFrame, new_df: DataFrame, came: str, went: str
) -> DataFrame:
    """Return the null-safe symmetric difference of two sets of distinct rows, labelled in `change_type`."""
    change_type_expr = (
        f"CASE sum(_sign) WHEN 1 THEN {literal(came)} WHEN -1 THEN {literal(went)} END"
    )
    return (
        new_df.selectExpr("*", "1 AS _sign")
        .unionByName(old_df.selectExpr("*", "-1 AS _sign"))
        .groupBy(*new_df.columns)
        .agg(*aliased_columns(change_type=change_type_expr))
        .filter("change_type IS NOT NULL")
    )
