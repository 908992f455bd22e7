"""Table constraints beyond nullability and length: allowed values and uniqueness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwarden.functions.sql import is_in
from cardwarden.operators.dedupe import flag_duplicates
from cardwarden.operators.lookup import lookup_join
from cardwarden.schemas import Field

NOT_ALLOWED = "not_allowed"
ALREADY_STORED = "already_stored"
REPEATED = "repeated"


def with_violation(
    df: DataFrame,
    existing_df: DataFrame,
    fields: Sequence[Field],
    order_by: Sequence[str],
) -> DataFrame:
    """Add `violation`: the `column_name` and `kind` of the first constraint a new row violates, or null.

    Nulls pass. Existing rows are not validated, so bad legacy data does not block a load. If otherwise
    valid new rows share a value in a unique column, only the first by `order_by` passes.
    """
    fields = [field for field in fields if field.name in df.columns]
    validated_df = df.selectExpr(
        "*", "CAST(NULL AS struct<column_name:string,kind:string>) AS violation"
    )

    def flag_violation(
        input_df: DataFrame, field: Field, kind: str, condition: str
    ) -> DataFrame:
        violation_expr = f"IF({condition}, struct('{field.name}' AS column_name, '{kind}' AS kind), NULL)"
        return input_df.selectExpr(
            *df.columns, f"coalesce(violation, {violation_expr}) AS violation"
        )

    for field in (field for field in fields if field.allowed):
        validated_df = flag_violation(
            validated_df, field, NOT_ALLOWED, f"NOT {is_in(field.name, field.allowed)}"
        )
    for field in (field for field in fields if field.unique):
        existing_keys_df = existing_df.selectExpr(
            field.name, "true AS is_taken"
        ).distinct()
        validated_df = flag_violation(
            lookup_join(validated_df, existing_keys_df, [field.name], "left", like=df),
            field,
            ALREADY_STORED,
            "is_taken",
        )
        validated_df = flag_violation(
            flag_duplicates(validated_df, [field.name], order_by, "violation IS NULL"),
            field,
            REPEATED,
            "is_repeat",
        )
    return validated_df
