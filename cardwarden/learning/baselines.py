"""Unsupervised baseline model for expected transaction amounts."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.operators.lookup import lookup_join
from cardwarden.records import Records
from cardwarden.scratch import spill

# Factors in fitting order, each with its smoothing weight: the transaction count at which a level's
# mean has the same weight as the zero-effect prior. Each group (transaction context, then client and
# card) has far fewer distinct combinations than there are transactions.
FACTOR_GROUPS = (
    {"oper_type": 5, "hour": 100, "terminal_id": 500},
    {"client_id": 1, "card_num": 20},
)


def build_amount_examples(records: Records) -> DataFrame:
    """Return the `log_amount`, day and factors of each transaction with a positive amount."""
    positive_df = records.operations.filter("amount > 0").selectExpr(
        "transaction_id",
        "transaction_day",
        "ln(double(amount)) AS log_amount",
        "oper_type",
        "card_num",
        "terminal_id",
        "hour(transaction_date) AS hour",
    )
    return lookup_join(
        positive_df,
        records.holders.select("card_num", "client_id"),
        ["card_num"],
        "left",
        records.traffic,
    )


@dataclass(frozen=True)
class AmountBaseline:
    """Additive model of a global mean and per-factor effects. Effects are DataFrames, as there is one per card."""

    mean: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, examples_df: DataFrame) -> "AmountBaseline":
        """Fit each factor to the residuals of the previous ones, shrinking rare levels towards zero.

        The examples are aggregated once per factor group. Within a group, residuals are updated on
        these aggregates from one factor to the next.
        """
        mean = examples_df.selectExpr("coalesce(avg(log_amount), 0)").first()[0]
        effects = {}
        for factors in FACTOR_GROUPS:
            grouped_residuals = (
                cls(mean, effects).predict(examples_df).groupBy(*factors)
            )
            totals_df = spilled_df = spill(
                grouped_residuals.agg(
                    *aliased_columns(size="count(*)", residual="sum(surprise)")
                )
            )
            for prev_factor, factor in pairwise([None, *factors]):
                if prev_factor:
                    totals_df = lookup_join(
                        totals_df,
                        effects[prev_factor],
                        [prev_factor],
                        "left",
                        like=spilled_df,
                    )
                    totals_df = totals_df.selectExpr(
                        *factors,
                        "size",
                        "residual - size * coalesce(effect, 0) AS residual",
                    )
                levels = totals_df.filter(f"{factor} IS NOT NULL").groupBy(factor)
                effects[factor] = spill(
                    levels.agg(
                        *aliased_columns(
                            effect=f"sum(residual) / (sum(size) + {factors[factor]})"
                        )
                    )
                )
        return cls(mean, effects)

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add `expected_log_amount` and the residual `surprise`. Unseen levels have zero effect."""
        predictions_df = examples_df.selectExpr(
            "*", f"{self.mean!r}D AS expected_log_amount"
        )
        for factor, effect_df in self.effects.items():
            predictions_df = lookup_join(
                predictions_df, effect_df, [factor], "left", like=examples_df
            ).selectExpr(
                *examples_df.columns,
                "expected_log_amount + coalesce(effect, 0) AS expected_log_amount",
            )
        return predictions_df.selectExpr(
            "*", "log_amount - expected_log_amount AS surprise"
        )
