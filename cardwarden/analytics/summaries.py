"""Compact, mergeable summaries of large tables: HyperLogLog sketches, quantiles, heavy hitters and Bloom filters."""

from pyspark.sql import DataFrame

from cardwarden.functions.sql import aliased_columns
from cardwarden.operators.bloom import build_bloom_filter, apply_bloom_filter
from cardwarden.records import Records
from cardwarden.rules.cities import with_city
from cardwarden.schemas import IS_SUCCESS, Field
from cardwarden.scratch import materialize
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import TableSpec

# 2^13 HyperLogLog registers: at most 8 KB per sketch, for a standard error of 1.1%.
SKETCH_LG_CONFIG_K = 13

# Limits the relative rank error of each quantile to 1 / 2,000.
QUANTILE_ACCURACY = 2000

CARD_SKETCHES = TableSpec(
    "active_card_sketches",
    (
        Field("terminal_city"),
        Field("transaction_day", "date"),
        Field("operation_count", "bigint"),
        Field("cards", "binary"),
    ),
)
BLACKLIST_BLOOM_FILTER = TableSpec(
    "blacklist_digest", (Field("block", "bigint"), Field("words", "array<bigint>"))
)


def store_card_sketches(warehouse: Warehouse, records: Records) -> None:
    """Store one HyperLogLog sketch of the distinct cards used per city and day."""
    operations_df = records.operations.select(
        "transaction_id", "transaction_day", "card_num", "terminal_id"
    )
    visits_df = with_city(operations_df, records)
    sketch_expr = f"hll_sketch_agg(xxhash64(card_num), {SKETCH_LG_CONFIG_K})"
    sketches_df = visits_df.groupBy("terminal_city", "transaction_day").agg(
        *aliased_columns(operation_count="count(*)", cards=sketch_expr)
    )
    warehouse.table(CARD_SKETCHES).replace(sketches_df)


def estimate_active_cards(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct cards per city and day from the stored sketches alone. City totals have a null day."""
    city_col = "terminal_city"
    day_col = "transaction_day"
    agg_exprs = aliased_columns(
        operation_count="sum(operation_count)",
        active_cards="hll_sketch_estimate(hll_union_agg(cards))",
    )
    return (
        warehouse.table(CARD_SKETCHES)
        .read()
        .groupingSets([[city_col, day_col], [city_col]], city_col, day_col)
        .agg(*agg_exprs)
    )


def estimate_amount_quantiles(
    operations_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount quantiles by operation type and outcome, using integer cents so each is an observed amount."""
    probabilities_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantile_cents_expr = f"approx_percentile(bigint(amount * 100), array({probabilities_sql}), {QUANTILE_ACCURACY})"
    grouped = operations_df.groupBy(
        "oper_type", *aliased_columns(is_success=IS_SUCCESS)
    )
    quantile_exprs = (
        f"CAST(cents[{index}] * 0.01BD AS decimal(12,2)) AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return grouped.agg(
        *aliased_columns(operation_count="count(*)", cents=quantile_cents_expr)
    ).selectExpr("* EXCEPT (cents)", *quantile_exprs)


def find_failure_heavy_hitters(
    transactions_df: DataFrame, threshold_denominator: int = 500
) -> DataFrame:
    """Find cards and terminals that account for more than 1 / `threshold_denominator` of failed transaction rows.

    Failures are a small part of the feed and are partially aggregated before the shuffle, so exact counts
    cost no more than a sketch, which would need a second pass.
    """
    counts_df = materialize(
        transactions_df.filter(f"NOT {IS_SUCCESS}")
        .selectExpr(
            "stack(3, 'card', card_num, 'terminal', terminal_id, 'all', '') AS (key_type, key_value)"
        )
        .groupBy("key_type", "key_value")
        .agg(*aliased_columns(failure_count="count(*)"))
    )
    total_row = counts_df.filter("key_type = 'all'").first()
    return counts_df.filter(
        f"key_type <> 'all' AND failure_count * {threshold_denominator} > {total_row.failure_count if total_row else 0}"
    )


def store_blacklist_bloom_filter(warehouse: Warehouse, blacklist_df: DataFrame) -> None:
    """Store a Bloom filter of the blacklisted passports. It contains no plaintext passport numbers."""
    warehouse.table(BLACKLIST_BLOOM_FILTER).replace(
        build_bloom_filter(blacklist_df, "passport")
    )


def screen_against_bloom_filter(
    warehouse: Warehouse, clients_df: DataFrame
) -> DataFrame:
    """Return all blacklisted clients, plus rare false positives, using only the stored Bloom filter."""
    passports_df = clients_df.selectExpr("client_id", "passport_num AS passport")
    return apply_bloom_filter(
        passports_df, "passport", warehouse.table(BLACKLIST_BLOOM_FILTER).read()
    )
