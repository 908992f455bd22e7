"""Fixed-size Bloom filter for ruling out 64-bit hashes that are not in a table.

The filter is only an optimisation: candidates are verified by an exact join. It saturates and filters
nothing out if the table has many more hashes than the filter has bits.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardwarden.functions.sql import aliased_columns

# Number of 64-bit cells in the filter (4 MB), which bounds the data broadcast or collected.
BLOOM_FILTER_CELLS = 1 << 19


def build_bloom_filter(df: DataFrame, hash_expr: str) -> DataFrame:
    """Build a Bloom filter over `hash_expr`, returning the `bits` of each non-empty `cell`."""
    positions_df = df.selectExpr(
        f"{_cell_index_expr(hash_expr)} AS cell", f"{_bit_mask_expr(hash_expr)} AS bit"
    )
    return positions_df.groupBy("cell").agg(*aliased_columns(bits="bit_or(bit)"))


def split_by_bloom_filter(
    df: DataFrame, hash_expr: str, bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, without shuffling either."""
    cell_col = unique_column_name(df, "cell")
    bits_col = unique_column_name(df, "bits")
    joined_df = df.join(
        broadcast(bloom_df.toDF(cell_col, bits_col)),
        expr(f"{cell_col} = {_cell_index_expr(hash_expr)}"),
        "left",
    )
    match_expr = f"(coalesce({bits_col}, 0) & {_bit_mask_expr(hash_expr)}) <> 0"
    return joined_df.filter(match_expr).drop(cell_col, bits_col), joined_df.filter(
        f"NOT {match_expr}"
    ).drop(cell_col, bits_col)


def collect_bloom_filter(bloom_df: DataFrame) -> np.ndarray:
    """Collect the filter into a dense array for use with `might_contain` on executors."""
    sparse_cells = bloom_df.toArrow()
    cells = np.zeros(BLOOM_FILTER_CELLS, np.int64)
    cells[sparse_cells["cell"].to_numpy()] = sparse_cells["bits"].to_numpy()
    return cells


def might_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (cells[(hashes >> 6) & (BLOOM_FILTER_CELLS - 1)] >> (hashes & 63)) & 1 == 1


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _cell_index_expr(hash_expr: str) -> str:
    return f"(shiftright({hash_expr}, 6) & {BLOOM_FILTER_CELLS - 1})"


def _bit_mask_expr(hash_expr: str) -> str:
    return f"shiftleft(1L, int({hash_expr} & 63))"
