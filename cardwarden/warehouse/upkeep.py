"""Fact table maintenance: archive old partitions and compact the small files left by daily loads.

Archived transactions are excluded from reports, but loads still deduplicate against their ids. Every
step is idempotent, so an interrupted run can simply be restarted.
"""

import math
from datetime import date

from cardwarden.concurrency import map_concurrently
from cardwarden.functions.sql import literal, is_in
from cardwarden.warehouse.facts import get_fact_tables
from cardwarden.warehouse.store import Warehouse
from cardwarden.warehouse.tables import Table

TARGET_FILE_BYTES = 256 << 20


def run_maintenance(
    warehouse: Warehouse, cutoff_date: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Archive transactions dated before `cutoff_date`, then compact the live and archive tables."""
    archive_old_transactions(warehouse, cutoff_date)
    for table in get_fact_tables(warehouse):
        compact(table, target_file_bytes)


def archive_old_transactions(warehouse: Warehouse, cutoff_date: date) -> None:
    """Copy old rows to the archive, skipping any already there, and only then delete them from the live table."""
    live_table, archive_table = get_fact_tables(warehouse)
    expired_df = live_table.read().filter(f"transaction_day < {literal(cutoff_date)}")
    if days := [
        row[0] for row in expired_df.select("transaction_day").distinct().collect()
    ]:
        archived_df = archive_table.read().filter(is_in("transaction_day", days))
        if archived_df.isEmpty():
            # The live files are already partitioned by day, so no repartition is needed.
            archive_table.append(expired_df, regroup=False)
        else:
            archive_table.append(
                expired_df.join(archived_df, "transaction_id", "left_anti")
            )
        live_table.replace_partitions(expired_df.limit(0), days, regroup=False)


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite daily partitions that have too many files for their size. No other partition is read or written."""
    target_file_counts = {}
    for day, sizes in table.file_sizes().items():
        if len(sizes) > (num_files := math.ceil(sum(sizes) / target_file_bytes)):
            target_file_counts[date.fromisoformat(day)] = num_files
    df = table.read()

    def compact_partition(day: date) -> None:
        day_df = df.filter(f"transaction_day = {literal(day)}")
        compacted_df = (
            day_df.coalesce(1)
            if target_file_counts[day] == 1
            else day_df.repartitionByRange(target_file_counts[day], "transaction_id")
        )
        table.replace_partitions(compacted_df, [day], regroup=False)

    map_concurrently(table.spark, target_file_counts, compact_partition)
