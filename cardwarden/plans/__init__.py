"""End-to-end jobs run by a scheduler: the daily load, backfills and incremental refreshes."""
