"""Whole jobs: the daily run, date-range backfills, resumable and incremental refreshes."""
