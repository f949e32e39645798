"""Batch jobs: the daily run, backfills, reruns, exports and history tables."""
