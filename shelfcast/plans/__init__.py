"""Batch jobs that persist their results: the staged pipeline, backfills and incremental merges."""
