"""Batch jobs over whole tables: the detector, backfills and table-level queries."""
