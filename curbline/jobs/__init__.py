"""Batch jobs that write persistent output: tables, CSV files, caches and merged feeds."""
