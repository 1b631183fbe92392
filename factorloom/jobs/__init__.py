"""Batch jobs that write tables: panel builds, panel maintenance and input ingestion."""
