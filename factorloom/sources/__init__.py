"""Vendor data ingestion and table persistence on shared storage."""
