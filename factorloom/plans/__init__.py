"""Transformations from the vendor tables to the daily panel, orchestrated by ``PanelFlow``."""
