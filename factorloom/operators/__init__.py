"""Generic DataFrame operators for panel data, with no stock or financial statement logic."""
