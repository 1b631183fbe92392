"""Column expressions: arithmetic, dates, text parsing and the characteristic formulas."""
