"""Cross-sectional research on the panel: sorts, factor returns, regressions and event studies."""
