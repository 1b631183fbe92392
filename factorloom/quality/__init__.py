"""Data quality checks on raw inputs and audits of how the pipeline's rules affect them."""
