"""Data quality checks and audits that flag rows for manual review."""
