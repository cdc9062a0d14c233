"""Scorecards, records and summaries computed from the clean tables."""
