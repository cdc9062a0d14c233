"""Pipelines that write several tables in order and then validate them."""
