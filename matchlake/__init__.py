"""Spark pipeline that loads ball-by-ball cricket data from raw JSON files into a validated star schema."""

__version__ = "0.1.0"
