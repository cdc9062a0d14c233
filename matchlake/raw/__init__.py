"""The raw layer: ingest landed files and query the loaded documents."""
