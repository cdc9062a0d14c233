"""Web archives in the WARC format (ISO 28500), and the metadata and plain-text records derived from them."""
