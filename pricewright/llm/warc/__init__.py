"""Web archives: WARC 1.1 files with deduplicated payloads and a two-level index for URL lookups."""
