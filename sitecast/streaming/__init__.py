"""Incremental maintenance of the clean event table and the location-by-year counts,
as Structured Streaming jobs and as a batch upsert."""
