"""Structured Streaming versions of the crawl ingest and the warehouse upserts."""
