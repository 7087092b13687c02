"""Structured Streaming jobs: deduplicating ingest, hourly funnel, ad rates, segment tagging."""
