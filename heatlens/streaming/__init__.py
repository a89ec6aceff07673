"""Structured Streaming jobs: stateful heat scoring, the upsert job, ingest
notices, de-duplication of re-sent messages and per-hour file output."""
