"""Structured Streaming jobs over the event logs: intraday windows, live day
totals and validated ingestion, each resumable from its checkpoint."""
