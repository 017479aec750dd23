"""Structured Streaming jobs over the loan feed: ingest, current state, labels and scores."""
