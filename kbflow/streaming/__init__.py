"""Structured Streaming jobs: relays, running counts, windows and indexing.

Every job takes its source as a streaming DataFrame, keeps progress in a
checkpoint folder, and resumes from it after a stop.  Aggregations that
must keep late rows run in update mode and append each micro-batch's
changed rows to a changelog; readers take the latest row per key.
"""
