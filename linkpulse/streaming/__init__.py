"""Structured Streaming jobs: ingest, live statistics, archive, tail and the paced replay."""
