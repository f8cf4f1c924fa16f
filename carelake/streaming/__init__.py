"""Structured Streaming jobs: latest record per account, running infection sums, diagnosis position counts."""
