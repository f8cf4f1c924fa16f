"""Readers and writers: delivery lines, legacy records, delimited files, report tables."""
