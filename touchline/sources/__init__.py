"""Readers and writers: source tables, CSV interchange, fetching, file markers."""
