"""Readers and writers for input tables, saved pages, history tables, SQL databases and the quarantine."""
