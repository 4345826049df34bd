"""Batch jobs that keep stored tables up to date. Each can be safely interrupted and restarted."""
