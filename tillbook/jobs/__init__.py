"""Batch jobs that keep stored tables up to date. Each can be restarted after an interruption."""
