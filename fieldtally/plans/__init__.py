"""Batch jobs. Each job reads from a warehouse, commits its results atomically and is safe to rerun."""
