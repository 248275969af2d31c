"""Spark jobs for fieldwork operations: load questionnaires, check their quality and report on progress."""

__version__ = "0.2.0"
