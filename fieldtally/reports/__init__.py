"""Reporting tables, the star schema built on them, and dashboard measures and cards."""
