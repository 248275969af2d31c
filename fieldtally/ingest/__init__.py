"""Transformations from delivered payloads and files to table rows. This package performs no writes."""
