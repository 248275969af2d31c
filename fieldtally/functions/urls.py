"""Parsing of device URLs, which often lack the scheme that `parse_url` requires. Values are not URL-decoded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_http_scheme(url: Column | str) -> Column:
    return F.replace(F.replace(url, F.lit("http://")), F.lit("https://"))


def url_host(url: Column | str) -> Column:
    """Extract the host, including the port if present."""
    without_scheme = _strip_http_scheme(F.replace(url, F.lit("android-app://")))
    return F.substring_index(F.substring_index(without_scheme, "/", 1), "?", 1)


def url_path(url: Column | str) -> Column:
    """Extract the path without its leading slash or query string. A bare name like `photo.jpg` is returned as is."""
    without_scheme = _strip_http_scheme(url)
    slash_pos = F.instr(without_scheme, "/")
    return (
        F.when(
            slash_pos > 0,
            F.substring_index(F.substr(without_scheme, slash_pos + 1), "?", 1),
        )
        .when(without_scheme.contains("?"), "")
        .otherwise(without_scheme)
    )


def url_parameter(url: Column | str, name: str) -> Column:
    """Extract the value after the first `name=`, returning null if it is missing or empty."""
    after_name = F.split_part(url, F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.substring_index(after_name, "&", 1), F.lit(""))
