"""String cleaning, identifier sanitization and masking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_FOLDER_NAME_LENGTH = 120


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return F.col(quote_identifier(name))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def extract_digits(text: Column | str) -> Column:
    """Extract the digits 0-9, returning null if there are none."""
    return empty_to_null(F.regexp_replace(text, "[^0-9]+", ""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def safe_name(text: Column | str) -> Column:
    """Sanitize a table or column name by replacing every character except ASCII letters and digits with `_`."""
    return F.regexp_replace(text, "[^A-Za-z0-9_]", "_")


def folder_name(text: Column | str) -> Column:
    """Build a filesystem-safe folder name. Different inputs may collide."""
    return F.when(
        F.length(text).between(1, _MAX_FOLDER_NAME_LENGTH), safe_name(text)
    ).otherwise(F.md5(text))


def identifier(text: Column | str) -> Column:
    """Convert text to a snake_case identifier: `Acme & Co.` becomes `acme_co`."""
    return F.lower(F.btrim(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.lit("_")))


def title_case(text: Column | str) -> Column:
    """Capitalise each word. Unlike `initcap`, this also treats hyphens and apostrophes as word boundaries."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0)
    capitalised = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")


def mask(text: Column | str, hide_up_to: int = 4) -> Column:
    """Mask all but the first three and last two characters. Strings up to length `hide_up_to` are fully masked."""
    length, mask_char = F.length(text), F.lit("*")
    middle = F.repeat(mask_char, F.greatest(length - 5, F.lit(1)))
    return F.when(length <= hide_up_to, F.repeat(mask_char, length)).otherwise(
        F.concat(F.substring(text, 1, 3), middle, F.substring(text, -2, 2))
    )


def surrogate_key(*values: Column | str, null_text: str = "") -> Column:
    """Build a deterministic surrogate key: the MD5 of the values cast to strings and joined by `-`."""
    columns = (named(value) if isinstance(value, str) else value for value in values)
    return F.md5(
        F.concat_ws(
            "-",
            *(
                F.coalesce(column.cast("string"), F.lit(null_text))
                for column in columns
            ),
        )
    )


def map_text_values(text: Column | str, mapping: Mapping[str, str | int]) -> Column:
    """Look up the text in a small static mapping, returning null if the key is missing."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.try_element_at(lookup_map, text)


def name_value_pairs(names: Column | str, values: Column | str) -> Column:
    """Zip two parallel arrays into `name=value` strings, preserving order and skipping null values."""
    return F.array_compact(
        F.zip_with(names, values, lambda name, value: F.concat(name, F.lit("="), value))
    )
