"""JSON parsing and serialization."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldtally.sources import payloads

cloudpickle.register_pickle_by_value(payloads)

# Parsed Python objects use far more memory than the raw JSON, so limit how much a worker parses at a time.
_PARSE_BATCH_BYTES = 1024 * 1024


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(content.cast("string"))


def parse_document_column(payload: Column | str) -> Column:
    """Apply `payloads.parse_document` to a binary column. All processing after this parse stays in the JVM."""
    return _apply_payload_parser(
        payloads.parse_document, payloads.DOCUMENT_SCHEMA, payload
    )


def parse_members_column(payload: Column | str) -> Column:
    """Apply `payloads.parse_members` to a binary column."""
    return _apply_payload_parser(
        payloads.parse_members, payloads.MEMBERS_SCHEMA, payload
    )


def field_text(element: str, name: str) -> Column:
    """Return a parsed element's field as text: strings unquoted, JSON null as null, other values as compact JSON."""
    return F.col(element)["texts"][name]


def ascii_json_list(texts: Column | str) -> Column:
    """Serialize a string array to JSON with `", "` separators, escaping characters outside printable ASCII."""
    return F.concat(
        F.lit("["),
        F.array_join(F.transform(texts, _ascii_json_string), ", "),
        F.lit("]"),
    )


def _apply_payload_parser(
    parse: Callable[[bytes | None], object], result_type: str, payload: Column | str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in payloads.chunk_by_size(
                (value.as_py() for value in batch), _PARSE_BATCH_BYTES
            ):
                yield pa.array(list(map(parse, chunk)), arrow_type)

    return F.arrow_udf(parse_batches, result_type)(payload)


def _ascii_json_string(text: Column) -> Column:
    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    escaped = F.array_join(F.transform(characters, _ascii_json_character), "")
    return F.concat(
        F.lit('"'),
        F.when(text.rlike(r'[^ -~]|["\\]'), escaped).otherwise(text),
        F.lit('"'),
    )


def _ascii_json_character(character: Column) -> Column:
    short_escape_chars = '"\\\b\f\n\r\t'
    code_units = F.lower(F.hex(F.encode(character, "UTF-16BE")))
    return (
        F.when(
            character.isin(*short_escape_chars),
            F.concat(
                F.lit("\\"), F.translate(character, short_escape_chars, '"\\bfnrt')
            ),
        )
        .when(character.between(" ", "~"), character)
        .otherwise(F.regexp_replace(code_units, "(.{4})", r"\\u$1"))
    )
