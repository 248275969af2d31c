"""Strict parsing of individual JSON payloads on executors.

Spark's built-in parsers are unsuitable: they ignore content after the first value, reject large documents and long
strings, reformat numbers and reorder members, whereas answers must be stored exactly as they were sent.

This module is pickled by value for executors, so it must not import anything from this package.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from json.encoder import encode_basestring
from typing import TypeVar

T = TypeVar("T")

KEY_FIELD = "KEY"

DOCUMENT_SCHEMA = (
    "kind string, elements array<struct<key: string, texts: map<string,string>, "
    "arrays: map<string,array<map<string,string>>>, objects: array<string>>>"
)
MEMBERS_SCHEMA = "array<struct<name: string, text: string, settings: map<string,string>, switched_off: array<string>>>"

_ESCAPES = re.compile(
    r"(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F])|\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)
_STRINGS_AND_BRACKETS = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|(?P<opening>[{[])|(?P<closing>[]}])'
)
# Well within the interpreter's recursion limit, and much deeper than the nesting levels that become columns.
_MAX_PARSE_DEPTH = 100
# Replaces a container that is parsed separately. It is not valid JSON, so `json` passes it to `parse_constant`.
_PLACEHOLDER = "NaN"


def parse_document(payload: bytes | None) -> dict:
    """Parse a payload into its `kind` (`array`, `object`, `scalar`, or None for invalid JSON) and its `elements`.

    A top-level object is treated as a single element. Each object element contains its fields as strings (`texts`),
    the items of its array fields (`arrays`), the names of its object fields (`objects`), and its `key` if that is a
    string. Non-object elements are None.
    """
    return _read(payload, _to_document) or {"kind": None}


def parse_members(payload: bytes | None) -> list[dict] | None:
    """Parse the members of a JSON object, populating `text` for string values and `settings` for object values."""
    return _read(payload, _to_members)


def chunk_by_size(
    payloads: Iterable[bytes | None], max_bytes: int
) -> Iterator[list[bytes | None]]:
    """Yield the payloads in order, in chunks of at most `max_bytes`. An oversized payload gets its own chunk."""
    chunk, chunk_bytes = [], 0
    for payload in payloads:
        size = len(payload or b"")
        if chunk and chunk_bytes + size > max_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(payload)
        chunk_bytes += size
    if chunk:
        yield chunk


def _read(payload: bytes | None, convert: Callable[[object], T]) -> T | None:
    """Parse the payload and apply `convert`, or return None for invalid JSON. Lone surrogates become U+FFFD."""
    try:
        text = _ESCAPES.sub(
            lambda escape: escape[1] or "\N{REPLACEMENT CHARACTER}",
            (payload or b"").decode(),
        )
        try:
            return convert(_parse_json(text))
        except RecursionError:
            return convert(_parse_deep_json(text))
    except ValueError:
        return None


def _parse_json(text: str, replacements: Iterable[bytes] = ()) -> object:
    """Parse JSON, preserving each numeric literal as bytes.

    Placeholders are substituted with `replacements` in order. Any extra placeholder raises ValueError.
    """
    remaining = iter(replacements)

    def resolve_placeholder(constant: str) -> bytes:
        if replacement := next(remaining, None):
            return replacement
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=resolve_placeholder,
    )


def _parse_deep_json(text: str) -> object:
    """Parse JSON like `_parse_json`, but without a nesting limit.

    Deeply nested containers are parsed separately, innermost first, and kept as compact JSON.
    """
    stack, depth, position = [([], [])], 0, 0

    def pop_and_parse(end: int) -> object:
        fragments, replacements = stack.pop()
        return _parse_json(
            _PLACEHOLDER.join([*fragments, text[position:end]]), replacements
        )

    for token in _STRINGS_AND_BRACKETS.finditer(text):
        if token["opening"]:
            depth += 1
            if depth == _MAX_PARSE_DEPTH * len(stack):
                stack[-1][0].append(text[position : token.start()])
                stack.append(([], []))
                position = token.start()
        elif token["closing"]:
            if depth == _MAX_PARSE_DEPTH * (len(stack) - 1) > 0:
                nested_json = _to_compact_json(pop_and_parse(token.end()))
                stack[-1][1].append(nested_json.encode())
                position = token.end()
            depth -= 1
    if depth:
        raise ValueError("the brackets do not match")
    return pop_and_parse(len(text))


def _to_document(value: object) -> dict:
    match value:
        case list():
            return {"kind": "array", "elements": list(map(_to_element, value))}
        case dict():
            return {"kind": "object", "elements": [_to_element(value)]}
    return {"kind": "scalar"}


def _to_members(value: object) -> list[dict] | None:
    return (
        [_to_member(name, member) for name, member in value.items()]
        if isinstance(value, dict)
        else None
    )


def _to_element(value: object) -> dict | None:
    if not isinstance(value, dict):
        return None
    key = value.get(KEY_FIELD)
    return {
        "key": key if isinstance(key, str) else None,
        "texts": _stringify_fields(value),
        "arrays": {
            name: list(map(_stringify_fields, field))
            for name, field in value.items()
            if type(field) is list
        },
        "objects": [name for name, field in value.items() if type(field) is dict],
    }


def _to_member(name: str, value: object) -> dict:
    fields = value if isinstance(value, dict) else {}
    return {
        "name": name,
        "text": value if isinstance(value, str) else None,
        "settings": _stringify_fields(value),
        "switched_off": [
            setting for setting, field in fields.items() if field is False
        ],
    }


def _stringify_fields(value: object) -> dict[str, str | None] | None:
    """Serialize an object's field values as compact JSON, leaving strings and nulls unchanged."""
    if not isinstance(value, dict):
        return None
    return {
        name: field if type(field) is str or field is None else _to_compact_json(field)
        for name, field in value.items()
    }


def _to_compact_json(value: object) -> str:
    match value:
        case str():
            return encode_basestring(value)
        case bytes():
            return value.decode()
        case dict():
            return (
                "{"
                + ",".join(
                    [
                        f"{encode_basestring(name)}:{_to_compact_json(item)}"
                        for name, item in value.items()
                    ]
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return json.dumps(value)
