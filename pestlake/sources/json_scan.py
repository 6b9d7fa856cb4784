"""Split JSON into the raw text of its elements and members, with no depth or length limit.

Spark's parser reformats numbers and rejects a whole document for one duplicate key, deep nesting or
very long value. This scanner handles those rare files, and rejected records whose original text
must be preserved.
"""

import json
import re
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_WHITESPACE = " \t\r\n"
_TOKEN = re.compile(
    rf"[{_WHITESPACE}]*+(?:"
    r'(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|(?P<mark>[\[\]{}:,]))"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_VALUE_TOKENS = ("string", "scalar", *_CLOSING_BRACKETS)
_ENTRY_TOKENS = {"]": _VALUE_TOKENS, "}": ("key",)}
_LONG_NUMBER_CHARS = 100
_CHUNK_CHARS = 1 << 16

_MEMBER_TYPE = pa.struct(
    {"raw": pa.string(), "text": pa.string(), "stand_in": pa.string()}
)
_MEMBERS_TYPE = pa.map_(pa.string(), _MEMBER_TYPE)
_ELEMENTS_TYPE = pa.list_(pa.struct({"raw": pa.string(), "members": _MEMBERS_TYPE}))


def prefilter_array_text(text: Column) -> Column:
    """Return the text if it is valid UTF-8 and ends with `]`, otherwise null.

    Most malformed files are truncated, which can be detected without parsing them.
    """
    return F.when(
        F.rtrim(text, F.lit(_WHITESPACE)).endswith("]"), F.try_validate_utf8(text)
    )


def scan_array(text: Column) -> Column:
    """Return each element's `raw` text and `members`, or null if not a strict JSON array."""
    return _apply_text_udf(_parse_elements, _ELEMENTS_TYPE, prefilter_array_text(text))


def scan_object(text: Column) -> Column:
    """Return a JSON object's members by key, each with its `raw` text, or null for other input.

    For duplicate keys, the last value is kept.
    """
    return _apply_text_udf(_parse_members, _MEMBERS_TYPE, F.try_validate_utf8(text))


def member_value(member: Column) -> Column:
    """Return a member's value as VARIANT. Arrays and objects keep their type but are emptied."""
    return F.coalesce(
        member["text"].try_cast("variant"), F.parse_json(member["stand_in"])
    )


def split_json_container(text: str, open_bracket: str) -> list[str] | None:
    """Return array elements or alternating object keys and values, or None if not strict JSON."""
    stack = []
    items = []
    expected = (open_bracket,)
    start = 0
    end = 0
    while expected:
        if not (token := _TOKEN.match(text, end)):
            return None
        kind = token["mark"] or token.lastgroup
        kind = "key" if kind == "string" and "key" in expected else kind
        if kind not in expected:
            return None
        start = token.start(token.lastgroup) if len(stack) == 1 else start
        end = token.end()

        if kind in _CLOSING_BRACKETS:
            stack.append(_CLOSING_BRACKETS[kind])
            expected = (*_ENTRY_TOKENS[stack[-1]], stack[-1])
        elif kind in (",", ":"):
            expected = _ENTRY_TOKENS[stack[-1]] if kind == "," else _VALUE_TOKENS
        else:
            if kind == stack[-1]:
                stack.pop()
            if len(stack) == 1:
                items.append(text[start:end])
            expected = (":",) if kind == "key" else (",", stack[-1]) if stack else ()
    return None if text[end:].strip(_WHITESPACE) else items


def _apply_text_udf(
    parse: Callable[[str], Any], return_type: pa.DataType, text: Column
) -> Column:
    def parse_batch(texts: pa.Array) -> pa.Array:
        # Python objects use far more memory than their source text, so flush to Arrow in chunks.
        chunks, buffer, buffered_chars = [], [], 0
        for value in texts.to_pylist():
            buffer.append(parse(value) if value else None)
            if (buffered_chars := buffered_chars + len(value or "")) >= _CHUNK_CHARS:
                chunks.append(pa.array(buffer, return_type))
                buffer, buffered_chars = [], 0
        return pa.concat_arrays([*chunks, pa.array(buffer, return_type)])

    return F.arrow_udf(parse_batch, from_arrow_type(return_type))(text)


def _parse_elements(text: str) -> list[tuple[str, Any]] | None:
    elements = split_json_container(text, "[")
    return elements and [(raw, _parse_members(raw)) for raw in elements]


def _parse_members(text: str) -> dict[str, tuple[str, str | None, str]] | None:
    if (items := split_json_container(text, "{")) is None:
        return None
    return {
        _decode_string(key): (
            raw,
            _decode_string(raw) if raw[0] == '"' else None,
            _to_parseable_json(raw),
        )
        for key, raw in zip(items[::2], items[1::2], strict=True)
    }


def _decode_string(literal: str) -> str:
    return json.loads(literal).encode(errors="replace").decode()


def _to_parseable_json(raw: str) -> str:
    """Return fallback JSON that Spark can parse. Oversized strings are treated as non-text."""
    if raw[0] in '[{"':
        return "[]" if raw[0] == "[" else "{}"
    return (
        raw
        if len(raw) < _LONG_NUMBER_CHARS
        else repr(float(raw)).replace("inf", "1e999")
    )
