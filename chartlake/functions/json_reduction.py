"""Strict fallback parser for the few JSON documents that Spark's parser cannot handle.

Spark rejects very long strings, keys and numbers, deep nesting and duplicate keys, and it
reformats decimals. This module validates such documents without those limits, prunes them to the
requested schema and serializes them in a form that Spark can read.
"""

import json
import re

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# A number whose original text must be preserved is wrapped in an object with only this key.
RAW_NUMBER_KEY = "number as written"

# No schema references fields beyond this depth or nested keys beyond this length.
_MAX_DEPTH, _MAX_KEY_LENGTH = 64, 10_000
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)
_PLAIN_INTEGER = re.compile("0|-?[1-9][0-9]{0,37}")


def prune_document(text: str, schema: DataType) -> list[tuple[bytes, str]] | None:
    """Return top-level (key, JSON value) pairs pruned to ``schema``; None if not a JSON object."""
    try:
        document = _parse(_truncate_nesting(text))
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    pruned = _prune_keys(document, schema)
    return list(
        {
            key.encode(errors="replace"): json.dumps(pruned[key]) for key in pruned
        }.items()
    )


def _parse(text: str) -> object:
    return json.loads(
        text,
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
    )


def _parse_number(spelling: str) -> int | dict:
    return (
        int(spelling)
        if _PLAIN_INTEGER.fullmatch(spelling)
        else {RAW_NUMBER_KEY: spelling}
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _truncate_nesting(text: str) -> str:
    """Validate each array or object nested beyond ``_MAX_DEPTH`` and replace it with ``[]``."""
    stack = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            if len(stack) > _MAX_DEPTH:
                _parse(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    if len(stack) > 1:
        raise ValueError("An array or object is not closed")
    return "".join(stack[0])


def _prune_keys(value: object, schema: DataType) -> object:
    """Recursively drop keys that the schema does not select."""
    if isinstance(value, list):
        element_type = schema.elementType if isinstance(schema, ArrayType) else schema
        return [_prune_keys(element, element_type) for element in value]
    if not isinstance(value, dict):
        return value
    if isinstance(schema, MapType):
        return {key: _prune_keys(value[key], schema.valueType) for key in value}
    if not isinstance(schema, StructType):
        return {
            key: _prune_keys(value[key], schema)
            for key in value
            if len(key) <= _MAX_KEY_LENGTH
        }
    if RAW_NUMBER_KEY in value and len(value) == 1:
        return ""
    return {
        f.name: _prune_keys(value[f.name], f.dataType)
        for f in schema
        if f.name in value
    }
