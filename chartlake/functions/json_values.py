"""Strict parsing of JSON documents whose values may have any type.

Each document is parsed once into a variant, then cast to a declared schema with variant leaf
fields. A value of an unexpected type therefore does not invalidate the rest of the document.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from chartlake.functions.json_reduction import RAW_NUMBER_KEY, prune_document

_JSON_KIND_BY_TYPE = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}
# Matches the start of a number whose text would not round-trip through a variant.
_LOSSY_NUMBER_PATTERN = r"(?:-0|-?[0-9]++[.eE]|-?[0-9]{39})"
_UNLIMITED_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse ``text`` into struct or map column ``col_name``; null unless it is one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the second
    element only if the text contained exactly one value.

    The Python fallback parser only handles text that Spark rejects or in which it would reformat
    a selected number. Valid documents are never rejected for size or depth, numbers keep their
    original text, and duplicate keys take the last value. Invalid UTF-8 counts as invalid JSON.
    """
    sentinel = F.xxhash64(text)
    is_utf8 = F.is_valid_utf8(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    use_native_parser = is_utf8
    if key_pattern := "|".join(re.findall(r"(\w+): variant", schema_ddl)):
        use_native_parser &= ~text.rlike(
            rf'"(?:{key_pattern})"\s*+:\s*+{_LOSSY_NUMBER_PATTERN}'
        )
    is_parsed = F.try_variant_get(col_name, "$[1]", "long").eqNullSafe(sentinel)
    pruned = _prune_json(F.when(is_utf8 & ~is_parsed, text), schema_ddl)
    values = F.transform_values(
        f"{col_name}_reduced", lambda _, value: _parse_large_json(value)
    )
    document = F.when(is_parsed, F.variant_get(col_name, "$[0]", "variant"))
    return (
        df.withColumn(col_name, F.when(use_native_parser, wrapped))
        .withColumn(f"{col_name}_reduced", pruned)
        .withColumn(
            col_name,
            document.otherwise(F.to_variant_object(values)).try_cast(schema_ddl),
        )
        .drop(f"{col_name}_reduced")
    )


def _prune_json(text: Column, schema_ddl: str) -> Column:
    """Apply ``prune_document`` as an Arrow UDF. Nearly all inputs are expected to be null."""
    schema = DataType.fromDDL(schema_ddl)

    def prune_batch(texts: pa.Array) -> pa.Array:
        entries = [
            prune_document(doc, schema) if doc else None for doc in texts.to_pylist()
        ]
        return pa.array(entries, pa.map_(pa.string(), pa.string()))

    return F.arrow_udf(prune_batch, "map<string, string>")(text)


def _parse_large_json(value: Column) -> Column:
    as_array = F.concat(F.lit("["), value, F.lit("]"))
    return F.from_json(as_array, "array<variant>", _UNLIMITED_JSON_OPTIONS)[0]


def _get_raw_number(value: Column) -> Column:
    return F.try_variant_get(value, f"$['{RAW_NUMBER_KEY}']", "string")


def json_kind(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    kind_map = F.create_map(
        *(F.lit(name) for pair in _JSON_KIND_BY_TYPE.items() for name in pair)
    )
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    kind = F.when(
        _get_raw_number(value).isNull(), F.try_element_at(kind_map, type_name)
    )
    return F.coalesce(kind, F.lit("number"))


def json_text(value: Column) -> Column:
    """Return a JSON string or number as text, or null for any other type."""
    # Only strings can be cast to binary, so most values skip the slower type check.
    string = value.try_cast("binary").cast("string")
    type_name = F.schema_of_variant(value)
    text = value.try_cast("string")
    # Variants format 12.0 as 12, which would be mistaken for an integer.
    needs_decimal_point = text.try_cast("long").isNotNull()
    decimal = F.when(needs_decimal_point, F.concat(text, F.lit(".0"))).otherwise(text)
    number = F.when(type_name.isin("BIGINT", "DOUBLE"), text)
    number = number.when(type_name.startswith("DECIMAL"), decimal)
    return F.coalesce(string, number, _get_raw_number(value))


def json_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other type, including ``"true"`` and ``1``."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
