"""Strict RFC 4180 parsing of a single CSV record.

Spark's CSV parser silently repairs stray and unclosed quotes, so it cannot detect truncated
records. These patterns use possessive quantifiers to match in linear time and avoid stack
overflows, regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PREFIX = '"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|[^",\r\n]*+)'


def is_valid_record(record: Column, n_fields: int) -> Column:
    """Check that the record is valid UTF-8 and has exactly ``n_fields`` well-formed fields."""
    return F.is_valid_utf8(record) & record.rlike(
        rf"^(?:{_FIELD},){{{n_fields - 1}}}{_FIELD}\z"
    )


def split_record(record: Column, n_fields: int) -> Column:
    """Split a record, keeping quotes; null unless it has exactly ``n_fields`` valid fields."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    # Matching stops at the first malformed field, so only a valid record round-trips.
    return F.when(
        (F.size(fields) == n_fields) & (F.array_join(fields, ",") == record), fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
