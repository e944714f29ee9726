"""Edge case tests for column expressions. All input is synthetic."""

import csv
import json
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from chartlake.functions import csv_records, parsing
from chartlake.functions.dates import derive_date_partitions, truncate_to_hour
from chartlake.functions.json_values import (
    json_boolean,
    json_kind,
    json_text,
    with_parsed_json,
)
from chartlake.functions.quoting import quote_name, quote_text
from chartlake.functions.text import region_folder, strip_to_null


@pytest.fixture
def texts(spark):
    return lambda values: spark.createDataFrame(
        [(value,) for value in values], "text string"
    )


@pytest.fixture
def check(texts):
    """Return a helper that checks a string column function against an input-to-output mapping."""

    def assert_outputs(column_fn, expected):
        result_df = texts(expected).select("text", column_fn(F.col("text")))
        assert dict(result_df.collect()) == expected

    return assert_outputs


def map_to_null(*values):
    return dict.fromkeys(values)


def test_to_integer_accepts_only_ascii_integers_in_range(check):
    valid = {
        "0": 0,
        "+7": 7,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = map_to_null(
        None, "", "-", "1.0", "1e3", "1,234", "\t1", "1\n", "\u0661", "2147483648"
    )
    check(lambda text: parsing.to_integer(text, "int"), valid | invalid)


def test_to_chart_date_parses_day_before_month(check):
    valid = {"24.29.02": date(2024, 2, 29), "99.01.12": date(2099, 12, 1)}
    check(
        parsing.to_chart_date,
        valid | map_to_null("23.29.02", "24.02.29", "24.1.2", "2024-02-01"),
    )


def test_to_iso_date_rejects_partial_and_invalid_dates(check):
    invalid = map_to_null(
        "2023-02-29", "2024-3-1", "2024-03", "2024-03-01T00:00", "0000-01-01"
    )
    check(parsing.to_iso_date, {"2024-02-29": date(2024, 2, 29)} | invalid)


def test_timestamps_are_converted_to_utc(check):
    valid = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-01t00:15:00z": datetime(2024, 1, 1, 0, 15),
        "2024-01-01T00:15:00+05:30": datetime(2023, 12, 31, 18, 45),
        "2024-02-28T23:00:00.5-23:59": datetime(2024, 2, 29, 22, 59, 0, 500_000),
        "2024-01-01T00:00:00.123456789Z": datetime(2024, 1, 1, 0, 0, 0, 123_456),
    }
    invalid = map_to_null(
        "2024-01-01T00:00:00",
        "2024-01-01T24:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-01-01T00:00:00+0530",
        "2024-01-01T00:00:00 CET",
        "9999-12-31T23:59:59-01:00",
    )
    check(parsing.to_utc_time, valid | invalid)


def test_duration_seconds_requires_positive_value_in_strict_format(check):
    valid = {
        "PT4M13S": 253,
        "P1DT2H5M": 93_900,
        "P1DT": 86_400,
        "PT999999999H": 3599999996400,
    }
    invalid = map_to_null(
        None, "P0D", "PT", "4:13", "pt1s", " PT1S", "PT1S2M", "PT1234567890S"
    )
    check(parsing.duration_seconds, valid | invalid)


def test_strip_to_null_trims_only_ascii_spaces(check):
    check(
        strip_to_null,
        {" a  b ": "a  b", "\ta\u00a0 ": "\ta\u00a0"} | map_to_null("", "  ", None),
    )


def test_region_folder_uses_first_region_partition_in_path(check):
    matching = {"region=us/a.csv": "us", "raw/region=De/region=fr/a.csv": "De"}
    non_matching = map_to_null(
        "subregion=us/a", "region=/region=us/a", "raw/region=us.csv"
    )
    check(region_folder, matching | non_matching)


def test_date_partition_values_are_zero_padded(check):
    def get_partition_values(text):
        return F.array(*derive_date_partitions(text.cast("date")).values())

    check(
        get_partition_values,
        {"0987-03-04": ["0987", "03", "04"], None: [None, None, None]},
    )


def test_truncate_to_hour_ignores_session_time_zone_dst_gap(check):
    expected = {"2024-03-10 02:59:59": datetime(2024, 3, 10, 2)}
    check(lambda text: truncate_to_hour(text.cast("timestamp_ntz")), expected)


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    special_chars = "it's `a` \\n"
    row = spark.sql(
        f"SELECT {quote_text(special_chars)} AS {quote_name(special_chars)}"
    ).first()
    assert row.asDict() == {special_chars: special_chars}


def two_fields(text):
    return F.transform(csv_records.split_record(text, 2), csv_records.unquote)


def reference_parse_two_fields(text):
    """Parse with ``csv.reader``; return None unless there are two fields that can round-trip."""
    try:
        (fields,) = csv.reader([text], strict=True)
    except csv.Error:
        return None
    quoting_variants = [
        [
            '"' + field.replace('"', '""') + '"',
            *([] if set(field) & set('",\n') else [field]),
        ]
        for field in fields
    ]
    return (
        fields
        if len(fields) == 2 and text in map(",".join, product(*quoting_variants))
        else None
    )


def test_csv_parsing_matches_python_reference_for_all_short_records(check):
    records = ["".join(chars) for n in range(7) for chars in product('a,"\n', repeat=n)]
    expected = {text: reference_parse_two_fields(text) for text in records}
    check(two_fields, expected)
    expected_validity = {text: fields is not None for text, fields in expected.items()}
    check(lambda text: csv_records.is_valid_record(text, 2), expected_validity)


def test_long_csv_field_is_not_truncated(check):
    value = 'a "quote", a \\ and\na break ' * 20_000
    record = 'x,"' + value.replace('"', '""') + '"'
    check(two_fields, {record: ["x", value], record[:-1]: None})


def test_json_parsing_requires_exactly_one_well_formed_object(texts):
    valid = [
        "{}",
        ' \n{"a": 1}\r\n',
        '{"a": 1, "a": 2}',
        '{"b": {"c": [], "c": 1e999}}',
    ]
    invalid = [
        "",
        " ",
        "null",
        "1",
        "[{}]",
        "{} x",
        "{},{}",
        "{}]",
        "{},1]",
        '{"a": 1,}',
        "{a: 1}",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\n"}',
        '{"a": "\\x"}',
        '{"a": "b',
    ]
    nested_template = '{"b": ' + "[" * 2_000 + "%s" + "]" * 2_000 + "}"
    valid += [nested_template % '"]}"']
    invalid += [
        nested_template % fragment for fragment in ("1,", "[}", "]", "[", "NaN")
    ] + ["\ufeff{}", "\f{}"]
    parsed_df = with_parsed_json(
        texts(valid + invalid), "document", F.col("text"), "struct<a: variant>"
    )
    assert {
        row.text for row in parsed_df.filter("document IS NOT NULL").collect()
    } == set(valid)


def test_json_value_types_are_preserved(texts):
    expected = {
        '"true"': ("string", "true", None),
        '"\\u00e9\\n[1]"': ("string", "\u00e9\n[1]", None),
        "-12": ("number", "-12", None),
        "12.0": ("number", "12.0", None),
        "1e3": ("number", "1e3", None),
        "1.50": ("number", "1.50", None),
        "-0": ("number", "-0", None),
        "9" * 50: ("number", "9" * 50, None),
        "9" * 20: ("number", "9" * 20, None),
        "true": ("boolean", None, True),
        "null": ("null", None, None),
        "[1]": ("array", None, None),
        '{"a": 1}': ("object", None, None),
    }
    json_line = F.format_string('{"a": "overridden", "A": "other", "a": %s}', "text")
    value = F.col("document")["a"]
    parsed_df = with_parsed_json(
        texts(expected), "document", json_line, "struct<a: variant>"
    ).select("text", F.struct(json_kind(value), json_text(value), json_boolean(value)))
    assert dict(parsed_df.collect()) == expected


def test_long_json_string_is_not_truncated(texts):
    title = "\U0001f600 long " * 50_000
    lines_df = texts([json.dumps({"title": title})])
    parsed_df = with_parsed_json(
        lines_df, "line", F.col("text"), "struct<title: variant>"
    )
    assert parsed_df.select(json_text(F.col("line.title"))).first()[0] == title
