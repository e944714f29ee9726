"""Tests for Bronze ingestion and conversion to Silver. The malformed input is synthetic."""

import json
from datetime import date, datetime

from chartlake import schemas
from chartlake.plans import bronze
from chartlake.sources.inputs import read_table
from chartlake.sources.ledger import LoadLedger
from chartlake.sources.stores import source_silver
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.tables import (
    LANDED_AT,
    make_bronze_csv_rows,
    make_csv_record,
    list_data_files,
    write_raw_file,
    make_bronze_document,
    make_bronze_json_rows,
)


def test_csv_record_is_parsed_to_typed_row_in_its_date_partition(spark, lake, tables):
    record = make_csv_record(
        trending_date="24.29.02",
        title='" Say ""hi"",\nC:\\ "',
        channel_title='""',
        publish_time="2024-02-28T01:00:00+02:00",
        views=" 50000000001 ",
        likes="n/a",
    )
    data_dir = tables(
        bronze_csv_records=make_bronze_csv_rows("raw/region=gb/a.csv", record, record)
    )
    rows = bronze.csv_to_silver(spark, data_dir, lake).collect()
    assert [row.asDict() for row in rows] == 2 * [
        {
            "video_id": "aaaaaaaaaaa",
            "title": 'Say "hi",\nC:\\',
            "channel_title": None,
            "category_id": 10,
            "view_count": 50_000_000_001,
            "like_count": None,
            "comment_count": 1,
            "published_at": datetime(2024, 2, 27, 23),
            "duration": None,
            "region": "GB",
            "source_format": "csv",
            "trending_date": date(2024, 2, 29),
        }
    ]
    (data_file,) = list_data_files(source_silver(lake, "csv").silver.path)
    assert data_file.startswith("year=2024/month=02/day=29/")


def test_malformed_records_are_quarantined_verbatim_and_rerun_is_idempotent(
    lake, tables
):
    data_dir = tables(
        bronze_csv_records=make_bronze_csv_rows(
            "a.csv", make_csv_record(), "", 'open,"quote'
        ),
        bronze_json_lines=make_bronze_json_rows(
            "a.jsonl", '{"view_count": []}', '{"title": "cut'
        ),
        bronze_api_pages=[
            make_bronze_document("listed.json", {"items": [{}, "no video"]}),
            make_bronze_document("none.json", {"items": []}),
            make_bronze_document("failed.json", '{"error": {}}'),
        ],
    )
    expected_rejects = {
        "csv": [("a.csv", 3, ""), ("a.csv", 4, 'open,"quote')],
        "json": [("a.jsonl", 2, '{"title": "cut')],
        "api": [("failed.json", 1, '{"error": {}}')],
    }
    input_files = list_data_files(data_dir)
    for source, expected in expected_rejects.items():
        bronze.convert_source(lake, data_dir, source)
        store = bronze.convert_source(lake, data_dir, source)
        quarantined_df = store.quarantine.read().filter("reason IS NOT NULL")
        assert_same_rows(
            quarantined_df.select("file_path", "piece_no", "raw_text"), expected
        )
        assert store.observations().count() == 1
    assert list_data_files(data_dir) == input_files


def test_unparseable_json_value_does_not_affect_other_fields(spark, tables):
    record = {
        "video_id": 12,
        "Title": "x",
        "category_id": 1.0,
        "view_count": "7",
        "region": "de",
    }
    data_dir = tables(
        bronze_json_lines=make_bronze_json_rows("a.jsonl", json.dumps(record))
    )
    row = bronze.json_to_silver(spark, data_dir).first().asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "video_id": "12",
        "view_count": 7,
        "region": "DE",
        "source_format": "json",
    }


def test_parses_very_long_and_deeply_nested_json(spark, tables):
    long_text = "t" * 21_000_000
    long_key = "k" * 60_000
    digits = "9" * 1_100
    extra_fields = [
        f'"tags": "{long_text}"',
        f'"view_count": {digits}',
        f'"export": {"[" * 50_000}{"]" * 50_000}',
        f'"{long_key}": {{"{long_key}": 1}}',
        f'"title": "{long_text}"',
    ]
    lines = [f'{{"like_count": {i}, {field}}}' for i, field in enumerate(extra_fields)]
    response = (
        '{"items": [{"id": "a", "statistics": {"viewCount": %s}}, {"id": "b"}, 1.5]}'
        % digits
    )
    data_dir = tables(
        bronze_json_lines=make_bronze_json_rows("a.jsonl", *lines),
        bronze_api_pages=[make_bronze_document("a.json", response)],
    )
    assert_same_rows(
        bronze.json_to_silver(spark, data_dir).selectExpr(
            "like_count", "view_count", "len(title)"
        ),
        [*((i, None, None) for i in range(4)), (4, None, len(long_text))],
    )
    videos_df = bronze.api_to_silver(spark, data_dir).select("video_id", "view_count")
    assert_same_rows(videos_df, [("a", None), ("b", None)])
    audit_df = bronze.reject_audit(spark, data_dir).select("rejected", "silver_rows")
    assert_same_rows(audit_df, [(0, 5), (0, 2)])
    value_kinds = dict(
        bronze.schema_drift(spark, data_dir).select("key_name", "value_kind").collect()
    )
    assert (
        value_kinds.items()
        > {"view_count": "number", "export": "array", long_key: "object"}.items()
    )


def test_invalid_utf8_records_are_quarantined(lake, tmp_path):
    raw_files = {
        "trending_csv/a.csv": f"header\n{make_csv_record(title='café')}\n{make_csv_record()}",
        "trending_json/a.jsonl": '{"title": "café"}\n{}',
        "video_api/a.json": '{"items": [{"id": "café"}]}',
        "video_api/b.json": '{"items": [{}]}',
    }
    for path, text in raw_files.items():
        write_raw_file(tmp_path / "raw", path, text.encode("latin-1"))
    bronze.ingest_files(lake, str(tmp_path / "raw"))
    for source in schemas.SOURCES:
        store = bronze.convert_source(lake, lake.root, source)
        (rejected,) = store.quarantine.read().collect()
        assert rejected.reason == "not valid UTF-8" and "caf\ufffd" in rejected.raw_text
        assert store.observations().count() == 1


def test_schema_drift_uses_last_value_of_duplicate_key(spark, tables):
    lines = make_bronze_json_rows(
        "a.jsonl", '{"title": 1, "\\u0074itle": null, "export": {"title": "x"}}'
    )
    drift_df = bronze.schema_drift(spark, tables(bronze_json_lines=lines))
    assert_same_rows(
        drift_df.select("key_name", "value_kind", "line_count", "expected"),
        [("title", "null", 1, True), ("export", "object", 1, False)],
    )


def test_ingestion_preserves_raw_text(spark, lake, odd_dir):
    bronze.land_tables(spark, odd_dir, lake)
    for name in schemas.BRONZE_TABLES.values():
        assert_same_rows(
            read_table(spark, lake.root, name), read_table(spark, odd_dir, name)
        )


def test_ingestion_deduplicates_files_by_path_not_content(spark, lake, tables):
    bronze.land_tables(
        spark, tables(bronze_json_lines=make_bronze_json_rows("a", "first")), lake
    )
    existing_files = list_data_files(lake.path("bronze/pieces"))
    second_batch_dir = tables(
        bronze_json_lines=make_bronze_json_rows("a", "changed", "longer")
        + make_bronze_json_rows("b", "first"),
        bronze_api_pages=[make_bronze_document("a", "{}")],
    )
    assert_same_rows(
        bronze.land_tables(spark, second_batch_dir, lake),
        [("json", None, 2, 2, 10, LANDED_AT), ("api", None, 1, 1, 2, LANDED_AT)],
    )
    assert existing_files.items() <= list_data_files(lake.path("bronze/pieces")).items()


def test_retry_after_interrupted_ingestion_does_not_duplicate_records(
    spark, lake, tables
):
    data_dir = tables(bronze_json_lines=make_bronze_json_rows("a", "one", "two"))
    with stopped_at(LoadLedger, "finish"):
        bronze.land_tables(spark, data_dir, lake)
    assert bronze.land_tables(spark, data_dir, lake).first().pieces == 2
