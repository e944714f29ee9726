"""Tests that streams restarted after a mid-batch failure match the equivalent batch query."""

import os
from datetime import date, datetime

import pytest

from chartlake import schemas
from chartlake.plans import gold, maintenance, silver
from chartlake.sources.dataset import Dataset
from chartlake.sources.journal import Journal
from chartlake.sources.stores import source_silver
from chartlake.streaming import ingest, ingest_sql, totals, totals_sql
from chartlake.streaming.feed import Feed
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_at
from tests.odd_tables import generate_edge_case_tables
from tests.tables import (
    make_bronze_csv_rows,
    make_csv_record,
    list_data_files,
    make_bronze_document,
    make_observation,
    write_table,
)

CSV = schemas.BRONZE_TABLES["csv"]
API = schemas.BRONZE_TABLES["api"]
DATED = schemas.DATED_TABLE

# Per stream: input table, reference SQL, and the class and name of a write method called in every batch.
STREAMS = {
    ingest.ingest_csv: (CSV, ingest_sql.INGESTED_ROWS, Journal, "add_load"),
    ingest.deduplicate_observations: (
        DATED,
        ingest_sql.DISTINCT_OBSERVATIONS,
        Journal,
        "add_load",
    ),
    totals.update_gold: (DATED, totals_sql.GOLD_CHANNELS, Journal, "add_load"),
    totals.monitor_quality: (DATED, totals_sql.LOAD_DAY_VERDICTS, Dataset, "replace"),
    totals.monitor_polling: (API, totals_sql.POLLING_HOURS, Journal, "add_load"),
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.mark.parametrize("stream", STREAMS)
def test_replayed_batch_and_late_file_are_counted_exactly_once(
    lake, inbox, odd_dir, stream
):
    table, reference_sql, writer_cls, write_method = STREAMS[stream]
    rows = generate_edge_case_tables()[table]
    source = Feed(str(inbox), files_per_batch=1)
    write_table(inbox / "first.parquet", table, rows[0::3])
    write_table(inbox / "second.parquet", table, rows[1::3])
    with stopped_at(writer_cls, write_method, call=2, after=True):
        stream(lake, source)
    write_table(inbox / "late.parquet", table, rows[2::3])
    os.utime(inbox / "late.parquet", (0, datetime(2001, 1, 1).timestamp()))
    assert_matches_sql(stream(lake, source), reference_sql, odd_dir)


@pytest.mark.parametrize(
    "stream", [ingest.deduplicate_observations, totals.monitor_polling]
)
def test_batch_replayed_after_compaction_is_counted_exactly_once(
    lake, inbox, odd_dir, stream
):
    table, reference_sql, _, _ = STREAMS[stream]
    rows = generate_edge_case_tables()[table]
    source = Feed(str(inbox), files_per_batch=1)
    write_table(inbox / "first.parquet", table, rows[0::3])
    write_table(inbox / "second.parquet", table, rows[1::3])
    with stopped_at(Journal, "_move_additions", call=2):
        stream(lake, source)
    partition_stats = (
        maintenance.compact_partitions(lake, date(2100, 1, 1))
        .filter("day IS NOT NULL")
        .collect()
    )
    assert {row.files for row in partition_stats} == {1}
    write_table(inbox / "third.parquet", table, rows[2::3])
    assert_matches_sql(stream(lake, source), reference_sql, odd_dir)


@pytest.mark.parametrize("stream", STREAMS)
def test_empty_batch_writes_no_rows(lake, inbox, empty_dir, stream):
    table, reference_sql, _, _ = STREAMS[stream]
    write_table(inbox / "empty.parquet", table, [])
    assert_matches_sql(stream(lake, Feed(str(inbox))), reference_sql, empty_dir)
    assert lake.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_quality_checks_run_per_batch_without_blocking_rows(lake, inbox):
    source = Feed(str(inbox))
    write_table(
        inbox / "first.parquet",
        CSV,
        make_bronze_csv_rows("a", make_csv_record(views=-1), "broken"),
    )
    ingest.ingest_csv(lake, source)
    write_table(
        inbox / "second.parquet",
        CSV,
        make_bronze_csv_rows("b", make_csv_record(), make_csv_record()),
    )
    assert ingest.ingest_csv(lake, source).count() == 3
    checks_df = ingest.batch_checks(lake).read().orderBy("load")
    assert checks_df.count() == 10
    assert [
        c.observed for c in checks_df.filter("check_name = 'row_count'").collect()
    ] == [1, 2]
    assert [
        c.passed for c in checks_df.filter("check_name = 'value_range'").collect()
    ] == [False, True]
    quarantined_df = source_silver(lake, "csv").quarantine.read()
    assert_same_rows(quarantined_df.select("file_path", "raw_text"), [("a", "broken")])
    assert silver.unified_view(lake.spark, lake.root, lake).count() == 3
    assert gold.build_regions(lake.spark, lake.root, lake).first().total_rows == 3


def test_monitor_polling_rewrites_only_affected_day_partitions(lake, inbox):
    def ingest_page(name, day):
        page = make_bronze_document(
            name, {"items": [{"id": "a"}]}, fetched_at=datetime(2024, 3, day, 5, 30)
        )
        write_table(inbox / f"{name}.parquet", API, [page])
        return totals.monitor_polling(lake, Feed(str(inbox)))

    ingest_page("first", 1)
    first_day_files = list_data_files(lake.path("monitoring/polling_hours"))
    ingest_page("second", 2)
    assert_same_rows(
        ingest_page("resent", 2).select("pages", "unique_videos"), [(1, 1), (2, 1)]
    )
    assert (
        first_day_files.items()
        < list_data_files(lake.path("monitoring/polling_hours")).items()
    )


def test_source_with_trigger_interval_keeps_polling(spark, lake, inbox):
    inbox.mkdir()
    source = Feed(str(inbox), interval="100 milliseconds")
    batch_sizes = []
    stream_df = source.read(spark, DATED)
    query = source.start(
        lake,
        "polling",
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    try:
        for size in (1, 2):
            # Write to a hidden file first so the stream cannot pick up a partially written file.
            write_table(inbox / ".arriving", DATED, size * [make_observation()])
            (inbox / ".arriving").rename(inbox / f"{size}.parquet")
            while len(batch_sizes) < size:
                query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [1, 2]
