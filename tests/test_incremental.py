"""Tests for exactly-once loading of landed files into Silver, including after interrupted runs."""

from datetime import date, datetime

import pytest

from chartlake.plans import bronze, maintenance, silver
from chartlake.plans.incremental import IncrementalLoader
from chartlake.sources.conversions import ConversionStore
from chartlake.sources.dataset import Dataset
from chartlake.sources.inputs import read_bronze, read_silver
from chartlake.sources.ledger import LoadLedger
from chartlake.sources.stores import source_silver
from tests.faults import stopped_at
from tests.tables import (
    make_bronze_csv_rows,
    make_csv_record,
    list_data_files,
    make_bronze_document,
    make_bronze_json_rows,
)

FIRST_LOAD_TABLES = {
    "bronze_csv_records": make_bronze_csv_rows(
        "a", make_csv_record(views=1), make_csv_record(views=1), "broken"
    )
}
DUPLICATE_KEY_JSON = '{"view_count": 0, "view_count": 2}'
SECOND_LOAD_TABLES = FIRST_LOAD_TABLES | {
    "bronze_json_lines": make_bronze_json_rows("a", DUPLICATE_KEY_JSON, "broken")
}
API_RESPONSE = {"items": [{"statistics": {"viewCount": "3"}}]}
THIRD_LOAD_TABLES = SECOND_LOAD_TABLES | {
    "bronze_api_pages": [
        make_bronze_document("late", API_RESPONSE, landed_at=datetime(2020, 1, 1))
    ]
}


@pytest.fixture
def run(spark, lake, tables):
    return lambda bronze_tables: IncrementalLoader.open(lake).run(
        read_bronze(spark, tables(**bronze_tables))
    )


def read_loaded_view_counts(lake):
    """Return sorted Silver view counts; the loader, report reader and unified view must agree."""
    silver_dfs = (
        IncrementalLoader.open(lake).read(),
        read_silver(lake.spark, lake.root),
        silver.unified_view(lake.spark, lake.root, lake),
    )
    (view_counts,) = {
        tuple(sorted(row.view_count for row in df.collect())) for df in silver_dfs
    }
    return list(view_counts)


def test_incremental_run_loads_only_new_files(lake, run):
    assert len(run(FIRST_LOAD_TABLES)) == 1
    files_before = list_data_files(lake.root)
    assert run(FIRST_LOAD_TABLES) == []
    assert list_data_files(lake.root) == files_before
    assert len(run(THIRD_LOAD_TABLES)) == 1
    assert files_before.items() <= list_data_files(lake.root).items()
    assert read_loaded_view_counts(lake) == [1, 1, 2, 3]


@pytest.mark.parametrize(
    ("owner", "method", "after"),
    [
        (Dataset, "replace", True),
        (ConversionStore, "add_load", False),
        (LoadLedger, "finish", False),
    ],
    ids=["files listed", "load begun", "rows stored"],
)
def test_restart_does_not_lose_or_duplicate_rows(lake, run, owner, method, after):
    run(FIRST_LOAD_TABLES)
    with stopped_at(owner, method, after=after):
        run(SECOND_LOAD_TABLES)
    assert read_loaded_view_counts(lake) == [1, 1]
    run(THIRD_LOAD_TABLES)
    assert read_loaded_view_counts(lake) == [1, 1, 2, 3]
    for source in ("csv", "json"):
        assert source_silver(lake, source).quarantine.read().count() == 1


def test_incremental_load_appends_to_rebuilt_silver_and_supports_compaction(
    lake, tables, run
):
    bronze.convert_source(lake, tables(**FIRST_LOAD_TABLES), "csv")
    next_load_tables = {
        "bronze_csv_records": FIRST_LOAD_TABLES["bronze_csv_records"]
        + make_bronze_csv_rows("b", make_csv_record(views=4))
    }
    run(next_load_tables)
    partitions_df = maintenance.compact_partitions(lake, date.max)
    assert [
        partition.files
        for partition in partitions_df.filter("day IS NOT NULL").collect()
    ] == [1]
    assert run(next_load_tables) == []
    assert read_loaded_view_counts(lake) == [1, 1, 4]
