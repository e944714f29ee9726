"""Tests for loading and merging the category lookup. The malformed lists are synthetic."""

from datetime import datetime

from chartlake.plans import categories
from chartlake.sources.stores import category_lookup
from tests.comparison import assert_same_rows
from tests.tables import make_bronze_document


def make_category_list(path, entries, day=1):
    items = [
        {"id": id_, "snippet": {"title": name, "assignable": True}}
        for id_, name in entries
    ]
    return make_bronze_document(
        path, {"items": items}, landed_at=datetime(2024, 3, day)
    )


def make_lookup_row(category_id, name):
    return {
        "region": "US",
        "category_id": category_id,
        "category_name": name,
        "assignable": True,
    }


def test_load_keeps_latest_item_and_quarantines_malformed_input(spark, lake, tables):
    files = [
        make_category_list("region=us/z.json", [("1", "Old"), ("2", "Omitted later")]),
        make_category_list(
            "region=us/a.json",
            [("1", "Earlier item"), (1, " New "), ("x", "No id")],
            day=2,
        ),
        make_bronze_document("region=us/cut.json", '{"items": ['),
    ]
    lookup_df = categories.load_lists(spark, tables(bronze_category_files=files), lake)
    assert_same_rows(
        lookup_df.select("category_id", "category_name", "file_path"),
        [(1, "New", "region=us/a.json"), (2, "Omitted later", "region=us/z.json")],
    )
    assert_same_rows(
        spark.read.parquet(lake.path("categories/quarantine")).select(
            "file_path", "piece_no"
        ),
        [("region=us/a.json", 3), ("region=us/cut.json", None)],
    )


def test_merge_is_idempotent(spark, lake, tables):
    data_dir = tables(
        category_reference=[
            make_lookup_row(1, "Kept"),
            make_lookup_row(2, "Same"),
            make_lookup_row(2, "Zed"),
            make_lookup_row(3, "Old"),
        ],
        bronze_category_files=[
            make_category_list("region=us/a", [(2, "Same"), (3, None), (4, "Added")])
        ],
    )
    expected_rows = [(1, "Kept"), (2, "Same"), (3, None), (4, "Added")]
    for expected_outcomes in (
        ["kept", "unchanged", "updated", "inserted"],
        ["kept", *3 * ["unchanged"]],
    ):
        merged_df = categories.merge_lists(spark, data_dir, lake).orderBy("category_id")
        assert [row.outcome for row in merged_df.collect()] == expected_outcomes
        lookup_df = category_lookup(lake).read()
        assert_same_rows(
            lookup_df.select("category_id", "category_name"), expected_rows
        )
