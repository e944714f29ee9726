"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest

from chartlake import schemas
from chartlake.operators import conversion
from chartlake.operators.joins import broadcast_if_small
from chartlake.plans import dated, gate, inspection, rankings, silver, trends
from chartlake.sources.inputs import read_bronze, read_dated, read_for_parsing
from chartlake.sources.stores import dated_silver
from tests.tables import make_bronze_json_rows, write_table


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall("ReadSchema: (.*)", plan)
    ]


def test_source_format_filter_scans_one_table(spark, sample_dir, plan_of):
    df = (
        silver.unified_view(spark, sample_dir)
        .filter("source_format = 'api'")
        .select("video_id")
    )
    assert get_scanned_columns(plan_of(df)) == [{"video_id"}]


def test_quality_gate_scans_each_table_once_and_shuffles_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(gate.gate_checks(spark, sample_dir))
    assert get_scanned_columns(plan) == 3 * [
        {"video_id", "title", "view_count", "region"}
    ]
    assert plan.count("Exchange") == 1


def test_range_predicates_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(inspection.view_count_range(spark, sample_dir))
    assert (
        plan.count("PushedFilters: [Or(LessThan(view_count,0),GreaterThan(view_count,")
        == 3
    )


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (inspection.total_rows, set()),
        (inspection.region_coverage, {"region"}),
        (rankings.channels_by_views, {"channel_title", "region", "view_count"}),
    ],
)
def test_reports_prune_unused_columns(spark, sample_dir, plan_of, report, columns):
    plan = plan_of(report(spark, sample_dir))
    assert get_scanned_columns(plan) == 3 * [columns]
    assert "Expand" not in plan


def test_top_n_limits_are_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        rankings.channel_rows_by_views(spark, sample_dir)
    )
    per_region_plan = plan_of(rankings.best_channels_per_region(spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", per_region_plan)


@pytest.mark.parametrize(
    "report",
    [
        silver.latest_observations,
        trends.daily_growth,
        trends.streaks,
        trends.category_engagement,
    ],
)
def test_hot_keys_are_partially_aggregated_before_first_shuffle(
    spark, sample_dir, plan_of, report
):
    _, pre_shuffle_plan = plan_of(report(spark, sample_dir)).rsplit("Exchange", 1)
    assert "partial_" in pre_shuffle_plan


def test_duplicate_ids_are_range_partitioned_by_count_and_video_id(
    spark, sample_dir, plan_of
):
    plan = plan_of(inspection.repeated_ids(spark, sample_dir))
    assert re.search(r"rangepartitioning\(occurrences.*video_id", plan)


def test_cube_does_not_shuffle_video_ids_per_grouping_set(spark, sample_dir, plan_of):
    shuffles = re.findall(
        "Exchange .*", plan_of(trends.dashboard_cube(spark, sample_dir))
    )
    assert not [keys for keys in shuffles if "rolled_up" in keys and "video_id" in keys]


@pytest.mark.parametrize(("source", "parses"), [("csv", 0), ("json", 1), ("api", 1)])
def test_python_udf_receives_only_json_rejected_by_native_parser(
    spark, sample_dir, plan_of, source, parses
):
    plan = plan_of(
        conversion.CONVERTERS[source](read_bronze(spark, sample_dir)[source])
    )
    assert "Exchange" not in plan and plan.count("Python") == parses
    assert len(re.findall(r"ArrowEvalPython \[\w+\(CASE WHEN .* NOT ", plan)) == parses
    assert plan.count("parseJson") == parses


@pytest.mark.parametrize(("row_group_size", "is_shuffled"), [(1_000, True), (1, False)])
def test_raw_text_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, configure, tmp_path, plan_of, row_group_size, is_shuffled
):
    configure("spark.sql.files.openCostInBytes", 1)
    table = schemas.BRONZE_TABLES["json"]
    rows = make_bronze_json_rows("a", *1_000 * ["x" * 5_000])
    write_options = {
        "row_group_size": row_group_size,
        "compression": "none",
        "use_dictionary": False,
    }
    write_table(tmp_path / f"{table}.parquet", table, rows, **write_options)
    assert (
        "Exchange" in plan_of(read_for_parsing(spark, str(tmp_path), "json"))
    ) == is_shuffled


def test_filter_on_affected_days_prunes_partitions(spark, lake, odd_dir, plan_of):
    dataset = dated_silver(lake).target
    df = read_dated(spark, odd_dir)
    dated.store_by_day(spark, odd_dir, lake)
    plan = plan_of(dataset.read().filter(dataset.in_partitions_of(df)))
    assert (
        re.search(r"PartitionFilters: \[.* IN \(", plan) and "DataFilters: []" in plan
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS name")
    for max_bytes, strategy in [
        (1_000_000, "BroadcastHashJoin"),
        (50_000, "SortMergeJoin"),
    ]:
        joined_df = spark.range(1_000).join(
            broadcast_if_small(lookup_df, max_bytes), "id"
        )
        assert strategy in plan_of(joined_df)
        assert joined_df.count() == 100
