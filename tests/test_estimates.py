"""Tests comparing approximate aggregates with exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from chartlake.operators import sketches
from chartlake.plans import estimates
from chartlake.plans.silver_sql import REGIONAL
from chartlake.plans.trends_sql import CHART_OBSERVATIONS
from tests.comparison import assert_same_rows, run_sql
from tests.tables import make_observation


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_keys(data_dir, columns, query, num_keys):
    """Group query results by the first ``num_keys`` columns, collecting the remaining columns."""
    groups = defaultdict(list)
    for row in run_sql(f"SELECT {columns} FROM ({query})", data_dir)[1]:
        groups[row[:num_keys]].append(row[num_keys:])
    return groups


def assert_estimate_within_tolerance(estimate, values):
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= (
        max(0.05 * exact_count, 2) if exact_count else 0
    )


def test_regional_estimates(spark, data_dir):
    columns = "region, view_count, video_id, channel_title, category_id"
    rows_by_region = group_by_keys(data_dir, columns, REGIONAL, 1)
    for region, row_count, total_views, *approx_counts in estimates.regional_estimates(
        spark, data_dir
    ).collect():
        view_counts, *column_values = zip(*rows_by_region.pop((region,)), strict=True)
        assert (row_count, total_views or 0) == (
            len(view_counts),
            sum(filter(None, view_counts)),
        )
        for estimate, values in zip(approx_counts, column_values, strict=True):
            assert_estimate_within_tolerance(estimate, values)
    assert not rows_by_region


def test_estimate_is_accurate_when_cardinality_far_exceeds_register_count(spark):
    df = spark.range(1_000_000).selectExpr(
        "'US' AS region",
        "string(id) AS video_id",
        "'' AS channel_title",
        "int(NULL) AS category_id",
        "id AS view_count",
    )
    estimate = sketches.regional_estimates(df).first()
    assert estimate.approx_videos == pytest.approx(1_000_000, rel=0.03)
    assert (estimate.approx_channels, estimate.approx_categories) == (1, 0)


def test_video_estimates_use_only_stored_sketches(spark, lake, data_dir):
    columns = "region, date_trunc('month', trending_date)::DATE, video_id"
    videos_by_scope = defaultdict(list)
    for (region, month), videos in group_by_keys(
        data_dir, columns, CHART_OBSERVATIONS, 2
    ).items():
        videos_by_scope["region_month", region, month] += videos
        videos_by_scope["region", region, None] += videos
        videos_by_scope["month", None, month] += videos
        videos_by_scope["overall", None, None] += videos
    result_df = estimates.video_estimates(spark, data_dir, lake)
    assert all(
        "daily_video_sketches" in file_path for file_path in result_df.inputFiles()
    )
    for *scope, observation_count, estimate in result_df.collect():
        videos = videos_by_scope.pop(tuple(scope))
        assert observation_count == len(videos)
        assert_estimate_within_tolerance(estimate, videos)
    assert not videos_by_scope


def test_stored_sketches_support_date_range_and_region_filters(spark, lake, tables):
    observations = [
        ("a", "US", 1),
        ("a", "DE", 2),
        ("b", "US", 2),
        ("c", "JP", 2),
        ("d", "US", 3),
    ]
    rows = [
        make_observation(
            video_id=video_id, region=region, trending_date=date(2024, 3, day)
        )
        for video_id, region, day in observations
    ]
    estimates.video_estimates(spark, tables(trending_silver_dated=rows), lake)
    range_args = (lake, date(2024, 3, 1), date(2024, 3, 2))
    assert_same_rows(estimates.estimate_videos_between(*range_args), [(4, 3)])
    assert_same_rows(
        estimates.estimate_videos_between(*range_args, ["US", "DE"]), [(3, 2)]
    )
    assert_same_rows(estimates.estimate_videos_between(*range_args, ["FR"]), [(0, 0)])


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    non_null_views_sql = f"FROM ({REGIONAL}) WHERE view_count IS NOT NULL"
    groups = group_by_keys(
        data_dir, "region, category_id, view_count", non_null_views_sql, 2
    )
    for row in estimates.view_quantiles(spark, data_dir).collect():
        view_counts = sorted(
            count for (count,) in groups.pop((row.region, row.category_id))
        )
        assert row.observations == len(view_counts)
        tolerance = 0.005 * len(view_counts) + 1
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(view_counts, row[name]) + 1
            max_rank = bisect_right(view_counts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(view_counts)
                <= max_rank + tolerance
            )
    assert not groups
