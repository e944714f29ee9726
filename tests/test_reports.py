"""Tests for reports and rankings, using small inputs and hand-computed expected results."""

from datetime import date, datetime

import pytest

from chartlake import schemas
from chartlake.operators import history, leaderboards, quality, repeats, rollups, silver
from chartlake.operators.gold import CHANNEL, TRENDING
from tests.comparison import assert_same_rows
from tests.tables import make_df, make_observation


def march_date(day):
    return day and date(2024, 3, day)


def make_march_observation(day, views=100, **overrides):
    return make_observation(
        trending_date=march_date(day), view_count=views, **overrides
    )


@pytest.fixture
def dated(spark):
    return lambda *rows: make_df(spark, rows, schemas.DATED)


@pytest.fixture
def unified(spark):
    return lambda *rows: make_df(spark, rows)


def test_daily_growth_spans_date_gaps_and_ignores_invalid_counts(dated):
    df = dated(
        make_march_observation(1, 90),
        make_march_observation(1, 100),
        make_march_observation(2, -5),
        make_march_observation(5, 180),
        make_march_observation(6, 170),
        make_march_observation(None),
    )
    assert_same_rows(
        history.daily_growth(df).drop("video_id", "region"),
        [
            (march_date(1), 100, None, None, None, False),
            (march_date(5), 180, march_date(1), 80, 20.0, False),
            (march_date(6), 170, march_date(5), -10, -10.0, True),
        ],
    )


def test_one_missing_day_ends_a_streak(dated):
    df = dated(
        make_march_observation(2, 7),
        make_march_observation(1, 5),
        make_march_observation(2, 6),
        make_march_observation(4, None),
        make_march_observation(3, region="DE"),
    )
    assert_same_rows(
        history.streaks(df).drop("video_id"),
        [
            ("US", march_date(1), march_date(2), 2, 1, 7),
            ("US", march_date(4), march_date(4), 1, 2, None),
            ("DE", march_date(3), march_date(3), 1, 1, 100),
        ],
    )


def test_time_to_trend_uses_most_frequent_publication_date(unified, dated):
    def make_upload(video_id, day):
        return make_observation(
            video_id=video_id, published_at=datetime(2024, 3, day, 23)
        )

    uploads_df = unified(*map(make_upload, "aaabbc", (1, 1, 9, 1, 2, 20)))
    trending_df = dated(
        *(
            make_march_observation(day, video_id=video_id)
            for video_id, day in zip("aabcd", (2, 8, 6, 5, 5))
        )
    )
    assert_same_rows(
        history.time_to_trend(uploads_df, trending_df), [("US", 4, 2, 1, 2.5, 2.5)]
    )


def test_latest_observation_preserves_null_fields(dated):
    corrected = make_march_observation(
        2, None, title=None, loaded_at=datetime(2024, 4, 1)
    )
    df = dated(
        make_march_observation(None, 999),
        make_march_observation(2, 500),
        corrected,
        make_march_observation(3, video_id=None),
    )
    latest_df = silver.get_latest_observations(df)
    assert_same_rows(
        latest_df.select("title", "view_count", "observations"), [(None, None, 3)]
    )


def test_each_duplicate_is_classified_as_exactly_one_type(dated):
    redelivered = make_march_observation(1, loaded_at=datetime(2024, 4, 1))
    df = dated(
        make_march_observation(1),
        make_march_observation(1),
        redelivered,
        make_march_observation(1, 101),
        make_march_observation(2),
        make_march_observation(3),
        make_march_observation(None),
    )
    assert_same_rows(repeats.classify_duplicates(df), [("csv", "US", 7, 1, 1, 2, 1, 2)])


def test_region_overlap_counts_distinct_videos(unified):
    video_regions = zip("aabcbdea", ("US", "US", "US", "US", "DE", "DE", "JP", ""))
    df = unified(
        *(
            make_observation(video_id=video_id, region=region)
            for video_id, region in video_regions
        )
    )
    assert_same_rows(repeats.region_overlap(df), [("DE", "US", 2, 3, 1, 0.25)])


def test_cube_distinguishes_subtotals_from_null_groups(dated):
    cube_df = rollups.dashboard_cube(
        dated(make_march_observation(1, 10), make_march_observation(1, 30, region=""))
    )
    null_region_df = cube_df.filter("region IS NULL AND rolled_up IN (0, 2, 7)")
    assert_same_rows(
        null_region_df.select(
            "rolled_up", "chart_month", "unique_videos", "avg_views_per_row"
        ),
        [(0, march_date(1), 1, 30.0), (2, march_date(1), 1, 20.0), (7, None, 1, 20.0)],
    )


def test_like_rate_excludes_views_of_rows_with_null_likes(unified):
    df = unified(
        make_observation(
            view_count=100, like_count=5, comment_count=None, duration="PT1M"
        ),
        make_observation(
            view_count=900, like_count=None, comment_count=None, duration="PT61S"
        ),
        make_observation(
            view_count=100, like_count=15, comment_count=-1, duration="P0D"
        ),
        make_observation(view_count=0),
    )
    assert_same_rows(rollups.category_engagement(df), [(10, 3, 0.1, None, 2, 60.5)])


def test_delivery_matching_is_ascii_case_insensitive(dated):
    # Unicode uppercasing maps a dotless i to I, which would wrongly match region IN.
    df = dated(
        make_march_observation(1, region="us", source_format="CSV"),
        make_march_observation(1, region="\u0131n"),
        make_march_observation(None),
    )
    missing = quality.missing_deliveries(df).select("region", "source_format").collect()
    assert len(missing) == 29 and ("US", "csv") not in missing


def test_global_limit_can_omit_regions_included_in_top_n_per_region(unified):
    totals = [
        ("DE", "a", 1),
        ("DE", "b", 2),
        ("DE", None, 3),
        ("US", "c", 9),
        (None, "d", 9),
    ]
    df = unified(
        *(
            make_observation(region=r, channel_title=c, view_count=v)
            for r, c, v in totals
        )
    )
    channels_df = CHANNEL.build(df)
    columns = ("place", "region", "channel_title")
    assert_same_rows(
        leaderboards.by_region_then_views(CHANNEL, channels_df, 2).select(*columns),
        [(1, "DE", None), (2, "DE", "b")],
    )
    assert_same_rows(
        leaderboards.top_n_per_region(CHANNEL, channels_df, 1).select(*columns),
        [(1, "DE", "b"), (1, "US", "c"), (1, None, "d")],
    )


def test_channel_peak_attributes_come_from_single_row(unified):
    df = unified(
        make_observation(video_id=None, title="A", view_count=9),
        make_observation(video_id="b", title=None, region="DE", view_count=9),
        make_observation(video_id="b", title="Z", region="", view_count=9),
        make_observation(video_id="a", view_count=8),
    )
    assert_same_rows(
        leaderboards.channels_by_peak(df, 5), [(1, "A channel", 9, "b", "Z", "")]
    )


def test_regions_with_null_views_lead_only_count_metrics(unified):
    df = unified(
        *(
            make_observation(region=region, view_count=None)
            for region in ("US", "DE", "")
        )
    )
    assert_same_rows(
        leaderboards.region_leaders(TRENDING.build(df)),
        [("most_videos", "DE", 1.0), ("most_channels", "DE", 1.0)],
    )
