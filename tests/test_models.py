"""Tests that the models beat naive baselines on held-out days without data leakage."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.models.title_categories import suggest_categories
from chartlake.models.view_anomalies import compute_anomaly_scores
from chartlake.models.view_forecast import forecast_views
from chartlake.plans import estimates
from chartlake.plans.estimates import TRAINING_CUTOFF
from chartlake.plans.estimates_sql import (
    DAYS_TO_FORECAST,
    OBSERVATIONS_TO_SCORE,
    VIDEOS_TO_CLASSIFY,
)
from chartlake.sources.inputs import read_dated
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import make_df, make_observation


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "large_dir"])
def history_dir(request):
    return request.getfixturevalue(request.param)


def test_suggests_category_for_every_new_or_uncategorised_video(spark, data_dir):
    predictions_df = estimates.suggested_categories(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_category_id"), VIDEOS_TO_CLASSIFY, data_dir
    )
    assert predictions_df.filter("predicted_category_id IS NULL").isEmpty()


def test_category_suggestions_beat_majority_class_baseline(spark, history_dir):
    videos = estimates.suggested_categories(spark, history_dir).dropna().collect()
    labels = [video.known_category_id for video in videos]
    correct_count = sum(
        video.predicted_category_id == video.known_category_id for video in videos
    )
    assert correct_count >= max(map(labels.count, set(labels))) + 0.1 * len(labels)


def test_category_suggestion_depends_only_on_full_title(spark):
    training_date = TRAINING_CUTOFF - timedelta(days=1)
    examples = [("Guitar solo", 10), ("Piano solo", 10), ("Late goal", 17)]
    training_rows = [
        make_observation(
            video_id=title,
            title=title,
            category_id=category,
            trending_date=training_date,
        )
        for title, category in examples
    ]
    unseen_videos = [
        make_observation(video_id="mislabelled", title="GOAL!", category_id=10),
        make_observation(
            video_id="long", title="filler " * 3_000 + "goal", category_id=None
        ),
        make_observation(video_id="no known word", title="?!", category_id=99),
    ]

    def predict_categories(observations):
        predictions_df = suggest_categories(
            make_df(spark, observations, schemas.DATED), TRAINING_CUTOFF
        )
        return dict(
            predictions_df.select("video_id", "predicted_category_id").collect()
        )

    assert predict_categories(training_rows + unseen_videos) == {
        "mislabelled": 17,
        "long": 17,
        "no known word": 10,
    }
    assert set(predict_categories(unseen_videos).values()) == {None}


def test_every_held_out_day_has_finite_non_negative_forecast(spark, data_dir):
    forecast_df = estimates.views_forecast(spark, data_dir)
    assert_matches_sql(forecast_df.drop("predicted_views"), DAYS_TO_FORECAST, data_dir)
    assert all(0 <= row.predicted_views < math.inf for row in forecast_df.collect())


def test_forecast_beats_persistence_baseline(spark, history_dir):
    forecast_columns = ("predicted_views", "views")
    errors = [
        F.avg(F.abs(F.log1p(column) - F.log1p("next_views")))
        for column in forecast_columns
    ]
    model_error, baseline_error = (
        estimates.views_forecast(spark, history_dir).agg(*errors).first()
    )
    assert model_error <= 0.8 * baseline_error


def test_forecast_learns_thousandfold_daily_growth(spark):
    def make_row(video, days_ago, views):
        day = TRAINING_CUTOFF - timedelta(days=days_ago)
        return make_observation(
            video_id=f"video{video:06d}", trending_date=day, view_count=views
        )

    rows = [
        make_row(video, *point)
        for video in range(9)
        for point in ((9, 1_000), (8, 1_000_000))
    ]
    forecast_df = forecast_views(
        make_df(spark, [*rows, make_row(9, 0, 2_000)], schemas.DATED), TRAINING_CUTOFF
    )
    assert forecast_df.first().predicted_views == pytest.approx(2_000_000, rel=0.01)


def test_forecast_does_not_use_future_data(spark, sample_dir):
    dated_df = read_dated(spark, sample_dir)
    up_to_cutoff = F.col("trending_date") <= TRAINING_CUTOFF
    full_history_df = forecast_views(dated_df, TRAINING_CUTOFF).filter(up_to_cutoff)
    point_in_time_df = forecast_views(
        dated_df.filter(up_to_cutoff).repartition(3), TRAINING_CUTOFF
    )
    assert not point_in_time_df.isEmpty()
    assert_same_rows(
        point_in_time_df.drop("next_views"), full_history_df.drop("next_views")
    )


def test_every_in_range_observation_has_anomaly_score(spark, data_dir):
    scores_df = estimates.anomaly_scores(spark, data_dir)
    assert_matches_sql(
        scores_df.select(scores_df.columns[:6]), OBSERVATIONS_TO_SCORE, data_dir
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scores_df.collect())


def test_anomaly_rate_is_low_on_typical_data(spark, history_dir):
    anomaly_rate = F.avg(F.col("is_anomaly").cast("int"))
    assert (
        0
        < estimates.anomaly_scores(spark, history_dir).agg(anomaly_rate).first()[0]
        < 0.05
    )


def test_flags_injected_anomalies_but_not_adjacent_observations(spark):
    # Smooth synthetic time series, three of which contain one injected anomaly each.
    anomaly_factors = {("0", 3): (40, 1), ("1", 4): (0.05, 1), ("2", 2): (1, 30)}
    rows = []
    for video in range(60):
        for day in range(7):
            views = (video + 1) * 10_000 * (day + 1) ** (0.8 + video / 600)
            view_factor, like_factor = anomaly_factors.get((str(video), day), (1, 1))
            observation = make_observation(
                video_id=str(video),
                trending_date=date(2024, 1, 1 + day),
                view_count=int(views * view_factor),
                like_count=int(views * (0.02 + video / 6_000) * like_factor),
            )
            rows.append(observation)
    anomalies_df = compute_anomaly_scores(make_df(spark, rows, schemas.DATED)).filter(
        "is_anomaly"
    )
    assert_same_rows(
        anomalies_df.select("video_id", F.day("trending_date") - 1, "reasons"),
        [
            ("0", 3, "views,like_rate"),
            ("1", 4, "views,like_rate"),
            ("2", 2, "likes,like_rate"),
        ],
    )
