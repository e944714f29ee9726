"""Forecast a video's next-day view count.

Growth slows as a video ages, and the previous day's growth rate (pace) is a strong predictor. Chart
days are bucketed on a fixed age and pace grid, and the median next-day growth is fitted per bucket.
The median minimises the absolute error in log views and is robust to outliers.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.history import VIDEO_REGION_KEY, daily_views
from chartlake.operators.medians import summarise_with_median
from chartlake.operators.silver import has_plausible_views
from chartlake.schemas import MAX_PLAUSIBLE_VIEWS
from chartlake.sources.scratch import materialise

N_AGE_BUCKETS = 15
# Bucket 0 is unknown, 1 is up to _MIN_GROWTH_RATE per day, and the rate doubles every two buckets.
N_PACE_BUCKETS = 26
_MIN_GROWTH_RATE = 0.001
MIN_EXAMPLES = 5
# Bin width for log growth. Together with the range of views, it bounds each histogram's size.
_GROWTH_STEP = 0.0005


def chart_age() -> Column:
    """Return the days since a video first entered any chart, capped at ``N_AGE_BUCKETS - 1``."""
    first_chart_date = F.min("trending_date").over(Window.partitionBy("video_id"))
    return F.least(
        F.datediff("trending_date", first_chart_date), F.lit(N_AGE_BUCKETS - 1)
    )


def build_chart_day_features(observations: DataFrame) -> DataFrame:
    """Build point-in-time ``age``, ``pace`` and ``level`` features per video, region and day.

    ``level`` is the base count for the forecast. A cumulative count cannot decrease, and neither 0
    nor ``MAX_PLAUSIBLE_VIEWS`` is a valid reading, so those cases use the last valid reading.
    """
    window = Window.partitionBy(*VIDEO_REGION_KEY).orderBy("trending_date")
    views = F.col("views")
    day = F.col("trending_date")
    is_valid = (views > 0) & (views < MAX_PLAUSIBLE_VIEWS)
    valid_views = F.when(is_valid, views)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_valid_views = F.last(valid_views, ignorenulls=True).over(preceding_window)
    last_valid_date = F.last(F.when(is_valid, day), ignorenulls=True).over(
        preceding_window
    )
    growth = F.log(valid_views / last_valid_views) / F.datediff(day, last_valid_date)
    doublings = F.log2(F.greatest(growth / _MIN_GROWTH_RATE, F.lit(1.0)))
    known_pace = F.least(F.ceil(2 * doublings) + 1, F.lit(N_PACE_BUCKETS - 1))
    pace = F.when(growth.isNull(), 0).otherwise(known_pace)
    has_next_day = F.datediff(F.lead(day).over(window), day) == 1
    return (
        daily_views(observations.filter(has_plausible_views()))
        .withColumn("age", chart_age())
        .select(
            "*",
            pace.cast("int").alias("pace"),
            F.coalesce(F.greatest(valid_views, last_valid_views), views).alias("level"),
            F.when(has_next_day, F.lead(views).over(window)).alias("next_views"),
        )
    )


@dataclass(frozen=True)
class GrowthModel:
    """Median next-day log growth, indexed by age bucket and then by pace bucket."""

    growth: tuple[float, ...]

    @classmethod
    def fit(cls, features: DataFrame) -> "GrowthModel":
        """Fit on ``build_chart_day_features`` output. Sparse buckets fall back to coarser ones."""
        growth = F.log1p("next_views") - F.log1p("level")
        histogram = (
            features.filter(F.isnotnull("next_views"))
            .groupBy(
                "age", "pace", F.rint(growth / _GROWTH_STEP).cast("long").alias("steps")
            )
            .count()
            .groupingSets(
                [["age", "pace", "steps"], ["pace", "steps"], ["steps"]],
                "age",
                "pace",
                "steps",
            )
            .agg(F.sum("count").alias("count"))
        )
        extra_aggs = [F.sum("count").alias("examples")]
        buckets = summarise_with_median(
            histogram, ["age", "pace"], "steps", "count", "median", extra_aggs
        )
        medians = {
            (bucket.age, bucket.pace): bucket.median * _GROWTH_STEP
            for bucket in buckets.filter(F.col("examples") >= MIN_EXAMPLES).collect()
        }
        global_median = medians.get((None, None), 0.0)
        return cls(
            tuple(
                medians.get((age, pace), medians.get((None, pace), global_median))
                for age in range(N_AGE_BUCKETS)
                for pace in range(N_PACE_BUCKETS)
            )
        )

    def predicted_views(self) -> Column:
        """Return the next-day forecast as a column over ``build_chart_day_features`` output."""
        growth = F.lit(list(self.growth))[F.col("age") * N_PACE_BUCKETS + F.col("pace")]
        return F.col("level") * F.exp(growth)


def forecast_views(observations: DataFrame, train_cutoff: date) -> DataFrame:
    """Return predicted and actual next-day views for chart days on or after ``train_cutoff``."""
    features = materialise(build_chart_day_features(observations))
    day = F.col("trending_date")
    model = GrowthModel.fit(features.filter(day < train_cutoff - timedelta(days=1)))
    return features.filter(day >= train_cutoff).select(
        *VIDEO_REGION_KEY,
        day,
        "views",
        "next_views",
        model.predicted_views().alias("predicted_views")
    )
