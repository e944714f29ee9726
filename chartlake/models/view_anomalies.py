"""Detect anomalous observations that pass the fixed range checks.

A baseline median and spread are fitted per video age for daily view growth, daily like growth and
likes per view. Each score is a robust z-score, the distance from the median divided by the spread,
so typical rows score below about 3.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.text import get_matching_labels
from chartlake.models.view_forecast import N_AGE_BUCKETS, chart_age
from chartlake.operators.history import VIDEO_REGION_KEY, filter_chart_observations
from chartlake.operators.joins import salted_join
from chartlake.operators.silver import deduplicate_with_counts, has_plausible_views
from chartlake.sources.scratch import materialise

DEFAULT_THRESHOLD = 6.0
_CHART_DAY_KEY = (*VIDEO_REGION_KEY, "trending_date")
_COUNT_COLUMNS = {"views": "view_count", "likes": "like_count"}
# In a normal distribution, the outer two quantiles are _QUANTILE_SPAN standard deviations apart.
_QUANTILES = [0.1, 0.5, 0.9]
_QUANTILE_SPAN = 2.563
# Sources differ by about this much on a log scale, so it is the lower bound for the spread.
_MIN_SPREAD = 0.02


@dataclass(frozen=True)
class Baseline:
    """A metric's median and spread per age bucket; ``None`` for buckets with no observations."""

    medians: list[float | None]
    spreads: list[float | None]

    @classmethod
    def from_quantiles(
        cls, quantiles_by_age: dict[int, list[float] | None]
    ) -> "Baseline":
        """Build a baseline from each age bucket's ``_QUANTILES`` values."""
        quantiles = [quantiles_by_age.get(age) for age in range(N_AGE_BUCKETS)]
        return cls(
            [q and q[1] for q in quantiles],
            [q and max((q[2] - q[0]) / _QUANTILE_SPAN, _MIN_SPREAD) for q in quantiles],
        )

    def score(self, value: Column, age: Column) -> Column:
        """Return the absolute robust z-score of ``value`` within its age bucket."""
        medians, spreads = (
            F.lit(x).cast("array<double>") for x in (self.medians, self.spreads)
        )
        return F.abs(value - medians[age]) / spreads[age]


def compute_anomaly_scores(
    observations: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score every distinct in-range reading per video, region and day.

    ``views_score`` and ``likes_score`` score the growth from the previous chart day and to the next
    and take the minimum, so an outlier is flagged on its own day and not on adjacent days.
    ``like_rate_score`` needs no history. ``reasons`` lists the metrics scoring above the threshold.
    """
    in_range = filter_chart_observations(observations).filter(has_plausible_views())
    readings = materialise(
        deduplicate_with_counts(
            in_range.select(*_CHART_DAY_KEY, *_COUNT_COLUMNS.values())
        )
    )
    daily_stats = materialise(_days_with_neighbours(readings))
    baselines = _fit_baselines(daily_stats)
    today = F.col("today")
    for name, count_col in _COUNT_COLUMNS.items():
        today = today.withField(name, _log_count(F.col(count_col)))
    prev_day = F.col("before")
    next_day = F.col("after")
    scores = {
        name: F.least(
            baselines[name].score(
                _daily_growth(prev_day, today, name), prev_day["age"]
            ),
            baselines[name].score(_daily_growth(today, next_day, name), today["age"]),
        )
        for name in _COUNT_COLUMNS
    } | {"like_rate": baselines["like_rate"].score(_like_rate(today), today["age"])}
    scored = salted_join(readings, daily_stats, _CHART_DAY_KEY, "readings").select(
        *readings.columns,
        *(score.alias(f"{name}_score") for name, score in scores.items()),
    )
    score_cols = {name: F.col(f"{name}_score") for name in scores}
    max_score = F.greatest(*score_cols.values(), F.lit(0.0))
    reasons = get_matching_labels(
        {name: score > threshold for name, score in score_cols.items()}
    )
    return scored.select(
        "*",
        max_score.alias("anomaly_score"),
        (max_score > threshold).alias("is_anomaly"),
        F.array_join(reasons, ",").alias("reasons"),
    )


def _days_with_neighbours(readings: DataFrame) -> DataFrame:
    """Return daily age and log counts as ``today``, with its lag ``before`` and lead ``after``."""
    window = Window.partitionBy(*VIDEO_REGION_KEY).orderBy("trending_date")
    max_log_counts = [
        _log_count(F.max(col)).alias(name) for name, col in _COUNT_COLUMNS.items()
    ]
    today = F.struct("trending_date", chart_age().alias("age"), *_COUNT_COLUMNS)
    return (
        readings.groupBy(*_CHART_DAY_KEY)
        .agg(F.count("*").alias("readings"), *max_log_counts)
        .select(*_CHART_DAY_KEY, "readings", today.alias("today"))
        .withColumn("before", F.lag("today").over(window))
        .withColumn("after", F.lead("today").over(window))
    )


def _fit_baselines(daily_stats: DataFrame) -> dict[str, Baseline]:
    today, next_day = F.col("today"), F.col("after")
    metrics = {name: _daily_growth(today, next_day, name) for name in _COUNT_COLUMNS}
    metrics["like_rate"] = _like_rate(today)
    per_age = (
        daily_stats.groupBy(today["age"].alias("age"))
        .agg(
            *(
                F.percentile_approx(value, _QUANTILES).alias(n)
                for n, value in metrics.items()
            )
        )
        .collect()
    )
    return {
        n: Baseline.from_quantiles({row.age: row[n] for row in per_age})
        for n in metrics
    }


def _log_count(count: Column) -> Column:
    return F.when(count >= 0, F.log1p(count))


def _daily_growth(start: Column, end: Column, metric: str) -> Column:
    return (end[metric] - start[metric]) / F.datediff(
        end["trending_date"], start["trending_date"]
    )


def _like_rate(day: Column) -> Column:
    return day["likes"] - day["views"]
