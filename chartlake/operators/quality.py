"""Data quality rules for Silver.

A single aggregation computes all the metrics that the rules need. The same metrics and rules apply
to the whole table, each chart day, each load day and each streaming micro-batch.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from chartlake import schemas
from chartlake.functions.text import get_matching_labels, format_quoted_list

# Critical columns subject to the null threshold, mapped to their null count metrics.
NULL_MEASURES = {
    "video_id": "null_video_ids",
    "title": "null_titles",
    "region": "null_regions",
}
COUNT_COLUMNS = ("row_count", *NULL_MEASURES.values(), "negative_views")
CHECK_RESULT_SCHEMA = schemas.struct(
    check_name=StringType(),
    observed=LongType(),
    passed=BooleanType(),
    message=StringType(),
)
# Detailed metrics for a check. The null check has one entry per critical column.
CHECK_METRICS_SCHEMA = schemas.struct(
    column_name=StringType(),
    observed=LongType(),
    null_percentage=DoubleType(),
    threshold=DoubleType(),
    sources_found=StringType(),
    missing=StringType(),
    passed=BooleanType(),
)

# Check result messages. Alert consumers depend on the exact wording.
ROW_COUNT_MESSAGE = "Row count: %d (minimum required: %d)"
SCHEMA_PASSED = "All expected columns are present"
SCHEMA_FAILED = "Missing columns: %s"
NULLS_PASSED = "Critical-column NULL checks passed"
NULLS_FAILED = "One or more critical columns exceed the NULL threshold"
NULLS_UNDEFINED = "Cannot calculate NULL percentage because table is empty"
RANGE_PASSED = "No negative view counts found"
RANGE_FAILED = "Found %d rows with negative view counts"
SOURCES_PASSED = "Expected data sources are present"
SOURCES_FAILED = "Missing sources: %s"

# Error messages for the strict checks, in reporting order.
STRICT_ERRORS = (
    "Row count is zero",
    "Null video_id found",
    "Duplicate video_id found",
    "Negative view_count found",
)


@dataclass(frozen=True)
class Thresholds:
    """Quality gate thresholds. Both are inclusive."""

    min_rows: int = 10
    max_null_percent: float = 5.0

    def allows_nulls(self, null_count: Column, row_count: Column) -> Column:
        """Return whether the null percentage is within the threshold, using exact arithmetic."""
        return null_count * 100 <= row_count * F.lit(
            Decimal(str(self.max_null_percent))
        )


DEFAULT_THRESHOLDS = Thresholds()


def measures() -> list[Column]:
    """Return the aggregates used by the rules: ``COUNT_COLUMNS`` and a row count per source."""
    source_format = F.lower("source_format")
    return [
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.col(column).isNull()).alias(name)
            for column, name in NULL_MEASURES.items()
        ),
        F.count_if(F.col("view_count") < 0).alias("negative_views"),
        *(
            F.count_if(source_format == name).alias(f"{name}_rows")
            for name in schemas.SOURCES
        ),
    ]


def missing_sources() -> Column:
    """Return a sorted array of expected sources with no rows. Requires the ``measures`` columns."""
    return get_matching_labels(
        {name: F.col(f"{name}_rows") == 0 for name in sorted(schemas.SOURCES)}
    )


def missing_columns(columns: Iterable[str]) -> list[str]:
    """Return the unified schema's columns missing from ``columns``, in alphabetical order."""
    return sorted(set(schemas.UNIFIED.names).difference(columns))


def format_schema_message(missing_cols: list[str]) -> str:
    """Format the result message for the schema check."""
    return SCHEMA_FAILED % missing_cols if missing_cols else SCHEMA_PASSED


def _max_null_count() -> Column:
    return F.greatest(*NULL_MEASURES.values())


def _data_rules(thresholds: Thresholds) -> dict[str, Column]:
    row_count = F.col("row_count")
    return {
        "row_count": row_count >= thresholds.min_rows,
        "null_percentage": (row_count > 0)
        & thresholds.allows_nulls(_max_null_count(), row_count),
        "value_range": F.col("negative_views") == 0,
        "source_coverage": F.size(missing_sources()) == 0,
    }


def passes_data_checks(thresholds: Thresholds) -> Column:
    """Return whether all non-schema checks pass. Requires the ``measures`` columns."""
    return reduce(and_, _data_rules(thresholds).values())


def check_results(
    silver: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run all five checks in a single pass over the data and return one row per check."""
    checks = _build_checks(thresholds, missing_columns(silver.columns))
    return silver.agg(*measures()).select(F.inline(F.array(*checks.values())))


def detailed_results(
    silver: DataFrame, thresholds: Thresholds, absent_columns: Collection[str] = ()
) -> DataFrame:
    """Return ``check_results`` with each check's metrics in ``figures``, still in a single pass.

    ``absent_columns`` are reported as missing even though they exist as null-filled columns.
    """
    missing_cols = missing_columns(set(silver.columns).difference(absent_columns))
    source = F.lower(F.coalesce("source_format", F.lit(""))).alias("source")
    source_metrics = silver.groupBy(source).agg(*measures())
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in source_metrics.columns[1:]
    ]
    sources_found = F.array_join(F.sort_array(F.collect_list("source")), ",").alias(
        "sources_found"
    )
    extra_metrics = {
        "row_count": {"threshold": thresholds.min_rows},
        "schema": {"missing": ",".join(missing_cols)},
        "source_coverage": {
            "sources_found": F.col("sources_found"),
            "missing": F.array_join(missing_sources(), ","),
        },
    }
    checks = []
    for name, check in _build_checks(thresholds, missing_cols).items():
        metrics_struct = _build_metrics_struct(
            observed=check.observed, passed=check.passed, **extra_metrics.get(name, {})
        )
        metrics = (
            _build_null_metrics(thresholds)
            if name == "null_percentage"
            else F.array(metrics_struct)
        )
        checks.append(check.withField("figures", metrics))
    return source_metrics.agg(*totals, sources_found).select(F.inline(F.array(*checks)))


def _build_metrics_struct(**values: object) -> Column:
    return F.struct(
        *(F.lit(values.get(name)) for name in CHECK_METRICS_SCHEMA.names)
    ).cast(CHECK_METRICS_SCHEMA)


def _build_null_metrics(thresholds: Thresholds) -> Column:
    row_count = F.col("row_count")
    column_metrics = [
        _build_metrics_struct(
            column_name=column,
            observed=F.col(null_count_col),
            null_percentage=_rounded_percentage(F.col(null_count_col), row_count),
            threshold=thresholds.max_null_percent,
            passed=thresholds.allows_nulls(F.col(null_count_col), row_count),
        )
        for column, null_count_col in NULL_MEASURES.items()
    ]
    return F.when(row_count > 0, F.array(*column_metrics)).otherwise(
        F.array(_build_metrics_struct(passed=False))
    )


def _rounded_percentage(null_count: Column, row_count: Column) -> Column:
    """Return the null percentage, rounded half up to two decimals using exact arithmetic."""
    return F.call_function("div", null_count * 20_000 + row_count, row_count * 2) / 100


def _build_checks(thresholds: Thresholds, missing_cols: list[str]) -> dict[str, Column]:
    """Build a ``CHECK_RESULT_SCHEMA`` struct for each check. Requires the ``measures`` columns."""
    passed = _data_rules(thresholds) | {"schema": F.lit(not missing_cols)}
    row_count = F.col("row_count")
    negative_count = F.col("negative_views")
    details = {
        "row_count": (
            row_count,
            F.format_string(ROW_COUNT_MESSAGE, row_count, F.lit(thresholds.min_rows)),
        ),
        "schema": (
            F.lit(len(missing_cols)),
            F.lit(format_schema_message(missing_cols)),
        ),
        "null_percentage": (
            _max_null_count(),
            F.when(row_count == 0, NULLS_UNDEFINED)
            .when(passed["null_percentage"], NULLS_PASSED)
            .otherwise(NULLS_FAILED),
        ),
        "value_range": (
            negative_count,
            F.when(passed["value_range"], RANGE_PASSED).otherwise(
                F.format_string(RANGE_FAILED, negative_count)
            ),
        ),
        "source_coverage": (
            F.size(missing_sources()),
            F.when(passed["source_coverage"], SOURCES_PASSED).otherwise(
                F.format_string(SOURCES_FAILED, format_quoted_list(missing_sources()))
            ),
        ),
    }
    return {
        name: F.struct(
            F.lit(name).alias("check_name"),
            observed.cast("long").alias("observed"),
            passed[name].alias("passed"),
            message.alias("message"),
        )
        for name, (observed, message) in details.items()
    }


def null_percentages(
    silver: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the null percentage of each critical column, or no rows if the input is empty.

    The reported value is rounded half up to two decimals; the check uses the unrounded value.
    """
    null_count = F.col("null_count")
    row_count = F.col("row_count")
    null_count_cols = [
        F.col(name).alias(column) for column, name in NULL_MEASURES.items()
    ]
    return (
        silver.agg(*measures())
        .filter(row_count > 0)
        .unpivot("row_count", null_count_cols, "column_name", "null_count")
        .select(
            "column_name",
            "null_count",
            _rounded_percentage(null_count, row_count).alias("null_percentage"),
            thresholds.allows_nulls(null_count, row_count).alias("passed"),
        )
    )


def quality_by_chart_day(
    dated_silver: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the data checks per chart day to identify the days that cause Silver to fail."""
    return (
        dated_silver.groupBy("trending_date")
        .agg(*measures())
        .select(
            "trending_date",
            *COUNT_COLUMNS,
            F.array_join(missing_sources(), ",").alias("missing_sources"),
            passes_data_checks(thresholds).alias("quality_passed"),
        )
    )


def quality_by_load_day(
    dated_silver: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the data checks per load day. Also supports streaming DataFrames.

    A row is late if it was loaded more than a day after its chart day. Lateness is reported but
    does not fail any check.
    """
    is_late = F.datediff("load_date", "trending_date") > 1
    return (
        dated_silver.withColumn("load_date", F.to_date("loaded_at"))
        .groupBy("load_date")
        .agg(*measures(), F.count_if(is_late).alias("late_rows"))
        .select(
            "load_date",
            *COUNT_COLUMNS,
            (len(schemas.SOURCES) - F.size(missing_sources())).alias("sources_found"),
            "late_rows",
            passes_data_checks(thresholds).alias("quality_passed"),
        )
    )


def run_strict_checks(df: DataFrame) -> DataFrame:
    """Run the legacy checks, which require unique video ids, and return one row with ``errors``.

    Multiple null ids also count as duplicates.
    """
    video_stats = df.groupBy("video_id").agg(
        F.count("*").alias("rows"), F.min("view_count").alias("least_views")
    )
    totals = video_stats.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.bool_or(F.col("video_id").isNull()).alias("null_id"),
        F.bool_or(F.col("rows") > 1).alias("repeated_id"),
        F.bool_or(F.col("least_views") < 0).alias("negative"),
    )
    error_conditions = (
        F.col("row_count") == 0,
        F.col("null_id"),
        F.col("repeated_id"),
        F.col("negative"),
    )
    errors = get_matching_labels(
        dict(zip(STRICT_ERRORS, error_conditions, strict=True))
    )
    return totals.select(errors.alias("errors"), "row_count")


def missing_deliveries(dated_silver: DataFrame) -> DataFrame:
    """Return the expected region and source pairs that have no observations on each chart day.

    Only distinct case variants of expected pairs are collected, so each day's list is bounded.
    """
    expected_keys = F.lit(
        [f"{region}/{name}" for region in schemas.REGIONS for name in schemas.SOURCES]
    )
    delivery_key = F.concat(
        F.translate("region", ascii_lowercase, ascii_uppercase),
        F.lit("/"),
        F.translate("source_format", ascii_uppercase, ascii_lowercase),
    )
    received_keys = F.collect_list(
        F.when(F.array_contains(expected_keys, delivery_key), delivery_key)
    )
    return (
        dated_silver.filter(F.col("trending_date").isNotNull())
        .select("trending_date", "region", "source_format")
        .distinct()
        .groupBy("trending_date")
        .agg(F.array_except(expected_keys, received_keys).alias("missing"))
        .select("trending_date", F.explode("missing").alias("delivery"))
        .select(
            "trending_date",
            F.substring_index("delivery", "/", 1).alias("region"),
            F.substring_index("delivery", "/", -1).alias("source_format"),
        )
    )
