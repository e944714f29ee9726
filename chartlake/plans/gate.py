"""Data quality gate between Silver and Gold.

Each run combines five checks into a verdict and sends a single alert.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType

from chartlake import schemas
from chartlake.operators import quality
from chartlake.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from chartlake.operators.ranking import with_row_number
from chartlake.plans.silver import unified_view
from chartlake.session import run_concurrently
from chartlake.sources.alerts import ALERTS_FOLDER, Alert, alert_table, new_run_id, send
from chartlake.sources.dataset import LOAD_COLUMN, Dataset
from chartlake.sources.inputs import read_dated, read_silver, get_stored_columns
from chartlake.sources.lake import Lake
from chartlake.sources.rows import create_literal_df

# Alert templates. Downstream consumers filter on this exact text.
GATE_SUBJECT = "Pipeline Data Quality {status}"
STRICT_SUBJECT = "Pipeline Validation {status}"
STRICT_PASSED = "{row_count} rows validated successfully."
STRICT_FAILED = "Issues found:\n{errors}"

NARROW_VIEW = "trending_silver_narrow"
_CHECK_KEY_FIELDS = dict.fromkeys(
    ("database_name", "table_name", "check_name"), StringType()
)
_HISTORY_SCHEMA = StructType(
    schemas.struct(**_CHECK_KEY_FIELDS).fields + quality.CHECK_METRICS_SCHEMA.fields
)
_VERDICT_SCHEMA = schemas.struct(
    quality_passed=BooleanType(),
    checks_passed=IntegerType(),
    checks_total=IntegerType(),
    failed_checks=StringType(),
    subject=StringType(),
)
_STRICT_VERDICT_SCHEMA = schemas.struct(
    status=StringType(),
    errors=StringType(),
    row_count=LongType(),
    subject=StringType(),
    message=StringType(),
)
_SCHEMA_REPORT_SCHEMA = schemas.struct(
    relation_name=StringType(),
    passed=BooleanType(),
    missing_columns=StringType(),
    message=StringType(),
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Verdict:
    """The outcome of a gate run and its check results. ``checks`` is empty after an error."""

    alert: Alert
    checks: tuple[Row, ...] = ()

    @classmethod
    def of_checks(cls, run_name: str, table_name: str, checks: list[Row]) -> "Verdict":
        """Build a verdict that passes only if all checks passed, with metrics for any failures."""
        failures = dict(
            sorted(
                (c.check_name, _format_check_message(c)) for c in checks if not c.passed
            )
        )
        details = "\n".join(f"{name}: {message}" for name, message in failures.items())
        alert = Alert(
            run_name=run_name,
            subject=GATE_SUBJECT.format(status="FAILED" if failures else "PASSED"),
            quality_passed=not failures,
            checks_passed=len(checks) - len(failures),
            failed_checks=",".join(failures),
            message=details or f"{table_name} passed all {len(checks)} checks",
        )
        return cls(alert, tuple(checks))

    @classmethod
    def of_error(cls, run_name: str, error: Exception) -> "Verdict":
        """Build a failing verdict for an error that prevented the checks from running."""
        subject = GATE_SUBJECT.format(status="ERROR")
        message = f"{type(error).__name__}: {error}"
        return cls(
            Alert(
                run_name=run_name,
                subject=subject,
                quality_passed=False,
                message=message,
            )
        )

    @property
    def passed(self) -> bool:
        """Whether Silver passed the gate and can be used downstream."""
        return self.alert.quality_passed

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Return the verdict as a single-row DataFrame."""
        alert = self.alert
        total = len(self.checks) or None
        row = (
            alert.quality_passed,
            alert.checks_passed,
            total,
            alert.failed_checks,
            alert.subject,
        )
        return create_literal_df(spark, [row], _VERDICT_SCHEMA)


def _format_check_message(check: Row) -> str:
    null_details = (
        f"  {metric.column_name}: {metric.observed} nulls, {metric.null_percentage:.2f}% "
        f"({'within' if metric.passed else 'above'} the limit of {metric.threshold:g}%)"
        for metric in check.figures
        if metric.column_name
    )
    return "\n".join([check.message, *null_details])


@dataclass(frozen=True)
class GateLog:
    """Records the alert and check metrics of each gate run on a lake's ``table``.

    Without an ``alerts_folder``, nothing is stored.
    """

    lake: Lake
    table: str = schemas.UNIFIED_VIEW
    alerts_folder: str | None = ALERTS_FOLDER

    @property
    def history(self) -> Dataset:
        """The check metrics of all runs, partitioned by run."""
        return self.lake.dataset("quality/history", _HISTORY_SCHEMA).by_load()

    def record(self, verdict: Verdict) -> None:
        """Append a run's alert and check metrics."""
        writes = [
            partial(send, verdict.alert, alert_table(self.lake, self.alerts_folder))
        ]
        table_key = self.lake.database, self.table
        metrics = [
            (*table_key, c.check_name, *metric)
            for c in verdict.checks
            for metric in c.figures
        ]
        if metrics and self.alerts_folder:
            metrics_df = create_literal_df(self.lake.spark, metrics, _HISTORY_SCHEMA)
            writes.append(partial(self.history.add_load, metrics_df, new_run_id()))
        run_concurrently(self.lake.spark, writes)

    @contextmanager
    def errors_of(self, run_name: str) -> Iterator[None]:
        """Record any exception raised in the block as an ERROR alert, then re-raise it."""
        try:
            yield
        except Exception as error:
            self.record(Verdict.of_error(run_name, error))
            raise


def run_gate(
    load_silver: Callable[[], DataFrame],
    run_name: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    gate_log: GateLog | None = None,
    missing_columns: Collection[str] = (),
) -> Verdict:
    """Validate the DataFrame from ``load_silver`` and record the verdict in ``gate_log``, if set.

    Any exception that prevents the checks from running produces an ERROR verdict. A failure to
    store the alert is raised instead, so that it cannot be mistaken for a data quality issue.
    """
    table_name = f"{gate_log.lake.database}.{gate_log.table}" if gate_log else run_name
    try:
        checks = quality.detailed_results(
            load_silver(), thresholds, missing_columns
        ).collect()
        verdict = Verdict.of_checks(run_name, table_name, checks)
    except Exception as error:
        log.error("The checks of %s could not be run: %s", run_name, error)
        verdict = Verdict.of_error(run_name, error)
    for check in verdict.checks:
        log.log(logging.INFO if check.passed else logging.WARNING, "%s", check.message)
    if gate_log:
        gate_log.record(verdict)
    return verdict


def check_table(
    lake: Lake,
    table: str = schemas.UNIFIED_VIEW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    alerts_folder: str | None = ALERTS_FOLDER,
) -> DataFrame:
    """Run the gate on an already registered table, send the alert and return the verdict."""
    gate_log = GateLog(lake, table, alerts_folder)
    return run_gate(lambda: lake.table(table), table, thresholds, gate_log).as_row(
        lake.spark
    )


def gate_verdict(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    table: str = schemas.UNIFIED_VIEW,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    alerts_folder: str | None = ALERTS_FOLDER,
) -> DataFrame:
    """Register Silver, run the gate on it, send the alert and return the verdict."""
    lake = lake or Lake.open(spark)

    def load_table() -> DataFrame:
        if table == schemas.DATED_TABLE:
            return read_dated(spark, data_dir)
        unified_view(spark, data_dir, lake)
        return lake.table(table)

    gate_log = GateLog(lake, table, alerts_folder)
    return run_gate(load_table, table, thresholds, gate_log).as_row(spark)


def gate_checks(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the observed value, outcome and message for each of the five checks."""
    return quality.check_results(read_silver(spark, data_dir), thresholds)


def null_percentages(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare each critical column's null percentage with the gate's threshold."""
    return quality.null_percentages(read_silver(spark, data_dir), thresholds)


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected columns missing from each Silver table's files and from each view."""
    tables = (*schemas.SILVER_TABLES.values(), schemas.DATED_TABLE)
    columns_by_relation = {
        name: get_stored_columns(spark, data_dir, name) for name in tables
    }
    unified_df = read_silver(spark, data_dir)
    columns_by_relation[schemas.UNIFIED_VIEW] = unified_df.columns
    columns_by_relation[NARROW_VIEW] = unified_df.select(*schemas.NARROW.names).columns
    missing_by_relation = {
        name: quality.missing_columns(columns)
        for name, columns in columns_by_relation.items()
    }
    report = [
        (name, not missing, ",".join(missing), quality.format_schema_message(missing))
        for name, missing in missing_by_relation.items()
    ]
    return create_literal_df(spark, report, _SCHEMA_REPORT_SCHEMA)


def gate_by_day(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the gate's data checks per chart date to find the dates that cause Silver to fail."""
    return quality.quality_by_chart_day(read_dated(spark, data_dir), thresholds)


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the combinations of chart date, region and source that have no observations."""
    return quality.missing_deliveries(read_dated(spark, data_dir))


def strict_gate(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    alerts_folder: str | None = ALERTS_FOLDER,
) -> DataFrame:
    """Run the legacy gate, which also fails on duplicate video ids, over all of dated Silver."""
    result = quality.run_strict_checks(read_dated(spark, data_dir)).first()
    errors = "\n".join(result.errors)
    status, template = (
        ("FAILED", STRICT_FAILED) if errors else ("PASSED", STRICT_PASSED)
    )
    alert = Alert(
        run_name=schemas.DATED_TABLE,
        subject=STRICT_SUBJECT.format(status=status),
        quality_passed=not errors,
        message=template.format(errors=errors, row_count=result.row_count),
    )
    send(alert, alert_table(lake or Lake.open(spark), alerts_folder))
    row = (status, errors, result.row_count, alert.subject, alert.message)
    return create_literal_df(spark, [row], _STRICT_VERDICT_SCHEMA)


def check_history(lake: Lake) -> DataFrame:
    """Return the check metrics of every gate run, with the runs numbered in order."""
    metrics_df = GateLog(lake).history.read()
    runs_df = with_row_number(
        metrics_df.select(LOAD_COLUMN).distinct(), [F.col(LOAD_COLUMN)], "run_no"
    )
    return runs_df.join(metrics_df, LOAD_COLUMN).select(
        F.col("run_no").cast("int"), *_HISTORY_SCHEMA.names
    )


def alert_history(lake: Lake) -> DataFrame:
    """List the alerts that the lake's gates have raised, newest first."""
    return alert_table(lake).read().drop(LOAD_COLUMN).orderBy(F.desc("raised_at"))
