"""Append-only alert table that records the outcome of each quality gate run."""

import logging
import uuid
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql.types import BooleanType, IntegerType, StringType, TimestampNTZType

from chartlake import schemas
from chartlake.sources.dataset import Dataset
from chartlake.sources.lake import Lake
from chartlake.sources.rows import create_literal_df

ALERTS_FOLDER = "quality/alerts"
ALERT_SCHEMA = schemas.struct(
    run_name=StringType(),
    subject=StringType(),
    quality_passed=BooleanType(),
    checks_passed=IntegerType(),
    failed_checks=StringType(),
    message=StringType(),
)
_STORED_ALERT_SCHEMA = schemas.add_fields(ALERT_SCHEMA, raised_at=TimestampNTZType())

log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Alert:
    """A row of the alert table. The check columns are null for runs that do not count checks."""

    run_name: str
    subject: str
    quality_passed: bool
    checks_passed: int | None = None
    failed_checks: str | None = None
    message: str


def alert_table(lake: Lake, folder: str | None = ALERTS_FOLDER) -> Dataset | None:
    """Return the lake's alert table, or ``None`` if ``folder`` is ``None``."""
    return lake.dataset(folder, _STORED_ALERT_SCHEMA).by_load() if folder else None


def send(alert: Alert, destination: Dataset | None) -> None:
    """Log the alert and append it to ``destination``, if provided.

    Each alert is written to its own partition to avoid conflicts between concurrent gate runs.
    """
    log.info("%s: %s", alert.subject, alert.message)
    if destination:
        now = datetime.now(UTC).replace(tzinfo=None)
        alert_df = create_literal_df(
            destination.spark,
            [(*astuple(alert), now.isoformat())],
            _STORED_ALERT_SCHEMA,
        )
        destination.add_load(alert_df, new_run_id())


def new_run_id() -> str:
    """Generate a run ID that sorts chronologically and is unique across concurrent runs."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
