"""Gold table storage with atomic multi-table replacement.

Each build is fully written to a staging directory, then a single marker commits all its tables.
After the commit, readers use the staged tables until they are promoted to their final locations.
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from chartlake.operators.gold import TABLES, GoldTable
from chartlake.session import run_concurrently
from chartlake.sources import filesystem
from chartlake.sources.dataset import Dataset
from chartlake.sources.lake import Lake

_STAGING_DIR = "gold_staging"
# The marker file name is this prefix followed by the names of the tables in the build.
_COMMIT_MARKER_PREFIX = "committed"


def get_current_dataset(lake: Lake, table: GoldTable) -> Dataset:
    """Return a Gold table's latest committed dataset (Snappy Parquet, partitioned by region)."""
    staged_dataset = _staged(lake, table)
    is_committed = table.name in (_find_commit_marker(lake) or "").split("-")
    is_staged = is_committed and filesystem.exists(lake.spark, staged_dataset.path)
    return staged_dataset if is_staged else _get_final_dataset(lake, table)


def get_last_build_time(lake: Lake, table: GoldTable) -> int:
    """Return a table's last build time in epoch milliseconds, or 0 if it has never been built."""
    return filesystem.get_modification_time(
        lake.spark, f"{get_current_dataset(lake, table).path}/_SUCCESS"
    )


def replace_tables(lake: Lake, builds: Sequence[tuple[GoldTable, DataFrame]]) -> None:
    """Atomically overwrite and register the tables. If a staging write fails, none is replaced."""
    finalize_commit(lake)
    run_concurrently(
        lake.spark, [partial(_staged(lake, table).replace, df) for table, df in builds]
    )
    marker = "-".join([_COMMIT_MARKER_PREFIX, *(table.name for table, _ in builds)])
    filesystem.touch(lake.spark, lake.path(_STAGING_DIR, marker))
    finalize_commit(lake)
    for table, _ in builds:
        filesystem.delete_staged(lake.spark, _staged(lake, table).path)


def finalize_commit(lake: Lake) -> None:
    """Promote any committed tables still in staging to their final locations."""
    if marker := _find_commit_marker(lake):
        tables = [table for table in TABLES if table.name in marker.split("-")]
        run_concurrently(
            lake.spark, [partial(_register_new_build, lake, table) for table in tables]
        )
        run_concurrently(
            lake.spark,
            [partial(_promote_staged_table, lake, table) for table in tables],
        )
        archive_path = lake.path("progress/gold", f"{marker}-{uuid.uuid4().hex}")
        filesystem.move(lake.spark, {lake.path(_STAGING_DIR, marker): archive_path})


def _register_new_build(lake: Lake, table: GoldTable) -> None:
    """Point the catalog table at the new build.

    A first build has no existing files to replace, so it moves directly to its final location.
    """
    if not filesystem.exists(lake.spark, _get_final_dataset(lake, table).path):
        filesystem.move(
            lake.spark,
            {_staged(lake, table).path: _get_final_dataset(lake, table).path},
        )
    lake.register_table(table.name, get_current_dataset(lake, table))


def _promote_staged_table(lake: Lake, table: GoldTable) -> None:
    current_dataset = get_current_dataset(lake, table)
    final_dataset = _get_final_dataset(lake, table)
    if current_dataset.path != final_dataset.path:
        # The staged files are already partitioned by region, so copy them without a shuffle.
        replace(
            final_dataset, partition_by=(), outer=final_dataset.partition_by
        ).replace(current_dataset.read())
        lake.register_table(table.name, final_dataset)


def _find_commit_marker(lake: Lake) -> str | None:
    names = filesystem.list_names(lake.spark, lake.path(_STAGING_DIR))
    return next(
        (name for name in names if name.startswith(_COMMIT_MARKER_PREFIX)), None
    )


def _staged(lake: Lake, table: GoldTable) -> Dataset:
    return lake.dataset(f"{_STAGING_DIR}/{table.name}", table.schema, "region")


def _get_final_dataset(lake: Lake, table: GoldTable) -> Dataset:
    return lake.dataset(f"gold/{table.name}", table.schema, "region")
