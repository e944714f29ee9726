"""Incrementally load new Bronze files into Silver, exactly once."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.dates import timestamp_ntz_literal
from chartlake.operators import conversion, inspection
from chartlake.operators.joins import broadcast_if_small, union_all, find_new_rows
from chartlake.session import run_concurrently
from chartlake.sources import stores
from chartlake.sources.dataset import LOAD_COLUMN
from chartlake.sources.inputs import read_bronze, repartition_for_parallelism
from chartlake.sources.lake import Lake
from chartlake.sources.ledger import MAX_LOAD_ID, LoadLedger
from chartlake.sources.scratch import materialise

# A known path with a different landing time counts as a new file.
_FILE_ARRIVAL_KEY = ["file_path", "landed_at"]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalLoader:
    """Incrementally appends to each source's Silver and quarantine tables.

    A load's files are recorded before any rows are written, and the load becomes visible only once
    all its sources are written. An interrupted load is retried with the same files and load id.
    Files already ingested by a rebuild, a stream or a repair are skipped.
    """

    lake: Lake
    ledger: LoadLedger

    @classmethod
    def open(cls, lake: Lake) -> "IncrementalLoader":
        """Create a loader for the lake that resumes where the last run ended."""
        return cls(lake, stores.loading_ledger(lake))

    def run(self, bronze: Mapping[str, DataFrame]) -> list[str]:
        """Retry any interrupted loads, then load new files. Return the committed load ids."""
        load_ids = self.ledger.unfinished()
        for load_id in load_ids:
            log.warning(
                "Repeating load %s, which was stopped before it finished", load_id
            )
            self._load(bronze, self.ledger.files_of(load_id), load_id)
        landed_files = union_all(
            df.select(F.lit(source).alias("dataset"), *_FILE_ARRIVAL_KEY)
            for source, df in bronze.items()
        )
        loaded_files = union_all(
            [self.ledger.finished_files(), *map(self._stored_by_others, bronze)]
        )
        new_files = materialise(find_new_rows(landed_files, loaded_files))
        if not new_files.isEmpty():
            load_ids.append(self.ledger.begin(new_files))
            self._load(bronze, new_files, load_ids[-1])
        return load_ids

    def read(self) -> DataFrame:
        """Read the Silver rows from all committed loads."""
        committed_df = union_all(
            stores.read_committed_silver(self.lake, source)
            for source in schemas.SOURCES
        )
        return committed_df.select(*schemas.CONVERTED.names)

    def _stored_by_others(self, source: str) -> DataFrame:
        df = (
            stores.source_silver(self.lake, source)
            .journal.read()
            .filter(F.col(LOAD_COLUMN) > MAX_LOAD_ID)
        )
        return df.select(F.lit(source).alias("dataset"), *_FILE_ARRIVAL_KEY)

    def _load(
        self, bronze: Mapping[str, DataFrame], files: DataFrame, load_id: str
    ) -> None:
        file_lookup = broadcast_if_small(files)

        def load_source(source: str, min_landed_at: datetime) -> None:
            # A literal lower bound is pushed down, so the scan skips the text of older row groups.
            is_recent = F.col("landed_at") >= timestamp_ntz_literal(min_landed_at)
            source_files = file_lookup.filter(F.col("dataset") == source)
            raw_df = repartition_for_parallelism(bronze[source].filter(is_recent)).join(
                source_files, _FILE_ARRIVAL_KEY, "left_semi"
            )
            converted_df = conversion.CONVERTERS[source](raw_df)
            stores.source_silver(self.lake, source).add_load(converted_df, load_id)

        source_bounds = files.groupBy("dataset").agg(F.min("landed_at")).collect()
        run_concurrently(
            self.lake.spark, [partial(load_source, *row) for row in source_bounds]
        )
        self.ledger.finish(load_id)
        log.info("Stored load %s", load_id)


def load_new_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load unprocessed Bronze files and return Silver's control totals."""
    loader = IncrementalLoader.open(lake or Lake.open(spark))
    loader.run(read_bronze(spark, data_dir))
    return inspection.control_totals(
        loader.read(), "source_format", "region", "trending_date"
    )
