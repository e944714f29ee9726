"""A durable record of which delivered files went into which load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, TimestampNTZType

from chartlake import schemas
from chartlake.functions.quoting import quote_text
from chartlake.sources import filesystem
from chartlake.sources.dataset import LOAD_COLUMN, Dataset

MANIFEST_SCHEMA = schemas.struct(
    dataset=StringType(), file_path=StringType(), landed_at=TimestampNTZType()
)
# Load IDs are fixed-width. IDs of loads appended by other writers start with a letter.
MAX_LOAD_ID = "99999999"


@dataclass(frozen=True)
class LoadLedger:
    """Log of sequential loads. Each writes its manifest, then its data, and is then committed."""

    spark: SparkSession
    path: str

    def begin(self, files_df: DataFrame) -> str:
        """Write the manifest for a new load and return its ID."""
        load_id = f"{len(self._marked('begun')) + 1:08d}"
        self._manifest(load_id).replace(files_df)
        self._mark("begun", load_id)
        return load_id

    def finish(self, load_id: str) -> None:
        """Commit a load, recording that every file in its manifest has been loaded."""
        self._mark("finished", load_id)

    def unfinished(self) -> list[str]:
        """Return the IDs of loads that were started but not committed, oldest first."""
        return sorted(self._marked("begun") - self._marked("finished"))

    def files_of(self, load_id: str) -> DataFrame:
        """Return the files in a load's manifest."""
        return self._manifest(load_id).read()

    def finished_files(self) -> DataFrame:
        """Return the files of all committed loads."""
        manifests = Dataset(
            self.spark, filesystem.join(self.path, "files"), MANIFEST_SCHEMA
        ).by_load()
        return self.only_finished(manifests.read()).drop(LOAD_COLUMN)

    def only_finished(self, df: DataFrame) -> DataFrame:
        """Filter out rows from uncommitted loads. ``df`` must have a ``load`` column."""
        return df.filter(self.finished_condition())

    def finished_condition(self, *extra_pending_ids: str) -> str:
        """Build a SQL predicate on ``load`` excluding currently uncommitted and future loads."""
        latest_id = quote_text(max(self._marked("begun"), default="0"))
        excluded_ids = ", ".join(
            map(quote_text, ["", *self.unfinished(), *extra_pending_ids])
        )
        return f"({LOAD_COLUMN} <= {latest_id} OR {LOAD_COLUMN} > '{MAX_LOAD_ID}') AND {LOAD_COLUMN} NOT IN ({excluded_ids})"

    def _manifest(self, load_id: str) -> Dataset:
        manifest_path = filesystem.join(self.path, "files", f"{LOAD_COLUMN}={load_id}")
        return Dataset(self.spark, manifest_path, MANIFEST_SCHEMA)

    def _mark(self, state: str, load_id: str) -> None:
        filesystem.touch(self.spark, filesystem.join(self.path, state, load_id))

    def _marked(self, state: str) -> set[str]:
        return set(filesystem.list_names(self.spark, filesystem.join(self.path, state)))
