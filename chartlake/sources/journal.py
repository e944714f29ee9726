"""Crash-safe dataset writes: an interruption at any point neither loses nor duplicates rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartlake import schemas
from chartlake.sources import filesystem
from chartlake.sources.dataset import LOAD_COLUMN, Dataset, validate_id

# Marker files in the staging directory: the operation (overwrite or append) that is committed but
# not yet applied, that marker's name once applied, and the prefix for each load in an append.
_REPLACING = "_replacing"
_ADDING = "_adding"
_DONE = "_done"
_LOAD_PREFIX = "_load-"
_STAGED_LOAD = "staged_load"


@dataclass(frozen=True)
class Journal:
    """Write-ahead journal that fully stages changes in ``path``, then applies them to ``target``.

    A run that fails before staging completes leaves the target unchanged. After that, the change is
    committed: ``read`` includes all of it, and ``recover``, run before every write, completes it.
    """

    target: Dataset
    path: str

    @classmethod
    def inside(cls, target: Dataset) -> "Journal":
        """Return a journal stored inside a partitioned dataset. A full overwrite deletes it."""
        return cls(target, filesystem.join(target.path, "_journal"))

    def read(self) -> DataFrame:
        """Read the dataset, including any committed but unapplied change, without modifying it."""
        target_df = self.target.read()
        columns = self.target.schema.names
        if self._is_marked(_ADDING):
            return target_df.unionByName(self._additions.read().select(*columns))
        if self._is_marked(_REPLACING):
            staged_df = self.target.with_folders(self._replacements())
            unchanged_df = target_df.filter(~self.target.in_partitions_of(staged_df))
            return unchanged_df.unionByName(staged_df.select(*columns))
        return target_df

    def recover(self) -> None:
        """Finish applying a committed change, if one is pending."""
        if self._is_marked(_ADDING):
            self._move_additions()
            for load_id in self.unfinished_loads():
                filesystem.touch(self._spark, self._load_marker(load_id))
            self._close(_ADDING)
        elif self._is_marked(_REPLACING):
            self.target.replace_partitions(self._replacements())
            self._close(_REPLACING)

    def apply(self, df: DataFrame) -> DataFrame:
        """Overwrite the partitions present in ``df``, or the whole target if it is unpartitioned.

        If ``df`` derives from the target, call ``recover`` before reading the target. Returns the
        staged rows, including columns the target does not store, valid until the next write.
        """
        self.recover()
        staging_dataset = Dataset(self._spark, self._staged(), df.schema)
        staging_dataset.replace(df)
        self._commit(_REPLACING)
        return staging_dataset.read()

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite as ``apply`` does, then delete the staged data files."""
        self.apply(df)
        for file in filesystem.glob_paths(self._spark, self._staged(), ["part-*"]):
            filesystem.delete_staged(self._spark, file)

    def add_load(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` as new files, unless ``load_id`` has already been appended."""
        self.add_loads(df.withColumn(LOAD_COLUMN, F.lit(load_id)), [load_id])

    def add_loads(self, df: DataFrame, load_ids: Sequence[str]) -> None:
        """Idempotently append several loads in one pass. ``load`` holds each row's load ID."""
        self.recover()
        if new_load_ids := [
            load_id for load_id in load_ids if not self.has_load(load_id)
        ]:
            new_df = df.filter(F.col(LOAD_COLUMN).isin(new_load_ids))
            self._additions.replace(new_df.withColumn(_STAGED_LOAD, F.col(LOAD_COLUMN)))
            for load_id in new_load_ids:
                filesystem.touch(self._spark, self._staged(_LOAD_PREFIX + load_id))
            self._commit(_ADDING)

    def has_load(self, load_id: str) -> bool:
        """Return whether a load has been appended, even if its files have since been compacted."""
        return filesystem.exists(self._spark, self._load_marker(load_id))

    def unfinished_loads(self) -> list[str]:
        """Return the IDs of loads whose files may be only partially moved into the target."""
        names = (
            filesystem.list_names(self._spark, self._staged())
            if self._is_marked(_ADDING)
            else []
        )
        return [
            name.removeprefix(_LOAD_PREFIX)
            for name in names
            if name.startswith(_LOAD_PREFIX)
        ]

    def changed_at(self) -> int:
        """Return the time of the last change in epoch milliseconds, or 0 if there was none."""
        markers = (
            f"{self.path}/changed",
            self._staged(_ADDING),
            self._staged(_REPLACING),
        )
        return max(
            filesystem.get_modification_time(self._spark, marker) for marker in markers
        )

    def _commit(self, marker: str) -> None:
        filesystem.touch(self._spark, self._staged(marker))
        self.recover()

    def _close(self, marker: str) -> None:
        filesystem.touch(self._spark, f"{self.path}/changed")
        filesystem.move(self._spark, {self._staged(marker): self._staged(_DONE)})

    def _move_additions(self) -> None:
        """Move each staged file into its target partition, prefixing its name with the load ID."""
        depth, moves = len(self._additions.folders), {}
        for file in filesystem.glob_paths(
            self._spark, self._staged(), ["*/" * depth + "part-*"]
        ):
            *partition_dirs, load_dir, file_name = file.split("/")[-depth - 1 :]
            file_name = f"{load_dir.removeprefix(f'{_STAGED_LOAD}=')}-{file_name}"
            moves[file] = filesystem.join(self.target.path, *partition_dirs, file_name)
        filesystem.move(self._spark, moves)

    @property
    def _additions(self) -> Dataset:
        schema = schemas.add_fields(self.target.schema, **{_STAGED_LOAD: StringType()})
        return replace(
            self.target, path=self._staged(), schema=schema, inner=(_STAGED_LOAD,)
        )

    def _replacements(self) -> DataFrame:
        return self._spark.read.parquet(self._staged())

    @property
    def _spark(self) -> SparkSession:
        return self.target.spark

    def _staged(self, *parts: str) -> str:
        return filesystem.join(self.path, "rows", *parts)

    def _is_marked(self, marker: str) -> bool:
        return filesystem.exists(self._spark, self._staged(marker))

    def _load_marker(self, load_id: str) -> str:
        return filesystem.join(self.path, "loads", validate_id(load_id))
