"""Incrementally maintained Gold tables, whose update cost scales with the size of each load."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from chartlake import schemas
from chartlake.operators import gold, running
from chartlake.operators.gold import GoldTable
from chartlake.operators.joins import prefilter_by_hash, union_all, find_new_rows
from chartlake.sources import filesystem
from chartlake.sources.dataset import Dataset
from chartlake.sources.inputs import read_dated
from chartlake.sources.journal import Journal
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialise

BUCKET_BYTES = 32 * 1024 * 1024
MAX_BUCKET_FILES = 16
_BYTES_PER_MEASURE_ROW = 32
_TOTALS, _COUNTED = "totals", "counted"


class RunningGold:
    """A Gold table stored as partial aggregates plus the values seen by its distinct counts.

    Each load appends to both atomically and rewrites neither. Both are hash-bucketed. Whenever the
    state doubles in size, new rows go to a new generation with twice as many buckets, so bucket
    size stays near ``bucket_bytes`` and a lookup reads one bucket per generation.
    A bucket is compacted when it has more than ``max_bucket_files`` files.
    """

    INPUT_COLUMNS = (*gold.GRAIN_COLUMNS, "view_count", "like_count")

    def __init__(
        self,
        lake: Lake,
        table: GoldTable,
        bucket_bytes: int = BUCKET_BYTES,
        max_bucket_files: int = MAX_BUCKET_FILES,
    ) -> None:
        self.lake, self.table = lake, table
        self.bucket_bytes = bucket_bytes
        self.max_bucket_files = max_bucket_files
        schema = schemas.add_fields(
            running.state_schema(table), part=StringType(), bucket=LongType()
        )
        state_path = lake.path("gold_running", table.name)
        self.state = Dataset(
            lake.spark, state_path, schema, ("bucket",), outer=("part",)
        )
        self.journal = Journal.inside(self.state)
        self.identity = [*table.keys, *running.DISTINCT_VALUE_COLUMNS]

    def fold_in(self, observations: DataFrame, load_id: str) -> bool:
        """Merge a load into the table. Skip it and return False if it was already merged."""
        self.journal.recover()
        if self.journal.has_load(load_id):
            return False
        pre_aggregated_df = materialise(gold.pre_aggregate(gold.tally(observations)))
        candidates_df = running.extract_values_to_count(self.table, pre_aggregated_df)
        seen_df = self.remembered_near(candidates_df)
        if seen_df.inputFiles():
            seen_df = prefilter_by_hash(seen_df, candidates_df)
        new_values_df = materialise(find_new_rows(candidates_df, seen_df))

        parts = {
            _TOTALS: running.build_partial_aggregates(
                self.table, pre_aggregated_df, new_values_df
            ),
            _COUNTED: new_values_df,
        }
        updates_df = union_all(
            df.withColumn("part", F.lit(part)) for part, df in parts.items()
        )
        updates_df = updates_df.withColumn(
            "bucket", self._bucket(self._generation_for(pre_aggregated_df.count()))
        )
        self.journal.add_load(updates_df, load_id)
        self._merge_crowded(self.state.read_partitions_of(updates_df).inputFiles())
        return True

    def remembered_near(self, candidates_df: DataFrame) -> DataFrame:
        """Read previously seen values from only the buckets that could contain a candidate."""
        buckets = F.array(*map(self._bucket, self._generations())).cast("array<long>")
        partitions_df = candidates_df.select(
            F.lit(_COUNTED).alias("part"), F.explode(buckets).alias("bucket")
        )
        return self.state.read_partitions_of(partitions_df).select(*self.identity)

    def read(self) -> DataFrame:
        """Read the table without the comment total, since dated Silver has no comment counts."""
        return self.as_gold().drop(self.table.column_of("comments"))

    def as_gold(self) -> DataFrame:
        """Return the table with the same columns as a full build."""
        expressions = running.gold_column_expressions(self.table)
        measures = [
            F.expr(expressions[name]).alias(name) for name in self.table.measures
        ]
        partials_df = self.journal.read().filter(F.col("part") == _TOTALS)
        return partials_df.groupBy(*self.table.keys).agg(*measures).select(*expressions)

    def register(self) -> None:
        """Register the Gold table in the catalog as a view that rolls up the partial aggregates."""
        name = f"{self.table.name}_partials"
        path = f"{self.state.path}/part={_TOTALS}"
        schema = schemas.drop_fields(
            self.state.schema, "part", *running.DISTINCT_VALUE_COLUMNS
        )
        self.lake.register_table(
            name, replace(self.state, path=path, schema=schema, outer=())
        )
        select_list = ", ".join(
            f"{sql} AS {alias}"
            for alias, sql in running.gold_column_expressions(self.table).items()
        )
        grouped_source = (
            f"{self.lake.qualified(name)} GROUP BY {', '.join(self.table.keys)}"
        )
        self.lake.drop_table(self.table.name)
        self.lake.replace_view(
            self.table.name, [f"SELECT {select_list} FROM {grouped_source}"]
        )

    def _bucket(self, generation: int) -> Column:
        """Return the hash bucket id, in ``[2 ** generation, 2 ** (generation + 1))``."""
        return F.pmod(F.xxhash64(*self.identity), F.lit(2**generation)) + 2**generation

    def _generations(self) -> list[int]:
        generations_path = filesystem.join(self.state.path, "_generations")
        return [
            int(name)
            for name in filesystem.list_names(self.lake.spark, generations_path)
        ]

    def _generation_for(self, new_row_count: int) -> int:
        """Record and return the generation sized for the state plus the new pre-aggregated rows."""
        state_bytes = (
            filesystem.size(self.lake.spark, self.state.path)
            if self.state.has_files()
            else 0
        )
        generation = (
            (state_bytes + new_row_count * _BYTES_PER_MEASURE_ROW) // self.bucket_bytes
        ).bit_length()
        marker_path = filesystem.join(self.state.path, "_generations", str(generation))
        filesystem.touch(self.lake.spark, marker_path)
        return generation

    def _merge_crowded(self, files: Sequence[str]) -> None:
        file_counts = Counter(map(dirname, files))
        paths_to_compact = [
            path for path, count in file_counts.items() if count > self.max_bucket_files
        ]
        if paths_to_compact:
            df = self.state.read_folders(
                ["/".join(path.split("/")[-2:]) for path in paths_to_compact]
            )
            grouped = df.groupBy(*self.state.folders, *self.identity)
            self.journal.rewrite(grouped.agg(*running.merged_measures(self.table)))


def merge_load(
    spark: SparkSession,
    data_dir: str,
    lake: Lake,
    load_id: str,
    gold_table: GoldTable = gold.CATEGORY,
) -> DataFrame:
    """Merge a load of dated Silver into a running Gold table. Idempotent per load id."""
    running_table = RunningGold(lake, gold_table)
    running_table.fold_in(read_dated(spark, data_dir), load_id)
    return running_table.read()
