"""Parquet datasets with explicit schemas and safe write operations."""

import re
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chartlake import schemas
from chartlake.functions.dates import DATE_PARTITION_COLUMNS, derive_date_partitions
from chartlake.sources import filesystem
from chartlake.sources.rows import create_literal_df

LOAD_COLUMN = "load"
# Load ID for rows written by the most recent full overwrite.
BASE_LOAD_ID = "base"
# If this column is present, each partition is written as one file per distinct value.
FILE_NUMBER_COLUMN = "_file_number"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DAY_COLUMN = "_day"
# With fewer shuffle partitions than output partitions, tasks would have to sort rows by partition.
_MIN_WRITE_BUCKETS = 512


def validate_id(identifier: str) -> str:
    """Check that a load or change ID is safe to use in a file name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", identifier):
        raise ValueError(
            f"An id may hold only letters, digits, '-' and '_': {identifier!r}"
        )
    return identifier


@dataclass(frozen=True)
class Dataset:
    """A directory of Snappy-compressed Parquet files that supports one writer at a time.

    ``schema`` includes the partition columns. Rows are shuffled by ``partition_by`` to limit the
    number of files per partition. The ``outer`` and ``inner`` partition levels, above and below
    those columns, have low cardinality per write and need no shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    day_column: str | None = None
    outer: tuple[str, ...] = ()
    inner: tuple[str, ...] = ()

    def by_day(self, day_column: str = "trending_date") -> "Dataset":
        """Return a copy partitioned by ``year/month/day``, derived from ``day_column`` on write."""
        schema = schemas.add_fields(
            self.schema, **dict.fromkeys(DATE_PARTITION_COLUMNS, StringType())
        )
        return replace(
            self,
            schema=schema,
            partition_by=DATE_PARTITION_COLUMNS,
            day_column=day_column,
        )

    def by_load(self) -> "Dataset":
        """Return a copy with ``load`` as the innermost partition, for use with ``add_load``."""
        schema = schemas.add_fields(self.schema, **{LOAD_COLUMN: StringType()})
        return replace(self, schema=schema, inner=(LOAD_COLUMN,))

    @property
    def folders(self) -> tuple[str, ...]:
        """All partition columns, outermost first."""
        return (*self.outer, *self.partition_by, *self.inner)

    def has_files(self) -> bool:
        """Return whether the dataset contains data files, ignoring hidden metadata entries."""
        return any(
            name[0] not in "_." for name in filesystem.list_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read the dataset, returning an empty DataFrame if nothing has been written yet."""
        return self._read([self.path] if self.has_files() else [])

    def read_folders(self, patterns: list[str]) -> DataFrame:
        """Read the partition directories matching the glob patterns without listing the others."""
        return self._read(filesystem.glob_paths(self.spark, self.path, patterns))

    def read_load(self, load_id: str) -> DataFrame:
        """Read the partitions written by the given load."""
        return self.read_folders(
            ["*/" * (len(self.folders) - 1) + f"{LOAD_COLUMN}={validate_id(load_id)}"]
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions present in ``df``. Partition values must not need escaping."""
        return self.read_folders(
            list(map(self.folder_of, self._partitions_of(df).collect()))
        )

    @staticmethod
    def folder_of(partition: Row) -> str:
        """Build a partition path from values that need no escaping, such as dates and numbers."""
        return "/".join(
            f"{k}={v or NULL_PARTITION}" for k, v in partition.asDict().items()
        )

    def in_partitions_of(self, df: DataFrame) -> Column:
        """Build a partition-pruning predicate that matches the partitions present in ``df``.

        Only partition values are collected to the driver, as in any Spark partition listing.
        """
        if not self.partition_by:
            return F.lit(True)
        partition_key = F.to_json(F.struct(*self.outer, *self.partition_by))
        return partition_key.isin(
            [row[0] for row in self._partitions_of(df).select(partition_key).collect()]
        )

    def with_folders(self, df: DataFrame) -> DataFrame:
        """Add the partition columns that would be derived on write."""
        return df.withColumns(
            derive_date_partitions(F.to_date(self.day_column))
            if self.day_column
            else {}
        )

    def files(self) -> DataFrame:
        """List each data file's partition values, ``name`` and ``bytes`` without opening it."""
        files_df = create_literal_df(
            self.spark, [], StructType.fromDDL("path string, length long")
        )
        if self.has_files():
            files_df = self.spark.read.load(
                self.path, "binaryFile", recursiveFileLookup=True
            )
        partition_values = {
            name: F.regexp_extract("path", f".*/{name}=([^/]*)/", 1)
            for name in self.folders
        }
        return files_df.select(
            *(
                F.nullif(value, F.lit(NULL_PARTITION)).alias(name)
                for name, value in partition_values.items()
            ),
            F.substring_index("path", "/", -1).alias("name"),
            F.col("length").alias("bytes"),
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with ``df``."""
        self._overwrite(df, "static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(df, "dynamic")

    def store_empty_day(self, day: date | None) -> None:
        """Truncate a date partition, which ``replace_partitions`` cannot do."""
        partition_values = (
            day.isoformat().split("-") if day else [None] * len(DATE_PARTITION_COLUMNS)
        )
        partition_path = filesystem.join(
            self.path, self.folder_of(Row(*DATE_PARTITION_COLUMNS)(*partition_values))
        )
        data_schema = schemas.drop_fields(self.schema, *self.folders)
        Dataset(self.spark, partition_path, data_schema).replace(
            create_literal_df(self.spark, [], data_schema)
        )

    def add_load(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` to its own load partitions so a retry overwrites the previous attempt."""
        if LOAD_COLUMN not in self.inner:
            raise ValueError(f"{self.path} is not laid out by load")
        self.replace_partitions(df.withColumn(LOAD_COLUMN, F.lit(validate_id(load_id))))

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if paths != [self.path]:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        if self.day_column:
            day = F.to_date(self.day_column).alias(self.day_column)
            df = self.with_folders(df.select(*self.outer, day).distinct())
            return df.drop(self.day_column)
        return df.select(*self.outer, *self.partition_by).distinct()

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle rows by output partition. Rebalancing still splits skewed regions or dates."""
        if not self.partition_by:
            return df
        num_partitions = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), _MIN_WRITE_BUCKETS
        )
        if FILE_NUMBER_COLUMN in df.columns:
            return self.with_folders(df).repartition(
                num_partitions, *self.partition_by, FILE_NUMBER_COLUMN
            )
        if not self.day_column:
            return df.hint("rebalance", num_partitions, *self.partition_by)
        dated_df = df.withColumn(_DAY_COLUMN, F.to_date(self.day_column))
        return dated_df.hint("rebalance", num_partitions, _DAY_COLUMN).withColumns(
            derive_date_partitions(_DAY_COLUMN)
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        output_df = (
            self._gathered(df).select(*self.schema.names).to(self.schema.toNullable())
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.folders).parquet(self.path, compression="snappy")
