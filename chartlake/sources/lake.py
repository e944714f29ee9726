"""A data lake, made up of a root directory for its data and a catalog database for its tables."""

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake.functions.quoting import quote_name, quote_text
from chartlake.sources import filesystem, scratch
from chartlake.sources.dataset import Dataset

_MARKER_FILE = "_chartlake"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Storage for job output. All tables are external, so dropping one keeps its files."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def at(cls, spark: SparkSession, root: str, database: str | None = None) -> "Lake":
        """Return a handle for reading the files of the lake at ``root``, without creating anything.

        The default database name is derived from the root, so two lakes never share tables.
        """
        root = filesystem.qualify_path(spark, root)
        digest = hashlib.sha256(root.encode()).hexdigest()
        return cls(spark, root, database or f"chartlake_{digest[:12]}")

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> "Lake":
        """Open or create a lake and its database. ``root`` defaults to a new scratch directory.

        Jobs overwrite their previous output inside a lake, so a non-empty directory that is not
        already a lake is rejected.
        """
        lake = cls.at(spark, root or scratch.new_scratch_path(spark), database)
        entries = set(filesystem.list_names(spark, lake.root))
        if not entries:
            filesystem.touch(spark, lake.path(_MARKER_FILE))
        elif _MARKER_FILE not in entries:
            raise FileExistsError(f"{lake.root} is neither empty nor a lake")
        location = quote_text(lake.path("catalog"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(lake.database)} LOCATION {location}"
        )
        log.info("Using the lake at %s with the database %s", lake.root, lake.database)
        return lake

    def exists(self) -> bool:
        """Return whether the root has been initialized as a lake."""
        return filesystem.exists(self.spark, self.path(_MARKER_FILE))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return filesystem.join(self.root, *parts)

    def dataset(
        self, relative_path: str, schema: StructType, *partition_by: str
    ) -> Dataset:
        """Return the Parquet dataset at a path relative to the lake root."""
        return Dataset(self.spark, self.path(relative_path), schema, partition_by)

    def store(self, relative_path: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned dataset with ``df`` and read it back."""
        dataset = self.dataset(relative_path, df.schema)
        dataset.replace(df)
        return dataset.read()

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a table or view in the lake."""
        return f"{quote_name(self.database)}.{quote_name(name)}"

    def table(self, name: str) -> DataFrame:
        """Read a registered table or view."""
        return self.spark.table(self.qualified(name))

    def declare_table(self, name: str, dataset: Dataset) -> None:
        """Create or replace a table over existing Parquet files, using their declared schema."""
        partition_columns = ", ".join(map(quote_name, dataset.folders))
        location = quote_text(filesystem.qualify_path(self.spark, dataset.path))
        self.drop_table(name)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({dataset.schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_columns}) " if partition_columns else "")
            + f"LOCATION {location}"
        )

    def discover_partitions(self, name: str) -> None:
        """Add a table's unregistered partitions to the catalog without modifying any files."""
        self.spark.catalog.recoverPartitions(self.qualified(name))

    def register_table(self, name: str, dataset: Dataset) -> None:
        """Create or replace a table over a dataset and register its existing partitions."""
        self.declare_table(name, dataset)
        if dataset.folders and dataset.has_files():
            self.discover_partitions(name)

    def partitions(self, name: str) -> DataFrame:
        """List a table's registered partitions as ``column=value/...`` in column ``partition``."""
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}")

    def overwrite_partition(
        self, name: str, column: str, value: str, df: DataFrame
    ) -> None:
        """Overwrite one partition with the matching rows of ``df``, emptying it if none match."""
        self.spark.sql(
            f"INSERT OVERWRITE {self.qualified(name)} PARTITION ({quote_name(column)} = {{value}}) "
            "SELECT * FROM {rows}",
            value=value,
            rows=df.filter(df[column] == value).drop(column).hint("rebalance"),
        )

    def drop_table(self, name: str) -> None:
        """Drop the table or view with this name from the catalog, if it exists."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            views = self.spark.sql(
                f"SHOW VIEWS IN {quote_name(self.database)}"
            ).collect()
            is_view = any(
                view.viewName == name and not view.isTemporary for view in views
            )
            self.spark.sql(
                f"DROP {'VIEW' if is_view else 'TABLE'} {self.qualified(name)}"
            )

    def replace_view(self, name: str, queries: Iterable[str]) -> None:
        """Create or replace a view as the UNION ALL of the given SELECT statements."""
        definition = " UNION ALL ".join(queries)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {definition}")

    def databases(self) -> set[str]:
        """Return the names of all databases in the catalog."""
        return {row.namespace for row in self.spark.sql("SHOW DATABASES").collect()}

    def relations(self) -> set[str]:
        """Return the names of the tables and views in the lake's database."""
        tables = self.spark.sql(f"SHOW TABLES IN {quote_name(self.database)}").collect()
        return {row.tableName for row in tables if not row.isTemporary}

    def columns(self, name: str) -> list[tuple[str, str]]:
        """Return the column names and types of a table or view, in catalog order."""
        columns = []
        for row in self.spark.sql(f"DESCRIBE {self.qualified(name)}").collect():
            if row.col_name.startswith("#"):
                break
            columns.append((row.col_name, row.data_type))
        return columns
