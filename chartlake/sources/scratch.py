"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources import filesystem

SCRATCH_DIR_CONF = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SCRATCH_DIR_CONF} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="chartlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return filesystem.join(get_scratch_root(spark), f"chartlake-{uuid.uuid4().hex}")


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared scratch storage, truncating its lineage.

    Unlike caching, this survives executor loss and lets Spark coalesce small partitions first.
    """
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def as_table(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Use this in iterative algorithms: a checkpoint inherits its plan's size estimate, which every
    join multiplies, whereas a table's size comes from its files. The table is written to a new
    directory that is deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.mode("errorifexists").parquet(path)
    hadoop_fs, hadoop_path = filesystem.locate(rows.sparkSession, path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class BucketedTable:
    """A scratch table bucketed by ``key``, so its ``rows`` can be repeatedly grouped or joined on
    that key without a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered just long
    enough to open it. It is written to a new directory, deleted on application exit at the latest.
    """

    def __init__(self, rows: DataFrame, key: str, buckets: int):
        spark = rows.sparkSession
        table_name = f"chartlake_{uuid.uuid4().hex}"
        self._storage, self._location = filesystem.locate(
            spark, new_scratch_path(spark)
        )
        path = self._storage.makeQualified(self._location).toString()
        writer = rows.write.bucketBy(_cap_bucket_count(spark, buckets), key)
        writer.saveAsTable(table_name, "parquet", "errorifexists", path=path)
        try:
            self._storage.deleteOnExit(self._location)
            self.rows = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def remove(self) -> None:
        """Delete the table's files immediately. ``rows`` can no longer be read afterwards."""
        self._storage.delete(self._location, True)


def generate_bucket_keys(spark: SparkSession, buckets: int) -> list[int]:
    """Return ascending long keys that each hash to a different bucket, and so a different task.

    Sequential keys (0, 1, 2, ...) would collide.
    """
    # Oversample by 20x so that a bucket is very unlikely to be left without a key.
    candidates_df = spark.range(20 * buckets)
    bucket_id = F.pmod(F.hash("id"), F.lit(_cap_bucket_count(spark, buckets)))
    return sorted(
        key for _, key in candidates_df.groupBy(bucket_id).agg(F.min("id")).collect()
    )


def _cap_bucket_count(spark: SparkSession, buckets: int) -> int:
    return min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
