"""A file-based streaming source and helpers for running streaming queries over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartlake import schemas
from chartlake.sources.lake import Lake

# By default, Spark ignores files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """Streams Parquet files from ``folder``, at most ``files_per_batch`` per micro-batch.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available files and exits. Either way, the next run resumes from its checkpoint.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of the given input table."""
        return (
            spark.readStream.schema(schemas.INPUT_TABLES[table_name])
            .options(
                maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
            )
            .parquet(self.folder)
        )

    def start(
        self,
        lake: Lake,
        job_name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each batch and a replay-stable load ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", lake.path("progress", job_name))
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, f"batch-{batch_id:010d}"
                )
            )
            .trigger(**trigger)
            .start()
        )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
