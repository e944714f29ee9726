"""Streaming jobs that maintain aggregate tables. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame

from chartlake import schemas
from chartlake.operators import polling, quality
from chartlake.operators.gold import CHANNEL, GoldTable
from chartlake.operators.joins import materialize_lookup
from chartlake.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from chartlake.plans.running import RunningGold
from chartlake.session import shuffle_partitions
from chartlake.sources import stores
from chartlake.sources.journal import Journal
from chartlake.sources.lake import Lake
from chartlake.sources.scratch import materialise
from chartlake.streaming.feed import Feed, await_termination

_LOAD_DAY_STATE_PARTITIONS = 2


def update_gold(lake: Lake, feed: Feed, gold_table: GoldTable = CHANNEL) -> DataFrame:
    """Merge incoming observations into a Gold table, with exact distinct counts, and return it."""
    gold = RunningGold(lake, gold_table)
    observations_df = feed.read(lake.spark, schemas.DATED_TABLE).select(
        *RunningGold.INPUT_COLUMNS
    )
    await_termination(feed.start(lake, gold_table.name, observations_df, gold.fold_in))
    return gold.read()


def monitor_quality(
    lake: Lake, feed: Feed, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Maintain and return a table of data quality results per load date.

    Each task pre-aggregates its rows into a few counters per day. The state is just one small row
    per day, so it needs few partitions and the table is overwritten after each micro-batch.
    """
    daily_quality_df = quality.quality_by_load_day(
        feed.read(lake.spark, schemas.DATED_TABLE), thresholds
    )
    target = lake.dataset("monitoring/load_days", daily_quality_df.schema)

    def write_batch(snapshot_df: DataFrame, _load_id: str) -> None:
        target.replace(snapshot_df)

    with shuffle_partitions(lake.spark, _LOAD_DAY_STATE_PARTITIONS):
        query = feed.start(
            lake, "load_days", daily_quality_df, write_batch, output_mode="complete"
        )
    await_termination(query)
    return target.read()


def monitor_polling(lake: Lake, feed: Feed) -> DataFrame:
    """Maintain counts of API pages, failures, observations and videos per region and hour.

    A response counts toward its hour however late it arrives, so no watermark could bound a state
    store. Instead, video IDs are persisted per hour and each batch recomputes only affected hours.
    """
    page_videos_df = polling.explode_page_videos(
        feed.read(lake.spark, schemas.BRONZE_TABLES["api"])
    )
    hourly_schema = polling.aggregate_by_hour(page_videos_df).schema
    videos_journal = stores.polled_videos(lake)
    hourly_dataset = lake.dataset("monitoring/polling_hours", hourly_schema).by_day(
        "hour_start"
    )
    hourly_journal = Journal.inside(hourly_dataset)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_videos_df = materialise(polling.aggregate_by_video(batch_df))
        videos_journal.add_load(batch_videos_df, load_id)
        batch_hours_df = materialize_lookup(
            batch_videos_df.select("hour_start").distinct()
        )
        hourly_journal.recover()
        unchanged_df = hourly_dataset.read_partitions_of(batch_hours_df).join(
            batch_hours_df, "hour_start", "left_anti"
        )
        affected_df = videos_journal.target.read_partitions_of(batch_hours_df).join(
            batch_hours_df, "hour_start", "left_semi"
        )
        hourly_journal.rewrite(
            unchanged_df.select(*hourly_schema.names).unionByName(
                polling.aggregate_by_hour(affected_df)
            )
        )

    await_termination(feed.start(lake, "polling_hours", page_videos_df, write_batch))
    return hourly_journal.read().select(*hourly_schema.names)
