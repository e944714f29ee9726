"""Tests for datasets, the journal, the lake and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from chartlake import schemas
from chartlake.session import run_concurrently
from chartlake.sources import filesystem, scratch
from chartlake.sources.dataset import Dataset
from chartlake.sources.inputs import read_for_parsing
from chartlake.sources.journal import Journal
from chartlake.sources.lake import Lake
from chartlake.sources.rows import create_literal_df
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.tables import list_data_files, make_df, make_observation

COUNTS_SCHEMA = schemas.struct(id=LongType(), region=StringType())


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, COUNTS_SCHEMA)


def test_partition_values_stay_strings_with_special_characters_in_root(
    spark, tmp_path, rows
):
    lake = Lake.open(spark, str(tmp_path / "it's a lake"))
    dataset = lake.dataset("counts", COUNTS_SCHEMA, "region")
    values = [(1, "01"), (2, "1"), (3, None)]
    dataset.replace(rows(*values))
    lake.register_table("counts", dataset)
    assert_same_rows(dataset.read(), values)
    assert_same_rows(lake.table("counts"), values)
    assert lake.columns("counts") == [("id", "bigint"), ("region", "string")]


def test_partition_filter_matches_null_partition(lake, rows):
    dataset = lake.dataset("counts", COUNTS_SCHEMA, "region")
    dataset.replace(rows((1, "US"), (2, None), (3, "null")))
    partition_filter = dataset.in_partitions_of(rows((0, None), (0, "DE")))
    assert_same_rows(dataset.read().filter(partition_filter), [(2, None)])
    assert_same_rows(dataset.read().filter(~partition_filter), [(1, "US"), (3, "null")])


def test_reading_by_day_or_load_lists_only_matching_partitions(spark, lake):
    def make_observations_for_days(*days):
        dates = [day and date(2024, 3, day) for day in days]
        return make_df(
            spark, [make_observation(trending_date=day) for day in dates], schemas.DATED
        )

    dataset = lake.dataset("days", schemas.DATED).by_day().by_load()
    dataset.add_load(make_observations_for_days(1, 2, None), "a")
    dataset.add_load(make_observations_for_days(2, 3), "ab")
    selected_days_df = dataset.read_partitions_of(
        make_observations_for_days(2, 9, None)
    )
    for actual_df, expected in [
        (selected_days_df, [("02", "a"), ("02", "ab"), (None, "a")]),
        (dataset.read_load("ab"), [("02", "ab"), ("03", "ab")]),
        (dataset.read_load("b"), []),
        (dataset.read_partitions_of(make_observations_for_days()), []),
    ]:
        assert_same_rows(actual_df.select("day", "load"), expected)
        assert len(actual_df.inputFiles()) == len(expected)


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    region = F.when(F.col("id") < 10, "DE").otherwise("US")
    dataset = lake.dataset("counts", COUNTS_SCHEMA, "region")
    dataset.replace(spark.range(200_000, numPartitions=8).withColumn("region", region))
    assert len(list_data_files(f"{dataset.path}/region=US")) >= 4
    assert len(list_data_files(f"{dataset.path}/region=DE")) == 1
    assert dataset.read().count() == 200_000


def test_add_load_requires_load_partitioning_and_valid_id(lake, rows):
    dataset = lake.dataset("counts", COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="by load"):
        dataset.add_load(rows(), "first")
    with pytest.raises(ValueError, match="only letters"):
        dataset.by_load().add_load(rows(), "../elsewhere")


def test_journal_recovers_target_after_interrupted_write(lake, rows):
    target = lake.dataset("counts", COUNTS_SCHEMA)
    target.replace(rows((1, "US")))
    journal = Journal(target, lake.path("journal"))
    with stopped_at(Dataset, "replace_partitions"):
        journal.apply(target.read().withColumn("id", F.col("id") + 1))
    target.replace(rows())
    assert_same_rows(journal.read(), [(2, "US")])
    journal.recover()
    recovered_files = list_data_files(target.path)
    journal.recover()
    assert list_data_files(target.path) == recovered_files
    assert_same_rows(target.read(), [(2, "US")])


def test_partially_moved_load_is_fully_readable_and_retry_is_idempotent(
    lake, rows, monkeypatch
):
    journal = Journal.inside(lake.dataset("counts", COUNTS_SCHEMA, "region"))
    original_move = filesystem.move
    load_rows = [(1, "US"), (2, "DE"), (3, None)]
    with monkeypatch.context() as patch:
        patch.setattr(
            filesystem,
            "move",
            lambda spark, moves: original_move(spark, dict([moves.popitem()])),
        )
        with stopped_at(filesystem, "move", after=True):
            journal.add_load(rows(*load_rows), "first")
    assert journal.target.read().count() == 1 and journal.unfinished_loads() == [
        "first"
    ]
    assert_same_rows(journal.read(), load_rows)
    journal.add_load(rows(*load_rows), "first")
    assert_same_rows(journal.target.read(), load_rows)


def test_lakes_share_tables_only_if_they_share_a_root(spark, lake):
    lake.declare_table("counts", lake.dataset("counts", COUNTS_SCHEMA))
    assert Lake.open(spark, lake.root).relations() == {"counts"}
    assert Lake.open(spark).relations() == set()


def test_lake_open_rejects_directory_with_unrelated_content(spark, tmp_path):
    (tmp_path / "gold").mkdir()
    with pytest.raises(FileExistsError):
        Lake.open(spark, str(tmp_path))


def test_intermediate_results_are_written_under_scratch_root(spark):
    scratch_root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    (file_uri,) = scratch.as_table(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(file_uri.removeprefix("file://")).is_relative_to(scratch_root)


def test_cluster_requires_configured_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.SCRATCH_DIR_CONF):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_large_row_group_is_parsed_by_multiple_tasks(spark, large_dir, odd_dir):
    parallelism = spark.sparkContext.defaultParallelism
    assert read_for_parsing(spark, large_dir, "csv").rdd.getNumPartitions() >= min(
        parallelism, 4
    )
    assert read_for_parsing(spark, odd_dir, "csv").rdd.getNumPartitions() == 1


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
