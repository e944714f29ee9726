"""Tests that shard assignment is balanced, complete and deterministic."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chartlake.llm import jobs
from chartlake.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df


def group_by_shard(df):
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.slot):
        shards[row.shard].append(row)
    for rows in shards.values():
        assert [row.slot for row in rows] == list(range(len(rows)))
    return shards


def assert_shards_balanced(shards, num_shards, tolerance):
    sizes = [sum(row.size for row in shards[shard]) for shard in range(num_shards)]
    assert sizes == pytest.approx([sum(sizes) / num_shards] * num_shards, rel=tolerance)


def test_corpus_shards_are_balanced_without_python_udfs(spark, large_dir):
    result_df = jobs.shard_assignments(spark, large_dir)
    assert_shards_balanced(group_by_shard(result_df), jobs.SHARDS, 0.05)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_only_oversized_groups_are_split_across_shards(spark):
    group_expr = "if(id % 3 = 0, null, id div 6) AS group"
    records_df = spark.range(30_000).selectExpr("id", "id % 50 + 1 AS size", group_expr)
    shards = group_by_shard(
        assign_shards(records_df, 10, F.col("size"), F.col("id"), F.col("group"))
    )
    assert_shards_balanced(shards, 10, 0.05)
    shards_by_group = defaultdict(set)
    for shard, rows in shards.items():
        for row in rows:
            shards_by_group[row.group].add(shard)
    assert {
        group for group, shard_ids in shards_by_group.items() if len(shard_ids) > 1
    } == {None}


def test_many_small_records_produce_nearly_equal_shards(spark):
    records_df = spark.range(50_000).selectExpr("id", "id % 50 + 1 AS size")
    assert_shards_balanced(
        group_by_shard(assign_shards(records_df, 6, F.col("size"), F.col("id"))),
        6,
        0.002,
    )


def test_assignment_is_independent_of_input_partitioning(spark):
    records_df = spark.range(2000).selectExpr("id", "id * id % 997 AS size")
    input_dfs = records_df.repartition(1), records_df.repartition(7)
    assert_same_rows(
        *(assign_shards(df, 5, F.col("size"), F.col("id")) for df in input_dfs)
    )


def test_records_with_null_sizes_are_balanced_by_count(spark):
    shards = group_by_shard(
        assign_shards(spark.range(900), 3, F.lit(None), F.col("id"))
    )
    assert [len(shards[shard]) for shard in range(3)] == pytest.approx(
        [300] * 3, rel=0.1
    )


def test_handles_duplicates_nulls_size_outliers_and_column_name_collisions(spark):
    rows = [
        (*row, "k", "s") for row in [(1, 5)] * 40 + [(None, None), (2, 10**12), (3, -1)]
    ]
    records_df = make_df(spark, rows, "id long, size long, _key0 string, SHARD string")
    result_df = assign_shards(records_df, 4, F.col("size"), F.col("id"))
    assert result_df.columns == ["id", "size", "_key0", "shard", "slot"]
    assert [
        row._key0 for shard in group_by_shard(result_df).values() for row in shard
    ] == ["k"] * 43


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), 2, F.lit(1), F.col("id")), str(tmp_path / "out")
    )
    slots = []
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots.append(
            [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        )
    assert slots == [list(range(len(shard_slots))) for shard_slots in slots]
    assert sum(map(len, slots)) == 500
