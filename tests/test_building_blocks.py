"""Tests for join, row numbering, median and connected component operators."""

from collections import Counter
from itertools import pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from chartlake.operators import aliases
from chartlake.operators.joins import join_on, salted_join, find_new_rows
from chartlake.operators.medians import summarise_with_median
from chartlake.operators.ranking import with_row_number
from tests.comparison import assert_same_rows
from tests.tables import make_df, make_observation


def test_join_is_null_safe(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, left int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key string, right int")
    joined_df = join_on(left_df, right_df, ["key"], "full")
    assert_same_rows(joined_df, [(None, 1, 3), ("", 2, None), ("b", None, 4)])


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(3_000).select(
        "id", F.when(F.col("id") < 100, F.col("id")).alias("key")
    )
    joined_df = salted_join(
        df, df.groupBy("key").count(), ["key"], "count", rows_per_task=30
    )
    assert_same_rows(
        joined_df, [(n, n, 1) if n < 100 else (n, None, 2_900) for n in range(3_000)]
    )
    partition_ids = joined_df.select(F.spark_partition_id()).collect()
    assert max(Counter(partition_ids).values()) < 1_000


def test_find_new_rows_deduplicates_and_excludes_existing_rows(spark):
    incoming_df = spark.createDataFrame(
        2 * [(None, 1), ("", 1), (None, None)], "a string, b int"
    )
    existing_df = spark.createDataFrame(
        [(1, None, "extra"), (9, "z", "")], "b int, a string, c string"
    )
    assert_same_rows(find_new_rows(incoming_df, existing_df), [("", 1), (None, None)])


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for row_count in (0, 1, 3, 1_000):
        numbered_df = with_row_number(
            spark.range(row_count).repartition(5), [F.desc("id")]
        )
        assert_same_rows(numbered_df, enumerate(reversed(range(row_count)), start=1))


def test_histogram_medians_are_exact(spark):
    rng = Random(5)
    groups = {
        group: rng.choices([None, -3, 0, 1, 8, 9], k=group) for group in range(1, 40)
    }
    histogram_df = spark.createDataFrame(
        [
            (group, *entry)
            for group, values in groups.items()
            for entry in Counter(values).items()
        ],
        "key int, value long, weight long",
    )
    non_null_values = {
        group: [v for v in values if v is not None] for group, values in groups.items()
    }
    assert_same_rows(
        summarise_with_median(histogram_df, ["key"], "value", "weight", "median"),
        [
            (group, median(values) if values else None)
            for group, values in non_null_values.items()
        ],
    )


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


GRAPHS = {
    "sorted chain": list(pairwise(range(600))),
    "shuffled chain": list(pairwise(Random(1).sample(range(600), 600))),
    "star around the greatest": [(node, 600) for node in range(600)],
    "sparse": [Random(seed).sample(range(600), 2) for seed in range(330)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_converge_in_few_iterations(spark, monkeypatch, shape):
    calls, original_as_table = [], aliases.as_table
    monkeypatch.setattr(
        aliases, "as_table", lambda df: calls.append(1) or original_as_table(df)
    )
    edges = {(max(edge), min(edge)) for edge in GRAPHS[shape]}
    components_df = aliases.find_connected_components(
        spark.createDataFrame(sorted(edges), "high int, low int")
    )
    assert_same_rows(components_df, reference_connected_components(GRAPHS[shape]))
    assert len(calls) <= 15


def test_only_valid_video_ids_link_channel_titles(spark):
    observations = [
        ("aaaaaaaaaaa", "Old name"),
        ("aaaaaaaaaaa", "New name"),
        ("bbbbbbbbbbb", "Old name"),
        ("bbbbbbbbbbb", "OLD NAME"),
        ("#NAME?", "Old name"),
        ("#NAME?", "Stranger"),
        ("bbbbbbbbbbb", ""),
    ]
    rows = [
        make_observation(video_id=video_id, channel_title=title)
        for video_id, title in observations
    ]
    assert_same_rows(
        aliases.build_alias_groups(make_df(spark, rows)),
        [
            *(
                (title, "New name", 3, 500)
                for title in ("New name", "Old name", "OLD NAME")
            ),
            ("Stranger", "Stranger", 1, 100),
        ],
    )
