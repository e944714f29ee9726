"""Tests that salted joins spread hot keys across tasks without changing the result."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import frames, jobs
from chartlake.operators.joins import join_on
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df

KEYS = ["hot", "hot", None, "unlisted", "hot", "unlisted"]
ROWS = [
    *((number, KEYS[number % 6]) for number in range(6000)),
    (None, "hot"),
    (1, "rare"),
]
LOOKUP_ROWS = [("hot", 1), ("hot", 2), (None, 3), ("rare", 4), ("unused", 5)]


def run_lookup_join(spark, how, join):
    skewed_df = make_df(spark, ROWS, "id long, key string")
    lookup_df = make_df(spark, LOOKUP_ROWS, "key string, note int")
    return frames.join_lookup(skewed_df, lookup_df, ["key"], "id", how=how, join=join)


@pytest.mark.parametrize("how, join", [("inner", join_on), ("left", DataFrame.join)])
def test_salted_join_matches_broadcast_join(spark, salt_all_lookups, how, join):
    expected = run_lookup_join(spark, how, join).collect()
    salt_all_lookups(part_rows=20)
    assert Counter(run_lookup_join(spark, how, join).collect()) == Counter(expected)


def test_salting_spreads_hot_key_across_partitions_without_aqe(
    spark, salt_all_lookups, configure
):
    salt_all_lookups(part_rows=20)
    configure("spark.sql.adaptive.enabled", "false")
    partition_sizes = Counter(
        run_lookup_join(spark, "left", join_on).select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


@pytest.mark.parametrize(
    "job",
    [
        jobs.mix_usage,
        jobs.url_verdicts,
        jobs.site_quality_verdicts,
        jobs.archived_pages,
    ],
)
def test_salting_preserves_job_output(spark, odd_corpus, salt_all_lookups, job):
    expected = job(spark, odd_corpus).collect()
    salt_all_lookups(part_rows=1)
    assert_same_rows(job(spark, odd_corpus), [tuple(row) for row in expected])
