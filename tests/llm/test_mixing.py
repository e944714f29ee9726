"""Tests that source mixing meets its targets exactly and packs document tokens into full blocks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartlake.llm import jobs
from chartlake.llm.mixing import (
    MixPlan,
    MixConfig,
    compute_document_sizes,
    permute,
    plan_mix,
)
from chartlake.llm.words import WORD_PATTERN
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, read_rows, words_of

RECIPE = MixConfig(volume=1.0, max_epochs=2.0, block_tokens=8, blocks_per_shard=100)
SOURCES = ["large"] * 6 + ["middle"] * 2 + [None, "unweighted"]
# Each token encodes its document ID and its position in that document.
DOCUMENTS = [
    (i, " ".join(f"{i}:{pos}" for pos in range(i % 37)), "en", SOURCES[i % 10])
    for i in range(400)
]
WEIGHTS = {"large": 1.0, "middle": 1.0, None: 5.0}


def water_fill(sizes, weights, token_budget, max_epochs):
    """Compute per-source token targets by iterative water-filling."""
    capped = {}
    while uncapped := {
        source: w for source, w in weights.items() if source not in capped
    }:
        level = (token_budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, w in uncapped.items()
            if w * level > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * level for source, weight in uncapped.items()
            }
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def documents(spark):
    return make_df(spark, DOCUMENTS, "documents")


@pytest.fixture(scope="module")
def weights(spark):
    return make_df(spark, WEIGHTS.items(), "source string, weight double")


@pytest.fixture(scope="module")
def mix(documents, weights):
    return plan_mix(compute_document_sizes(documents), weights, RECIPE)


@pytest.fixture(scope="module")
def blocks(mix, documents):
    return mix.blocks(documents).collect()


@pytest.mark.parametrize("inputs", ["sample_dir", "odd_corpus"])
def test_each_source_meets_token_target(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    sizes = Counter()
    sampled_counts = Counter()
    for row in read_rows(data_dir, "documents"):
        sizes[row["source"]] += len(words_of(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: [3, 1, 2][i % 3] for i, source in enumerate(sources)}
    targets = water_fill(sizes, weights, 1.5 * sizes.total(), 2)
    for row in jobs.mix_usage(spark, data_dir).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=1)


def test_block_token_counts_match_reported_usage(mix, blocks):
    token_counts = Counter(
        int(token.split(":")[0]) for block in blocks for token in block.tokens
    )
    assert token_counts == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )


def test_mix_usage_counts_tokens_actually_packed(spark, sample_dir, monkeypatch):
    planned = {
        row.doc_id: row.taken for row in jobs.mix_usage(spark, sample_dir).collect()
    }
    original_blocks = MixPlan.blocks
    monkeypatch.setattr(
        MixPlan,
        "blocks",
        lambda mix, df: original_blocks(mix, df.filter("doc_id % 2 = 1")),
    )
    packed = {
        row.doc_id: row.taken for row in jobs.mix_usage(spark, sample_dir).collect()
    }
    assert (
        packed
        == {doc_id: count * (doc_id % 2) for doc_id, count in planned.items()}
        != planned
    )


def test_each_slot_contains_planned_tokens_in_order(mix, documents, blocks):
    expected = {}
    for segment in mix.pieces.orderBy("position").collect():
        tokens = [
            f"{segment.doc_id}:{segment.first_token + i}"
            for i in range(segment.n_tokens)
        ]
        expected.setdefault((segment.shard, segment.slot), []).extend(tokens)
    assert sorted(((b.shard, b.slot), b.tokens) for b in blocks) == sorted(
        expected.items()
    )
    assert_same_rows(mix.usage(mix.blocks(documents)), mix.usage())


def test_packing_shuffles_text_once(mix, documents, configure, shuffles_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    (shuffled_columns,) = shuffles_of(mix.blocks(documents))
    assert "text" in shuffled_columns


def test_packing_spreads_dominant_source_across_partitions(mix, documents):
    packed = mix.blocks(documents).filter("source = 'large'")
    partition_sizes = Counter(packed.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_packs_edge_case_rows_into_blocks_spanning_many_ranges(spark, weights):
    rows = [
        (i, text, "en", ["large", None][i % 2])
        for i, text in enumerate(EDGE_CASE_TEXTS * 9)
    ]
    rows += [
        *rows[:20],
        (4, "one id again", "en", "large"),
        *[(None, "no id", "en", None)] * 2,
    ]
    documents = make_df(spark, rows, "documents")
    mix = plan_mix(
        compute_document_sizes(documents), weights, MixConfig(block_tokens=100)
    )
    tokenized_docs = [(row[0], re.findall(WORD_PATTERN, row[1] or "")) for row in rows]
    tokens_by_doc = {(doc_id, len(tokens)): tokens for doc_id, tokens in tokenized_docs}
    expected = {}
    for segment in mix.pieces.orderBy("position").collect():
        segment_tokens = tokens_by_doc[segment.doc_id, segment.size][
            segment.first_token :
        ][: segment.n_tokens]
        expected.setdefault((segment.shard, segment.slot), []).extend(segment_tokens)
    blocks = mix.blocks(documents).collect()
    assert sorted(((b.shard, b.slot), b.tokens) for b in blocks) == sorted(
        expected.items()
    )


def test_tokens_repeat_only_after_source_is_exhausted(blocks):
    for source, allowed_counts in {
        "large": {1},
        "middle": {1, 2},
        None: {2},
        "unweighted": set(),
    }.items():
        token_counts = Counter(
            token
            for block in blocks
            if block.source == source
            for token in block.tokens
        )
        source_size = sum(
            len(words_of(row[1])) for row in DOCUMENTS if row[3] == source
        )
        assert set(token_counts.values()) <= allowed_counts
        assert (len(token_counts) == source_size) == (2 in allowed_counts)


def test_blocks_are_full_and_shards_mix_sources(blocks):
    assert sum(len(block.tokens) != RECIPE.block_tokens for block in blocks) <= 5
    for shard in {block.shard for block in blocks}:
        slots = sorted(block.slot for block in blocks if block.shard == shard)
        assert slots == list(range(len(slots)))
    counts = [
        Counter(b.source for b in blocks if b.shard == shard) for shard in range(6)
    ]
    assert all(
        count.total() == RECIPE.blocks_per_shard and len(count) == 3 for count in counts
    )
    assert len({count["large"] for count in counts}) > 1


def test_source_remainders_do_not_exceed_shard_capacity(documents, weights):
    config = MixConfig(volume=1.0, block_tokens=1, blocks_per_shard=4)
    mix = plan_mix(compute_document_sizes(documents), weights, config)
    segments = mix.pieces.select("shard", "source").collect()
    assert (
        max(Counter(segment.shard for segment in segments).values())
        == config.blocks_per_shard
    )
    targets = Counter({row.source: int(row.target) for row in mix.sources.collect()})
    assert Counter(segment.source for segment in segments) == targets


def test_mix_is_independent_of_partitioning(documents, weights, mix):
    rerun = plan_mix(compute_document_sizes(documents.repartition(5)), weights, RECIPE)
    assert_same_rows(rerun.usage(), mix.usage())


def test_whole_documents_are_selected_when_middle_token_is_sampled(
    mix, documents, blocks
):
    token_counts = Counter(token for block in blocks for token in block.tokens)
    expected = [
        (*row, 7)
        for row in DOCUMENTS
        for _ in range(token_counts[f"{row[0]}:{row[0] % 37 // 2}"])
    ]
    assert_same_rows(
        mix.whole_documents(documents.withColumn("_copies0", F.lit(7))), expected
    )


def test_permutation_is_bijective_and_key_dependent(spark):
    index = F.col("id")
    cases = [(1, 0), (2, 0), (97, 0), (97, 1), (128, 0)]
    columns = [permute(index % size, F.lit(size), F.lit(key)) for size, key in cases]
    permutations = list(zip(*spark.range(128).select(*columns).collect(), strict=True))
    for (size, _), permutation in zip(cases, permutations, strict=True):
        assert sorted(permutation[:size]) == list(range(size))
    assert len({permutations[2][:97], permutations[3][:97], tuple(range(97))}) == 3
