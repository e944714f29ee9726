"""Tests for the HMM against brute-force path enumeration, and scores against reference counts."""

import zlib
from collections import Counter
from itertools import product
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import jobs, language_model
from chartlake.llm.hmm import Counts, HiddenMarkovModel, initialize_counts
from chartlake.llm.language_model import Settings, score_documents
from chartlake.sources.scratch import BucketedTable, generate_bucket_keys
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, read_rows, words_of

STATES, SYMBOLS = 3, 4


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    counts = Counts(9 * rng.random((STATES, STATES)), 9 * rng.random((SYMBOLS, STATES)))
    return HiddenMarkovModel.estimate(counts)


def enumerate_state_paths(model, symbols, start_probs):
    """Yield every state path with its joint probability."""
    for path in product(range(STATES), repeat=len(symbols)):
        transition_probs = (
            model.transitions[path[:-1], path[1:]] if len(path) > 1 else np.ones(1)
        )
        yield path, start_probs[path[0]] * transition_probs.prod() * model.emissions[
            symbols, path
        ].prod()


def test_forward_algorithm_matches_brute_force(model):
    sequences = [[1, 2, 0], [0], [3, 3, 1, 2, 1, 0], [2, 0]]
    actual = model.log10_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    totals = [
        sum(p for _, p in enumerate_state_paths(model, seq, model.transitions[0]))
        for seq in sequences
    ]
    assert actual == pytest.approx(np.log10(totals))


def test_long_sequence_does_not_underflow(model):
    sequence = np.append(np.tile([1, 2, 3], 5000), 0)
    assert (
        -15_000
        < model.log10_likelihoods(sequence, np.array([len(sequence)]))[0]
        < -1000
    )


@pytest.mark.parametrize("batch", [1, 6, 100])
def test_expected_counts_match_brute_force(model, batch):
    sequences = [[1, 2, 0], [0], [3, 3, 1, 2, 0], [2, 0]]
    transitions = np.zeros((STATES, STATES))
    emissions = np.zeros((SYMBOLS, STATES))
    for sequence in sequences:
        paths = dict(enumerate_state_paths(model, sequence, model.transitions[0]))
        for path, probability in paths.items():
            np.add.at(
                transitions, ((0, *path[:-1]), path), probability / sum(paths.values())
            )
            np.add.at(emissions, (sequence, path), probability / sum(paths.values()))
    counts = model.expected_counts(np.concatenate(sequences), batch)
    assert counts.transitions == pytest.approx(transitions, abs=1e-5)
    assert counts.emissions == pytest.approx(emissions, abs=1e-5)


def test_expected_counts_of_long_sequences_are_complete_and_order_independent(model):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, SYMBOLS, size), 0) for size in (700, 3, 3000, 255)
    ]
    counts, reordered = (
        model.expected_counts(np.concatenate(sequences[::step])) for step in (1, -1)
    )
    assert counts.transitions.sum() == pytest.approx(sum(map(len, sequences)), abs=0.1)
    assert counts.transitions == pytest.approx(reordered.transitions)
    assert counts.emissions == pytest.approx(reordered.emissions)


def test_em_increases_likelihood_monotonically():
    rng = np.random.default_rng(2)
    sequences = [np.append(np.repeat(rng.integers(1, 4, 6), 5), 0) for _ in range(200)]
    symbols = np.concatenate(sequences)
    lengths = np.full(200, 31)
    counts = initialize_counts(symbols, SYMBOLS, 4)
    likelihoods = []
    for _ in range(6):
        model = HiddenMarkovModel.estimate(counts)
        counts = model.expected_counts(symbols)
        likelihoods.append(model.log10_likelihoods(symbols, lengths).sum())
    assert likelihoods == sorted(likelihoods) and likelihoods[-1] > 0.7 * likelihoods[0]


@pytest.mark.parametrize(
    ("inputs", "frequent"), [("sample_dir", 300), ("odd_corpus", 250_000)]
)
def test_counts_are_exact_for_broadcast_and_joined_words(
    spark, request, inputs, frequent
):
    data_dir = request.getfixturevalue(inputs)
    input_rows = read_rows(data_dir, "documents")
    tokenized_docs = [
        (row["doc_id"], [*words_of(row["text"]), " "]) for row in input_rows
    ]
    counts = Counter(
        token for i, tokens in tokenized_docs if i is None or i % 3 for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    documents = jobs.read_corpus_table(spark, data_dir, "documents").withColumn(
        "row", F.lit(0)
    )
    settings = Settings(iterations=1, frequent_words=frequent)
    for row in score_documents(documents, F.col("doc_id") % 3 == 0, settings).collect():
        tokens = dict(tokenized_docs)[row.doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.train_tokens == smoothed_total - len(counts) - 1
        assert row.base_score == pytest.approx(
            sum(log10((counts[t] + 1) / smoothed_total) for t in tokens)
        )
        assert isfinite(row.score) and row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = jobs.language_model_scores(spark, sample_dir).toPandas()
    assert (
        scores.held_out == [zlib.crc32(b"%d" % i) % 7 == 2 for i in scores.doc_id]
    ).all()
    held_out = scores[scores.held_out]
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.15
    assert (held_out.score > held_out.base_score).mean() > 0.95


@pytest.mark.parametrize("times", [1, 2])
def test_learns_per_word_emissions_for_large_vocabulary(spark, times):
    # Two synthetic languages, each with 35,000 equally rare words and one common word.
    def make_text(common_word, prefix, start):
        return " ".join(f"{common_word} {prefix}{i}" for i in range(start, start + 50))

    starts = range(0, 35_000, 50)
    matched = [
        make_text(*pair, start)
        for pair in (("the", "e"), ("el", "s"))
        for start in starts
    ]
    swapped = [
        make_text(*pair, start)
        for pair in (("the", "s"), ("el", "e"))
        for start in starts
    ]
    documents = make_df(
        spark, enumerate(matched + swapped + matched * times), "documents"
    )
    settings = Settings(iterations=1, frequent_words=300, block_tokens=20_000)
    scores = score_documents(documents, F.col("doc_id") < 2 * len(matched), settings)
    held_out = scores.where("held_out").toPandas().sort_values("doc_id")
    matched_scores, swapped_scores = (
        held_out[["base_score", "score"]].to_numpy().reshape(2, -1, 2)
    )
    assert matched_scores[:, 0] == pytest.approx(swapped_scores[:, 0])
    assert (matched_scores[:, 1] > swapped_scores[:, 1] + 1).all()


def test_scores_are_independent_of_partitioning_and_block_size(spark, sample_dir):
    def compute_scores(documents, block_tokens):
        settings = Settings(iterations=2, block_tokens=block_tokens)
        rows = score_documents(documents, F.col("doc_id") % 3 == 0, settings).collect()
        return {row.doc_id: row.score for row in rows}

    documents = jobs.read_corpus_table(spark, sample_dir, "documents")
    expected = compute_scores(documents.coalesce(1), 10**7)
    assert compute_scores(documents.repartition(5), 20_000) == pytest.approx(
        expected, rel=1e-5
    )


def test_training_iteration_shuffles_only_counts(spark, monkeypatch, shuffles_of):
    shuffles = []

    def spy_bucketed_table(df, *args):
        if "counts" in df.columns:
            shuffles.append(shuffles_of(df))
        return BucketedTable(df, *args)

    monkeypatch.setattr(language_model, "BucketedTable", spy_bucketed_table)
    documents = make_df(spark, enumerate(EDGE_CASE_TEXTS), "documents")
    shuffles.append(
        shuffles_of(score_documents(documents, F.lit(False), Settings(iterations=1)))
    )
    assert [len(exchanges) for exchanges in shuffles] == [1, 2, 1]
    assert not any(
        columns & {"symbols", "keys"} for exchanges in shuffles for columns in exchanges
    )


def test_shards_send_only_non_broadcast_words(spark, monkeypatch):
    calls = []
    original_with_counts = language_model._with_counts

    def spy_with_counts(blocks, requests, shards, sums, *args):
        keys = language_model._unpack_and_concat(
            shards.toArrow()["keys"], np.dtype(np.uint64)
        )
        calls.append((sums.frequent.value[0].tolist(), len(keys)))
        return original_with_counts(blocks, requests, shards, sums, *args)

    monkeypatch.setattr(language_model, "_with_counts", spy_with_counts)
    documents = make_df(
        spark, [(i, f"the the the a a word{i}") for i in range(50)], "documents"
    )
    scores = score_documents(
        documents, F.lit(False), Settings(iterations=1, frequent_words=10)
    )
    assert {row.n_known for row in scores.collect()} == {7}
    # The end-of-sequence and unknown tokens precede the two frequent words.
    assert calls == 2 * [([50, 0, 150, 100], 50)]


def test_each_shard_maps_to_distinct_partition(spark):
    shards = make_df(
        spark, [(key,) for key in generate_bucket_keys(spark, 24)], "shard long"
    )
    grouped = BucketedTable(shards, "shard", 24).rows.groupBy("shard").count()
    assert len(set(grouped.select(F.spark_partition_id()).collect())) == 24


def test_scores_each_edge_case_row_regardless_of_bucketing(spark, configure):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (4, "one id"),
        (None, "no id"),
        (None, None),
    ]

    def compute_scores(num_partitions, settings):
        configure("spark.sql.shuffle.partitions", num_partitions)
        documents = make_df(spark, rows, "documents").repartition(num_partitions)
        scored = score_documents(documents, F.col("doc_id") % 3 == 0, settings)
        return scored.orderBy("doc_id", "n_tokens").collect()

    tables_before = spark.catalog.listTables()
    baseline = compute_scores(1, Settings(iterations=1))
    partitioned = compute_scores(23, Settings(iterations=1, block_tokens=1))
    expected = Counter((doc_id, len(words_of(text)) + 1) for doc_id, text in rows)
    assert Counter((row.doc_id, row.n_tokens) for row in partitioned) == expected
    assert [row.score for row in partitioned] == pytest.approx(
        [row.score for row in baseline], rel=1e-5
    )
    assert spark.catalog.listTables() == tables_before


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["a", "a", "b", *[""] * 200]
    eval_texts = [
        " ".join(words) for n in range(6) for words in product("abx", repeat=n)
    ]
    documents = make_df(spark, enumerate(train_texts + eval_texts), "documents")
    scores = score_documents(
        documents, F.col("doc_id") >= len(train_texts), Settings(3, 1)
    )
    total = sum(10**row.score for row in scores.where("held_out").collect())
    assert 0.999 < total <= 1


def test_scores_are_finite_with_empty_training_set(spark):
    documents = make_df(spark, [(1, "never seen")], "documents")
    (row,) = score_documents(documents, F.lit(True), Settings(iterations=1)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) and isfinite(
        row.score
    )
