"""Tests for MinHash signatures, Jaccard overlap and grouping, using a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from chartlake.llm import near_duplicates, superminhash
from chartlake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from chartlake.llm.overlaps import find_cross_component_links
from chartlake.llm.union_find import components
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_words, words_of


def shingles_of(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(shingle_sets):
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return words


@pytest.mark.parametrize("salted", [False, True])
def test_groups_match_brute_force_comparison(spark, salt_all_lookups, salted):
    if salted:
        salt_all_lookups(part_rows=5)
    rng = random.Random(3)
    passage = generate_words("passage", 80)
    chain = generate_words("chain", 400)
    texts = [
        apply_random_edits(generate_words("family", 150), rng, rng.randint(0, 6))
        for _ in range(150)
    ]
    texts += [passage + generate_words(i, rng.randint(4, 60)) for i in range(150)]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    texts += [generate_words("copy", 30)] * 60
    # The first pair has a Jaccard similarity of exactly 75%; the second is just below.
    texts += [
        generate_words("edge", 34),
        generate_words("edge", 44),
        generate_words("under", 33),
        generate_words("under", 44),
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    labels = label_connected_components(shingle_sets, find_similar_pairs(shingle_sets))
    assert_same_rows(
        group_near_duplicates(
            make_df(spark, enumerate(texts), "documents").repartition(3)
        ),
        [(i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in shingle_sets],
    )


def test_each_side_of_a_pair_is_shuffled_once_without_broadcast(
    spark, configure, monkeypatch, shuffles_of
):
    shuffles = []

    def record_shuffles(links):
        shuffles.extend(shuffles_of(links))
        return components(links)

    monkeypatch.setattr(near_duplicates, "components", record_shuffles)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    text_a = " ".join(generate_words(1, 60))
    text_b = " ".join(generate_words(2, 60))
    # doc_id 2 has two texts, so it merges their components.
    linked_rows = [
        (1, text_a),
        (2, f"{text_a} more"),
        (2, text_b),
        (3, f"{text_b} end"),
        (3, f"{text_b} end"),
    ]
    documents_df = make_df(
        spark, [*linked_rows, (None, text_a), (4, None), (5, "")], "documents"
    )
    groups_df = group_near_duplicates(documents_df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df, [*((i, 1) for i, _ in linked_rows), (None, None), (4, 4), (5, 5)]
    )
    assert (
        sum(bool(columns & {"shingles", "other_shingles"}) for columns in shuffles) == 2
    )


def test_blockwise_comparison_finds_all_cross_component_links(spark):
    rng = random.Random(5)
    common_shingles = [rng.sample(range(60), rng.randint(44, 54)) for _ in range(120)]
    shingle_sets = {
        node: {*shingles, 1000 + node, 2000 + node, 3000 + node}
        for node, shingles in enumerate(common_shingles)
    }
    component_ids = {node: 0 if node < 40 else node for node in shingle_sets}
    rows = [
        (node, component_ids[node], sorted(shingle_sets[node])) for node in shingle_sets
    ]
    candidates_df = make_df(
        spark, rows, "node long, component long, shingles array<long>"
    )
    actual_links = find_cross_component_links(
        candidates_df, 75, block_shingles=900
    ).collect()
    expected_links = [
        (component_ids[a], component_ids[b])
        for a, b in find_similar_pairs(shingle_sets)
    ]
    labels = label_connected_components(component_ids.values(), expected_links)
    assert label_connected_components(component_ids.values(), actual_links) == labels
    assert 5 < len(set(labels.values())) < 75


def test_long_chain_across_partitions_forms_one_component(spark):
    nodes = random.Random(2).sample(range(64), 64)
    links_df = make_df(
        spark, zip(nodes, nodes[1:]), "one long, other long"
    ).repartition(4)
    assert_same_rows(components(links_df), [(node, 0) for node in range(1, 64)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = " ".join(generate_words(1, 60))
    text_b = " ".join(generate_words(2, 60))
    expected = [
        ("a", 1, text_a),
        ("c", 3, text_b),
        ("d", None, text_a),
        ("e", 4, None),
        ("f", 5, None),
    ]
    rows = [*expected, ("b", 2, f"{text_a} more"), expected[1]]
    result_df = drop_near_duplicates(
        make_df(spark, rows, "kept string, doc_id long, text string")
    )
    assert result_df.columns == ["kept", "doc_id", "text"]
    assert_same_rows(result_df, expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    universe = np.random.default_rng(0).integers(0, 2**63, (2000, 40)).astype(np.uint64)
    left_signatures, right_signatures = (
        superminhash.compute_signatures(subset.reshape(-1), np.full(2000, 30), 128)
        for subset in (universe[:, :30], universe[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 128)


def test_early_termination_does_not_change_signatures():
    elements = np.arange(500, dtype=np.uint64)
    singleton_signatures = superminhash.compute_signatures(
        elements, np.ones(500, dtype=int), 64
    )
    signatures = superminhash.compute_signatures(elements, np.array([3, 0, 497]), 64)
    assert (signatures[0] == singleton_signatures[:3].min(axis=0)).all()
    assert (signatures[1] == superminhash.EMPTY).all()
    assert (signatures[2] == singleton_signatures[3:].min(axis=0)).all()
