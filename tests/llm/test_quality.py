"""Tests for the classifiers on held-out labels and the base rules at their thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import ngram_model
from chartlake.llm.batches import iter_chunks
from chartlake.llm.jobs import read_corpus_table
from chartlake.llm.quality import evaluate_quality, train_quality_model
from tests.llm.corpus import make_df, generate_words


@pytest.fixture(scope="module")
def held_out(spark, large_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_test = F.col("doc_id") % 3 == 0
    model = train_quality_model(documents_df, labels_df.where(~is_test), max_rows=1000)
    return evaluate_quality(
        documents_df.join(labels_df.where(is_test), "doc_id"), model
    ).toPandas()


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_probabilities_are_accurate_and_calibrated(held_out, label):
    # Toxicity is modelled only for documents labelled as good quality.
    scored_pdf = held_out[held_out.quality == 1] if label == "toxic" else held_out
    y_prob = scored_pdf[f"p_{label}"]
    y_true = scored_pdf[label]
    assert ((y_prob > 0.5) == y_true).mean() > 0.98
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.01)
    assert ((y_prob - y_true) ** 2).mean() < 0.015


def test_keeps_clean_and_drops_most_low_quality_and_toxic_documents(held_out):
    passed_pdf = held_out[~held_out.base_failed]
    assert (
        passed_pdf.kept[(passed_pdf.quality == 1) & (passed_pdf.toxic == 0)].mean()
        > 0.99
    )
    assert passed_pdf.kept[passed_pdf.quality == 0].mean() < 0.05
    assert passed_pdf.kept[passed_pdf.toxic == 1].mean() < 0.2


def test_drops_over_95_percent_of_toxic_documents(held_out):
    passed_pdf = held_out[~held_out.base_failed]
    assert passed_pdf.kept[passed_pdf.toxic == 1].mean() < 0.05


def test_only_base_rules_apply_without_labels(spark):
    repeated = generate_words("twice", 25)
    texts = [
        generate_words(1, 49),
        generate_words(1, 50),
        repeated + generate_words(2, 50) + repeated,
        repeated + generate_words(2, 49) + repeated,
    ]
    rows = [(i, " ".join(words), "clash") for i, words in enumerate(texts)]
    documents_df = make_df(spark, rows, "doc_id long, text string, KEPT string")
    scored_df = evaluate_quality(
        documents_df, train_quality_model(documents_df, make_df(spark, [], "labels"))
    )
    assert [row.kept for row in scored_df.orderBy("doc_id").collect()] == [
        False,
        True,
        True,
        False,
    ]


def test_features_are_independent_of_other_texts_in_batch():
    text = "Añ end, far\nfrom the start".encode()
    single = ngram_model.featurize([text])
    # The last text is deliberately not valid UTF-8.
    batched = ngram_model.featurize([b"a b", b"", text, b"\xff"]).rows(
        np.arange(4) == 2
    )
    assert np.array_equal(single.columns, batched.columns)
    assert np.array_equal(single.values, batched.values)
    assert single.sizes.tolist() == [len(set(single.columns))]


def test_featurizes_chunks_of_many_short_texts():
    feature_batches = [
        ngram_model.featurize(chunk) for chunk in iter_chunks([b"tiny"] * 10_000)
    ]
    assert len(set(np.concatenate([batch.sizes for batch in feature_batches]))) == 1


def test_model_generalizes_to_unseen_words_with_a_predictive_stem():
    # The toxic stem and its suffixes are synthetic.
    def make_text(index, is_toxic):
        return " ".join(
            generate_words(index, 60) + [f"Zqé{index * 37:x}"] * is_toxic
        ).encode()

    labels = np.arange(200) % 4 == 0
    texts = [make_text(index, bool(label)) for index, label in enumerate(labels)]
    train_features = ngram_model.featurize(texts[:120])
    test_features = ngram_model.featurize(texts[120:])
    model = ngram_model.train(
        [train_features], labels[:120].astype(float), np.ones(120), 0.1
    )
    assert np.array_equal(model.probabilities(test_features) > 0.5, labels[120:])
