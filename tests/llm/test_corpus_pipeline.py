"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartlake.llm.jobs import read_corpus_table
from chartlake.sources.scratch import as_table
from tests.llm.corpus import generate_words, write_corpus


def test_drops_bad_documents_at_expected_stage_and_shards_clean_ones(spark, tmp_path):
    clean = {i: " ".join(generate_words(i, 120)) for i in range(60)}
    # Synthetic low-quality documents.
    junk = {i: "$$$ ".join(generate_words(i, 120)) for i in range(100, 120)}
    question = " ".join(generate_words("question", 12))
    dropped_by_stage = {
        "quality_rules": junk | {200: "too short", 201: None},
        "near_dedup": {202: clean[0], 203: f"{clean[1]} again"},
        "decontamination": {204: f"{' '.join(generate_words(204, 120))} {question}"},
    }
    texts = clean | {
        i: text for cases in dropped_by_stage.values() for i, text in cases.items()
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (i, text, "en", ["a", "b", None][i % 3]) for i, text in texts.items()
        ],
        labels=[(i, int(i in clean), 0) for i in [*range(20), *range(100, 110)]],
        benchmark=[(1, question)],
    )
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("kept", "row", "spans", "size", "count", "node")
    }
    docs = read_corpus_table(spark, data_dir, "documents").withColumns(
        conflicting_columns
    )
    input_columns = docs.columns
    remaining_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = as_table(stage(spark, docs, data_dir))
        if name in dropped_by_stage:
            remaining_ids -= dropped_by_stage[name].keys()
            assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    rows = docs.collect()
    assert all(
        row.text == clean[row.doc_id] and row.kept == row.spans == "mine"
        for row in rows
    )
    assert Counter(row.source for row in rows) == pytest.approx(
        {"a": 40, "b": 17, None: 33}, abs=1
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


@pytest.mark.parametrize(
    ("inputs", "ids"), [("odd_corpus", {13, None}), ("empty_corpus", set())]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, inputs, ids):
    result = corpus_pipeline.run(spark, request.getfixturevalue(inputs))
    assert {row.doc_id for row in result.collect()} == ids
