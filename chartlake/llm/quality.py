"""Document quality filtering with two base rules and calibrated n-gram classifiers.

The classifiers are trained on a bounded sample of the labelled documents. Metrics and scores are
then computed for every document in a single pass over Arrow batches, without a shuffle.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm import ngram_model
from chartlake.llm.arrays import GOLDEN_GAMMA, run_start_mask
from chartlake.llm.batches import iter_chunks, map_texts, encode_utf8
from chartlake.llm.frames import materialize_lookup, with_struct_fields
from chartlake.llm.words import WHITE_SPACE, Words, split_words
from chartlake.operators.joins import join_on
from chartlake.sources.scratch import as_table

MAX_TRAINING_ROWS = 4000
MAX_TRAINING_BYTES = 6 * 1024 * 1024

SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Fallback probabilities for every document when there are too few labels to train on.
_DEFAULT_PROBABILITIES = {"quality": 0.9, "toxic": 0.1}
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "p_quality double, p_toxic double"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_quality: float = 0.5
    max_toxicity: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier, and a toxicity classifier for texts that are not low quality."""

    quality: ngram_model.Classifier
    toxic: ngram_model.Classifier


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train on the documents in ``labels`` (``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1).

    The sample has at most ``max_rows`` untruncated texts totalling at most ``max_bytes``. It is
    roughly balanced across clean, low-quality and toxic texts so that rare classes are learned well,
    and is selected by a hash of the id so that reruns are deterministic. Null labels and conflicting
    labels for the same id are ignored. A classifier with fewer than three examples of either class
    passes all texts.
    """
    sample = _sample_training_data(documents, labels, max_rows, max_bytes).collect()
    batches = [
        ngram_model.featurize(chunk)
        for chunk in iter_chunks(row.text for row in sample)
    ]
    sample_counts = Counter((row.quality, row.toxic) for row in sample)
    sample_weights = np.array(
        [row.alike / sample_counts[row.quality, row.toxic] for row in sample]
    )

    def train_classifier(label_col: str) -> ngram_model.Classifier:
        targets = np.array([row[label_col] for row in sample], dtype=float)
        return ngram_model.train(
            batches, targets, sample_weights, _DEFAULT_PROBABILITIES[label_col]
        )

    return QualityModel(train_classifier("quality"), train_classifier("toxic"))


def evaluate_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add text metrics, ``p_quality``, ``p_toxic``, ``base_failed`` and ``kept`` to every row.

    The metrics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words in trigrams that occur more than once. A document fails the base rules if it is too short
    or too repetitive, and is otherwise kept if both probabilities meet their thresholds.

    A null text is treated as empty and therefore fails. Rows are evaluated independently, so
    duplicates get the same result and empty input gives empty output. Input columns with the same
    names as the added columns are replaced.
    """
    scored = with_struct_fields(
        documents,
        map_texts("text", partial(_compute_text_metrics, model=model), _METRICS_SCHEMA),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    model_passed = (F.col("p_quality") >= thresholds.min_quality) & (
        F.col("p_toxic") <= thresholds.max_toxicity
    )
    return scored.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & model_passed}
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    def resolve_label(label_col: str) -> Column:
        is_valid = (F.min(label_col) == F.max(label_col)) & F.min(label_col).isin(0, 1)
        return F.when(is_valid, F.min(label_col)).alias(label_col)

    label_cols = list(_DEFAULT_PROBABILITIES)
    # Low-quality text is dropped anyway, and has often lost the words it was labelled toxic for.
    toxic_label = F.when(~F.col("quality").eqNullSafe(0), F.col("toxic"))
    valid_labels = as_table(
        labels.groupBy("doc_id")
        .agg(*map(resolve_label, label_cols))
        .withColumn("toxic", toxic_label)
        .dropna(how="all", subset=label_cols)
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # Safe to broadcast: two labels with three values each give at most nine strata.
    stratum_counts = F.broadcast(
        valid_labels.groupBy(*label_cols).agg(F.count("*").alias("alike"))
    )
    sort_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)).cast("double") * F.col(
        "alike"
    )
    ranked_labels = join_on(valid_labels, stratum_counts, label_cols, "inner").orderBy(
        sort_key
    )
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    # Exclude oversized texts so that a single one cannot exhaust the sample's byte budget.
    sample = (
        texts.join(materialize_lookup(ranked_labels.limit(max_rows)), "doc_id")
        .filter(F.length("text") <= max_bytes // 16)
        .orderBy(sort_key, "text")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy(sort_key, "text"))
    return sample.withColumn("bytes", cumulative_bytes).filter(
        F.col("bytes") <= max_bytes
    )


def _compute_text_metrics(texts: list[bytes], model: QualityModel) -> dict:
    words = split_words(texts, lower=False)
    features = ngram_model.featurize(texts)
    return {
        "n_words": words.counts,
        "word_chars": [
            len(t.translate(None, WHITE_SPACE + _CONTINUATION_BYTES)) for t in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        "p_quality": model.quality.probabilities(features),
        "p_toxic": model.toxic.probabilities(features),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(_REPEAT_WINDOW)
    keys = hashes + words.owners[starts].view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~run_start_mask(keys[order]))
    repeated_starts = starts[order[np.concatenate([duplicate_idx - 1, duplicate_idx])]]
    is_repeated = np.zeros(len(words.hashes), dtype=bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
