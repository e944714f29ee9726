"""Logistic regression on hashed word and character n-grams, with calibrated probabilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from numpy.typing import ArrayLike

from chartlake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from chartlake.llm.words import WHITE_SPACE, split_words

WORD_GRAMS = (1, 2)
# Lengths of the word prefixes used as stems, which a word shares with its inflections and compounds.
STEM_GRAMS = (3, 4, 5, 6, 7)
CHARACTER_GRAMS = (2, 6)
# A feature index is a 3-bit n-gram kind followed by this many hash bits. The kinds are one per word
# n-gram width, then one for stems of all widths, then one per character n-gram width.
_HASH_BITS = 18
_FEATURE_BITS = _HASH_BITS + 3
_FEATURE_MASK = (1 << _FEATURE_BITS) - 1
_STEM_KIND = len(WORD_GRAMS)
N_FEATURES = (_STEM_KIND + 1 + len(CHARACTER_GRAMS)) << _HASH_BITS
# Text and feature indices are packed into 32-bit keys, which sort twice as fast as 64-bit keys.
MAX_TEXTS = 1 << (32 - _FEATURE_BITS)
_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_PRESENCE = np.float32(0.1)
_STEM_EMPHASIS = np.float32(3)

_FOLDS = 3
_PENALTY = 0.01
_REWEIGHTING_ITERATIONS = 2
_STEPS_PER_FIT = 16
# A feature is selected only if its association with the label exceeds this z-score.
_SIGNIFICANCE_Z_SCORE = 2
_PSEUDOCOUNT = 2


@dataclass(frozen=True)
class Features:
    """A CSR-style sparse matrix with one row per text: row sizes, column indices and values."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row (``X @ weights``)."""
        sums = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        products = weights.take(self.columns) * self.values
        sums[non_empty] = np.add.reduceat(
            products, lengths_to_offsets(self.sizes)[:-1][non_empty]
        )
        return sums

    def column_sums(self, row_weights: np.ndarray, n_cols: int) -> np.ndarray:
        """Return the weighted sum of each column (``X.T @ row_weights``)."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, n_cols
        )

    def rows(self, mask: np.ndarray) -> "Features":
        """Return the rows selected by a boolean mask."""
        entry_mask = np.repeat(mask, self.sizes)
        return Features(
            self.sizes[mask], self.columns[entry_mask], self.values[entry_mask]
        )


@dataclass(frozen=True)
class Classifier:
    """A linear model whose score is the calibrated log-odds of the positive class."""

    weights: np.ndarray
    bias: float

    def probabilities(self, features: Features) -> np.ndarray:
        """Return the positive-class probability for each text."""
        return _sigmoid(features.times(self.weights) + self.bias)


def featurize(texts: Sequence[bytes]) -> Features:
    """Extract hashed n-gram features from whole texts. Only words and stems are lowercased.

    Word features encode presence, since one slur makes a text toxic regardless of its length. Stems
    and character n-grams use the square root of their relative frequency. The first feature of each
    kind is reserved for the fraction of that kind's n-grams that duplicate an earlier one.
    """
    if len(texts) > MAX_TEXTS:
        raise ValueError(f"At most {MAX_TEXTS} texts can be featurized at once")
    words, ngrams = split_words(texts), []
    for width in WORD_GRAMS:
        starts, hashes = words.windows(width)
        ngrams.append((words.owners[starts], mix64(hashes) >> (64 - _HASH_BITS)))
    ngrams += [_hash_stems(texts), *_hash_character_ngrams(texts)]
    keys = np.concatenate(
        [_pack_feature_keys(kind, *arrays) for kind, arrays in enumerate(ngrams)]
    )
    keys.sort()
    starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[starts]
    counts = np.diff(starts, append=len(keys)).astype(np.float32)
    kind_starts = np.flatnonzero(run_start_mask(unique_keys >> _HASH_BITS))
    n_unique = np.diff(kind_starts, append=len(unique_keys))
    totals = np.diff(starts[kind_starts], append=len(keys)).astype(np.float32)
    kinds = (unique_keys & _FEATURE_MASK) >> _HASH_BITS
    values = np.sqrt(counts / np.repeat(totals, n_unique))
    values[kinds < _STEM_KIND] = _WORD_PRESENCE
    values[kinds == _STEM_KIND] *= _STEM_EMPHASIS
    values = np.insert(values, kind_starts, 1 - n_unique / totals)
    unique_keys = np.insert(
        unique_keys, kind_starts, unique_keys[kind_starts] >> _HASH_BITS << _HASH_BITS
    )
    sizes = np.diff(
        np.searchsorted(unique_keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    )
    return Features(sizes, (unique_keys & _FEATURE_MASK).view(np.int32), values)


def train(
    batches: Sequence[Features],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    default_prob: float,
) -> Classifier:
    """Fit a classifier and calibrate it on cross-validated scores (Platt, 1999).

    Each row in ``batches`` is labelled 0 or 1, or NaN to exclude it. ``sample_weights`` gives the
    number of texts each row represents, and probabilities are calibrated to that population. If
    either class has too few examples to cross-validate, the model always predicts ``default_prob``.
    """
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if min(map(len, class_indices)) < _FOLDS:
        return Classifier(
            np.zeros(N_FEATURES, np.float32),
            float(np.log(default_prob / (1 - default_prob))),
        )
    labelled = np.concatenate(class_indices)
    folds = np.full(len(labels), -1)
    folds[labelled] = np.arange(len(labelled)) % _FOLDS
    scores = np.zeros(len(labels))
    weights = np.zeros(N_FEATURES, np.float32)
    bias = 0.0
    for fold in range(_FOLDS):
        held_out = folds == fold
        model = _fit(batches, np.where(held_out, np.nan, labels))
        batch_scores = [
            batch.times(model.weights) for batch in _select_rows(batches, held_out)
        ]
        scores[held_out] = np.concatenate(batch_scores) + model.bias
        weights = weights + model.weights / _FOLDS
        bias = bias + model.bias / _FOLDS
    slope, intercept = _calibrate(scores[labelled], labels[labelled] == 1)
    prior_shift = np.log(
        sample_weights[class_indices[1]].mean()
        / sample_weights[class_indices[0]].mean()
    )
    return Classifier(float(slope) * weights, slope * bias + intercept + prior_shift)


def _pack_feature_keys(
    kind: int, text_ids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    buckets = np.maximum(hashes.astype(np.uint32), 1)
    return text_ids.astype(np.uint32) << _FEATURE_BITS | kind << _HASH_BITS | buckets


def _decode_code_points(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the text index of each code point."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), dtype="<u4")
    return code_points, lengths_to_segment_ids([len(text) for text in decoded]).astype(
        np.uint32
    )


def _hash_stems(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word prefix whose length is in ``STEM_GRAMS``."""
    code_points, text_ids = _decode_code_points(text.lower() + b" " for text in texts)
    in_word = ~np.isin(code_points, list(WHITE_SPACE))
    positions = np.flatnonzero(in_word & run_start_mask(in_word))
    hashes = np.zeros(len(positions), dtype=np.uint32)
    stems = []
    for width in range(1, max(STEM_GRAMS) + 1):
        hashes = (hashes + code_points[positions]) * _MULTIPLIER
        if width in STEM_GRAMS:
            stems.append((text_ids[positions], hashes >> (32 - _HASH_BITS)))
        has_next = in_word[positions + 1]
        positions = positions[has_next] + 1
        hashes = hashes[has_next]
    return tuple(map(np.concatenate, zip(*stems)))


def _hash_character_ngrams(
    texts: Sequence[bytes],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the text indices and hashes of the character n-grams for each configured width."""
    code_points, text_ids = _decode_code_points(texts)
    hashes, ngrams = code_points * _MULTIPLIER, []
    for width in range(2, max(CHARACTER_GRAMS) + 1):
        hashes = (hashes[:-1] + code_points[width - 1 :]) * _MULTIPLIER
        if width in CHARACTER_GRAMS:
            same_text = text_ids[: len(hashes)] == text_ids[width - 1 :]
            ngrams.append(
                (
                    text_ids[width - 1 :][same_text],
                    hashes[same_text] >> (32 - _HASH_BITS),
                )
            )
    return ngrams


def _select_rows(batches: Sequence[Features], mask: np.ndarray) -> Iterator[Features]:
    """Lazily apply a row mask one batch at a time, to avoid copying all selected rows at once."""
    return map(Features.rows, batches, _split_by_part(batches, mask))


def _split_by_part(
    batches: Sequence[Features], row_values: np.ndarray
) -> list[np.ndarray]:
    return np.split(row_values, np.cumsum([len(batch.sizes) for batch in batches]))


def _fit(batches: Sequence[Features], labels: np.ndarray) -> Classifier:
    """Fit a sparse logistic regression on the scaled features of the labelled rows.

    Iteratively reweighted ridge approximates the lasso: the larger a weight was in the previous fit,
    the less it is penalised. This suppresses n-grams that merely co-occur with predictive ones.
    """
    scales = _compute_feature_scales(batches, labels)
    is_labelled = np.isin(labels, (0, 1))
    selected = np.flatnonzero(scales)
    column_map = np.cumsum(scales != 0, dtype=np.int32) - 1

    def select_and_scale(batch: Features) -> Features:
        factors = scales[batch.columns]
        entries = np.flatnonzero(factors)
        sizes = np.diff(np.searchsorted(entries, lengths_to_offsets(batch.sizes)))
        columns = column_map[batch.columns[entries]]
        return Features(sizes, columns, batch.values[entries] * factors[entries])

    features = list(map(select_and_scale, _select_rows(batches, is_labelled)))
    solution = _fit_logistic_regression(
        features, labels[is_labelled], np.zeros(len(selected) + 1)
    )
    for _ in range(_REWEIGHTING_ITERATIONS):
        weight_scales = np.sqrt(np.abs(solution[:-1]) + np.finfo(float).eps)
        solution = _fit_logistic_regression(
            features, labels[is_labelled], solution, weight_scales
        )
    scales[selected] *= solution[:-1]
    return Classifier(scales, solution[-1])


def _compute_feature_scales(
    batches: Sequence[Features], labels: np.ndarray
) -> np.ndarray:
    """Compute each n-gram's log-count ratio (Wang and Manning, 2012), shrunk to 0 if insignificant.

    This lets the model learn a few highly predictive words from a small number of examples.
    """
    doc_freqs = np.zeros((2, N_FEATURES), dtype=np.int32)
    for label in (0, 1):
        for batch in _select_rows(batches, labels == label):
            np.add.at(doc_freqs[label], batch.columns, np.int32(1))
    candidates = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    observed = doc_freqs[:, candidates].astype(np.float32)
    positive_rate = np.nanmean(labels)
    priors = np.array([[1 - positive_rate], [positive_rate]], dtype=np.float32)
    deviance = (
        2 * observed * np.log(np.maximum(observed, 1) / (priors * observed.sum(axis=0)))
    )
    excess = np.sqrt(np.maximum(deviance.sum(axis=0), 0)) / _SIGNIFICANCE_Z_SCORE - 1
    rates = observed / priors + _PSEUDOCOUNT
    scales = np.zeros(N_FEATURES, dtype=np.float32)
    scales[candidates] = np.log(rates[1] / rates[0]) * np.sqrt(np.maximum(excess, 0))
    scales[:: 1 << _HASH_BITS] = 1
    return scales


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on smoothed labels and return the log-odds slope and intercept."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    score_features = Features(
        np.ones(len(scores), int), np.zeros(len(scores), int), scores
    )
    return tuple(_fit_logistic_regression([score_features], targets, np.zeros(2)))


def _fit_logistic_regression(
    batches: Sequence[Features],
    targets: np.ndarray,
    initial_params: np.ndarray,
    weight_scales: ArrayLike = 1.0,
) -> np.ndarray:
    """Fit weights and a bias by minimising log loss with L2 on ``weights / weight_scales``."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params[:-1]
        weights = coefs * weight_scales
        scores = (
            np.concatenate([batch.times(weights) for batch in batches]) + params[-1]
        )
        errors = _sigmoid(scores) - targets
        loss = (
            np.sum(np.logaddexp(0, scores) - targets * scores)
            + _PENALTY * coefs @ coefs / 2
        )
        batch_grads = map(
            Features.column_sums,
            batches,
            _split_by_part(batches, errors),
            repeat(len(coefs)),
        )
        return loss, np.append(
            sum(batch_grads) * weight_scales + _PENALTY * coefs, errors.sum()
        )

    param_scales = np.append(np.broadcast_to(weight_scales, len(initial_params) - 1), 1)
    return (
        _minimise(loss_and_gradient, initial_params / param_scales, _STEPS_PER_FIT)
        * param_scales
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
    history_size: int = 6,
) -> np.ndarray:
    """Minimise a smooth convex function using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = []
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1.0)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        params = params + direction
        grad_diff = trial[1] - gradient
        if loss - trial[0] <= 1e-4 * loss or direction @ grad_diff <= 0:
            break
        history = [*history, (direction, grad_diff)][-history_size:]
        loss, gradient = trial
    return params


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))
