"""A fastText-style classifier: mean-pooled hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rimelake.llm.ragged import (
    lengths_to_offsets,
    find_sequence_indexes,
    concat_ranges,
    segment_sums,
)

_MAX_SUBWORD_LENGTH = 4
_BLOCK_SIZE = 8192
_MINIBATCH_SIZE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `precision` is the target precision among accepted predictions."""

    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 1200
    learning_rate: float = 4.0
    precision: float = 0.99
    seed: int = 0


class NormalizedTexts:
    """Texts as lower-case code points, with 0 for characters other than letters and marks, and as padding."""

    def __init__(self, texts: pa.Array):
        lowered = [text.lower() for text in texts.fill_null("").to_pylist()]
        self.offsets = lengths_to_offsets([len(text) + 2 for text in lowered])
        padded = "".join(f" {text} " for text in lowered) + " " * _MAX_SUBWORD_LENGTH
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        lookup = np.zeros(code_points.max() + 1, np.uint32)
        lookup[code_points] = 1
        alphabet = np.flatnonzero(lookup)
        in_word = pc.match_substring_regex(
            pa.array(map(chr, alphabet)), r"[\pL\pM]"
        ).to_numpy(zero_copy_only=False)
        lookup[alphabet] = alphabet * in_word
        self.points = lookup[code_points]
        self.has_letter = np.array(
            [any(map(str.isalpha, text)) for text in lowered], bool
        )

    def subwords(self, start: int, stop: int, bits: int) -> np.ndarray:
        """Return subword hash buckets by length and position, including word boundaries. 0 means no subword."""
        count = stop - start
        code_points = self.points[start : stop + _MAX_SUBWORD_LENGTH]
        first, second, third = (
            code_points[step : step + count] > 0 for step in range(3)
        )
        buckets = np.empty((_MAX_SUBWORD_LENGTH, count), np.intp)
        hashes = np.ones(count, np.uint32)
        for step, is_in_word in enumerate(
            (first, first | second, second, second & third)
        ):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[step : step + count] << 8
            ) * _HASH_MULTIPLIER
            buckets[step] = ((hashes >> (32 - bits)) + 1) * is_in_word
        return buckets


@dataclass(frozen=True)
class SubwordClassifier:
    """A linear classifier over mean-pooled subword embeddings. Row 0 of `embeddings` is the zero padding vector.

    Mean pooling discards text length, so logits are scaled by sharpness * subword count ** growth
    before the softmax. This gives a long text a higher confidence than a single word.
    """

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def logits(self, normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's raw logits and subword count. Long texts are summed a block at a time."""
        bits = (len(self.embeddings) - 1).bit_length() - 1
        offsets = normalized.offsets
        totals = np.zeros((len(offsets) - 1, self.embeddings.shape[1]))
        counts = np.zeros(len(offsets) - 1)
        for start in range(0, offsets[-1], _BLOCK_SIZE):
            stop = min(start + _BLOCK_SIZE, offsets[-1])
            buckets = normalized.subwords(start, stop, bits)
            vectors = self.embeddings.take(buckets[0], axis=0)
            for ngram_buckets in buckets[1:]:
                vectors += self.embeddings.take(ngram_buckets, axis=0)
            first, last = find_sequence_indexes(offsets, np.array([start, stop - 1]))
            local_offsets = np.clip(offsets[first : last + 2], start, stop) - start
            totals[first : last + 1] += np.add.reduceat(vectors, local_offsets[:-1])
            counts[first : last + 1] += segment_sums(
                np.count_nonzero(buckets, axis=0), local_offsets
            )
        counts = np.maximum(counts, 1)[:, None]
        return totals / counts @ self.weights, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(logits * self.sharpness * counts**self.growth)


def train(
    texts: pa.Array, labels: Sequence[str], config: TrainingConfig
) -> SubwordClassifier:
    """Minimise cross-entropy by stochastic gradient descent, decaying the learning rate linearly to zero."""
    classes, targets = np.unique(np.array(labels, object), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits + 1, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(classes))
    ).astype(np.float32)
    normalized = NormalizedTexts(texts)
    subwords = normalized.subwords(
        0, normalized.offsets[-1], config.bucket_bits
    ).T.astype(np.int32)
    lengths = np.diff(normalized.offsets)

    for step in range(config.steps if len(classes) > 1 else 0):
        rows = rng.integers(len(targets), size=_MINIBATCH_SIZE)
        buckets = subwords[
            concat_ranges(normalized.offsets[rows], lengths[rows])
        ].ravel()
        example_ids = np.repeat(
            np.arange(_MINIBATCH_SIZE), _MAX_SUBWORD_LENGTH * lengths[rows]
        )[buckets > 0]
        active_buckets, columns = np.unique(buckets[buckets > 0], return_inverse=True)
        frequencies = np.bincount(
            example_ids * len(active_buckets) + columns,
            minlength=_MINIBATCH_SIZE * len(active_buckets),
        ).astype(np.float32)
        frequencies = frequencies.reshape(_MINIBATCH_SIZE, len(active_buckets))
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

        means = frequencies @ embeddings[active_buckets]
        errors = _softmax(means @ weights)
        errors[np.arange(_MINIBATCH_SIZE), targets[rows]] -= 1
        learning_rate = config.learning_rate * (1 - step / config.steps)
        embeddings[active_buckets] -= frequencies.T @ (
            learning_rate * errors @ weights.T
        )
        weights -= learning_rate / _MINIBATCH_SIZE**1.5 * means.T @ errors
    return SubwordClassifier(tuple(classes), embeddings, weights)


def calibrate(
    model: SubwordClassifier, texts: pa.Array, labels: Sequence[str], precision: float
) -> SubwordClassifier:
    """Fit logit scaling by likelihood on held-out data, then find the lowest threshold that meets `precision`."""
    valid_rows = [row for row, label in enumerate(labels) if label in model.labels]
    if not valid_rows:
        return model
    targets = np.array([model.labels.index(labels[row]) for row in valid_rows])
    logits_and_counts = model.logits(NormalizedTexts(texts.take(valid_rows)))

    def log_loss(candidate: SubwordClassifier) -> float:
        # The epsilon keeps a few mislabelled examples from flattening all scores.
        return -np.log(
            candidate.probabilities(*logits_and_counts)[
                np.arange(len(targets)), targets
            ]
            + 1e-3
        ).mean()

    grid = [
        (sharpness, growth)
        for growth in (0, 0.25, 0.5, 0.75, 1)
        for sharpness in np.geomspace(0.005, 5, 25)
    ]
    model = min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in grid
        ),
        key=log_loss,
    )
    probabilities = model.probabilities(*logits_and_counts)
    order = np.argsort(-probabilities.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        (probabilities.argmax(axis=1) == targets)[order]
    ) / np.arange(1, len(order) + 1)
    valid_cutoffs = np.flatnonzero(
        precision_at_k >= min(precision, precision_at_k.max())
    )
    return replace(
        model, min_score=float(probabilities[order[valid_cutoffs[-1]]].max())
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
