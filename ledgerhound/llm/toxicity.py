"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

Each character n-gram of a word has an embedding. A text is represented by the mean of its subword embeddings,
which a linear softmax layer maps to a probability. Both are trained jointly. An unseen misspelling shares most
of its n-grams with the original word, so it gets a similar embedding.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.features import SparseRows, ngram_counts
from ledgerhound.llm.training import Sample, draw_stratified_sample, softmax
from ledgerhound.llm.workers import (
    slice_by_bytes,
    select_id_and_text,
    map_texts,
    to_utf8_bytes,
)

SUBWORD_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 22

# A subword's embedding stays zero unless it is at least this many times as frequent in toxic texts as in others,
# and the difference is significant under a G-test (p about 0.0001).
_MIN_LIFT = 8.0
_MIN_EVIDENCE = 15.0

# Smooth each mean with this many zero vectors so that one weak feature can't dominate a very short text.
_PADDING = 100

# Informative words make up about 1% of a text, so scale up embedding updates relative to the softmax layer's.
_EMBEDDING_LR_SCALE = 100.0
_LEARNING_RATE = 0.35
_DECAY = 2e-5

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class _Bags:
    """Subword frequencies as text-word and word-subword matrices, so each distinct word is split only once."""

    words: SparseRows
    subwords: SparseRows

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        normalized = [
            text.translate(_PUNCTUATION_TO_SPACE)
            for text in to_utf8_bytes(pc.utf8_lower(texts))
        ]
        word_lists = pc.ascii_split_whitespace(
            pa.array(normalized, pa.large_binary()).cast(pa.large_string(), safe=False)
        )
        encoded_words = word_lists.flatten().dictionary_encode()
        delimited_words = [
            f"<{word}>"
            for word in encoded_words.dictionary.to_numpy(zero_copy_only=False)
        ]
        subwords = ngram_counts(delimited_words, SUBWORD_SIZES, BUCKET_BITS)
        cells = (
            pc.list_parent_indices(word_lists).to_numpy().astype(np.int64) << 32
            | encoded_words.indices.to_numpy()
        )
        words = SparseRows.of_cells(
            *np.unique(cells, return_counts=True), len(texts), 32
        )
        padded_counts = words.times(subwords.row_sums(subwords.values)) + _PADDING
        return cls(
            replace(words, values=words.values / words.per_cell(padded_counts)),
            subwords,
        )

    def restricted(self, bucket_to_index: np.ndarray) -> "_Bags":
        """Reindex subwords using ``bucket_to_index``, dropping those that are not mapped."""
        subwords = self.subwords.renumbered(bucket_to_index)
        word_to_index = np.where(
            np.diff(subwords.bounds) > 0, np.arange(len(subwords)), -1
        )
        return _Bags(self.words.renumbered(word_to_index), subwords)

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        return self.words.times(self.subwords.times(subword_values))

    def spread(self, text_values: np.ndarray, n_features: int) -> np.ndarray:
        """Apply the transpose of ``average``, which backpropagates a per-text gradient to the subwords."""
        return self.subwords.transposed_times(
            self.words.transposed_times(text_values, len(self.subwords)), n_features
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for subwords that hash to ``buckets``, with a softmax layer over non-toxic and toxic."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def leanings(self) -> np.ndarray:
        """Return each embedding's toxic logit minus its non-toxic logit. Averaging commutes with the linear layer."""
        return (self.vectors @ (self.weights[:, 1] - self.weights[:, 0])).astype(
            np.float32
        )

    def probabilities(self, mean_logit_diffs: np.ndarray) -> np.ndarray:
        return softmax(np.outer(mean_logit_diffs, [0.0, 1.0]) + self.biases)[:, 1]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        logit_diffs = np.zeros(1 << BUCKET_BITS, np.float32)
        logit_diffs[self.buckets] = self.leanings()
        return self.probabilities(_Bags.of(texts).average(logit_diffs))


def fit_toxicity_model(
    examples: DataFrame,
    max_rows: int = 50_000,
    max_bytes: int = 12 << 20,
    dimensions: int = 8,
    steps: int = 150,
) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1), using a sample limited to ``max_rows`` and ``max_bytes``.

    Rows with a null label are ignored, and duplicate rows count once. If only one class is present, all texts get
    the same score, biased towards that class. With no labelled rows, all texts score near 0.
    """
    labelled_df = examples.select("text", F.col("toxic").cast("boolean").alias("toxic"))
    return _train_model(
        draw_stratified_sample(labelled_df, "toxic", max_rows, max_bytes),
        dimensions,
        steps,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, scoring each full text independently and without a shuffle.

    A null or empty text has a zero embedding, so it scores the same as a text with no informative subwords.
    Duplicate rows and rows with a null id are scored normally. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        "text", lambda texts: pa.array(broadcast_model.value.score(texts)), pa.float64()
    )
    return select_id_and_text(docs).select("doc_id", score.alias("score"))


def _select_informative_subwords(
    batches: list[tuple[_Bags, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets to embed and their learning rate scales, which are higher for more discriminative ones."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for bags, labels in batches:
        binary_bags = replace(
            bags, words=replace(bags.words, values=np.ones_like(bags.words.values))
        )
        for label in (0, 1):
            counts[label] += binary_bags.spread(labels == label, 1 << BUCKET_BITS)
    observed_buckets = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, observed_buckets].astype(np.float64)
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (priors * counts.sum(axis=0)))
    ).sum(axis=0)
    is_informative = (g_statistic >= _MIN_EVIDENCE) & (
        counts[1] / priors[1] >= _MIN_LIFT * counts[0] / priors[0]
    )
    log_non_toxic, log_toxic = np.log(counts[:, is_informative] / priors + 2)
    lr_scales = (log_toxic - log_non_toxic) ** 2
    return observed_buckets[is_informative], lr_scales / lr_scales.max(initial=1)


def _train_model(sample: Sample, dimensions: int, steps: int) -> ToxicityModel:
    labels = np.array(sample.labels, int)
    class_counts = np.array(
        [sample.totals.get(False, 0) + 1.0, sample.totals.get(True, 0) + 0.01]
    )
    batches = [
        (_Bags.of(sample.texts[batch]), labels[batch])
        for batch in slice_by_bytes(sample.texts, 2 << 20)
    ]
    buckets, lr_scales = _select_informative_subwords(batches)
    lr_scales = _EMBEDDING_LR_SCALE * lr_scales[:, None]

    rng = np.random.RandomState(0)
    unscaled_vectors = rng.normal(0, 0.01, (len(buckets), dimensions))
    weights = rng.normal(0, 0.7, (dimensions, 2))
    biases = np.log(class_counts)
    if not len(buckets):
        return ToxicityModel(buckets, unscaled_vectors, weights, biases)

    bucket_to_index = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    batches = [
        (bags.restricted(bucket_to_index), batch_labels)
        for bags, batch_labels in batches
    ]
    # The sample overrepresents the minority class. These weights restore the full table's class distribution.
    class_weights = (
        class_counts
        / class_counts.sum()
        / np.maximum(np.bincount(labels, minlength=2), 1)
    )
    optimisers = [_Adam(values) for values in (unscaled_vectors, weights, biases)]
    for _ in range(steps):
        model = ToxicityModel(buckets, lr_scales * unscaled_vectors, weights, biases)
        logit_diffs = model.leanings()
        subword_grad = np.zeros(len(buckets))
        bias_grad = 0.0
        for bags, batch_labels in batches:
            errors = (
                model.probabilities(bags.average(logit_diffs)) - batch_labels
            ) * class_weights[batch_labels]
            subword_grad += bags.spread(errors, len(buckets))
            bias_grad += errors.sum()
        logit_grad = np.outer(subword_grad, [-1.0, 1.0])
        optimisers[0].descend(
            lr_scales * (logit_grad @ weights.T) + _DECAY * unscaled_vectors
        )
        optimisers[1].descend(model.vectors.T @ logit_grad + _DECAY * weights)
        optimisers[2].descend(np.array([-bias_grad, bias_grad]))
    return ToxicityModel(buckets, lr_scales * unscaled_vectors, weights, biases)


class _Adam:
    """Adam with a single second moment per array, so rare subwords don't get updates as large as common ones."""

    def __init__(self, values: np.ndarray):
        self._values = values
        self._mean = np.zeros_like(values)
        self._square = 0.0
        self._steps = 0

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * np.square(gradient).max()
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= (
            _LEARNING_RATE * self._mean / (1 - 0.9**self._steps) / denominator
        )
