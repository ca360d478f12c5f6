"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded sample by
FTRL-Proximal with L1 and L2 penalties (McMahan et al., "Ad Click Prediction: a View from the Trenches"), and
a fifth of that sample is held out to calibrate the probabilities by temperature scaling.
"""

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.features import SparseRows, ngram_counts
from ledgerhound.llm.training import Sample, draw_stratified_sample, softmax
from ledgerhound.llm.workers import (
    slice_by_bytes,
    select_id_and_text,
    map_batches,
    map_texts,
    sanitize_text,
)

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
BUCKET_BITS = 18

_BUCKETS = 1 << BUCKET_BITS
_BATCH_BYTES = 128 << 10
_LETTER_PATTERN = r"\p{L}"

# Training texts are augmented with excerpts of these word counts; otherwise the model performs poorly on short texts.
_EXCERPT_WORDS = (1, 2, 4, 12)
_MINI_BATCH_SIZE = 32
_EPOCHS = 3
_FTRL_ALPHA = 2.0
_FTRL_BETA = 0.1
_TEMPERATURES = np.geomspace(0.1, 10, 81)

_DOC_FREQUENCY_SCHEMA = pa.schema([("bucket", pa.int64()), ("documents", pa.int64())])
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per language, storing only those nonzero after the L1 penalty."""

    languages: list[str]
    idf: np.ndarray
    weights: SparseRows
    log_priors: np.ndarray
    temperature: float = 1.0

    def logits(self, features: SparseRows) -> np.ndarray:
        """Return uncalibrated logits with one column per language."""
        columns = []
        for start, stop in zip(self.weights.bounds, self.weights.bounds[1:]):
            dense = np.zeros(_BUCKETS, np.float32)
            dense[self.weights.columns[start:stop]] = self.weights.values[start:stop]
            columns.append(features.times(dense))
        return np.stack(columns, axis=1).astype(np.float64)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            probs = softmax(
                self.logits(_tf_idf(texts, self.idf)) / self.temperature
                + self.log_priors
            )
            has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            labels[has_letters] = np.array(self.languages, object)[
                probs[has_letters].argmax(axis=1)
            ]
            scores[has_letters] = probs[has_letters].max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], fields=list(_PREDICTION_TYPE)
        )


def fit_language_model(
    examples: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, fitting the weights on a sample capped at ``max_rows`` and ``max_bytes``.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled = examples.select(
        sanitize_text().alias("text"), F.col("lang").cast("string").alias("lang")
    )
    labelled = labelled.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample = draw_stratified_sample(labelled, "lang", max_rows, max_bytes)
    idf = (
        np.log(
            (1 + sum(sample.totals.values())) / (1 + _document_frequencies(labelled))
        )
        + 1
    )
    return _train_model(sample, idf.astype(np.float32), l1, l2)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, predicted from its full text alone and without a shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Duplicate rows and rows with a null id are processed normally, and other
    columns are ignored.
    """
    return (
        select_id_and_text(docs)
        .select("doc_id", _prediction_column(docs, model).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in a ``wanted`` language with at least ``min_score``, preserving all columns.

    ``wanted`` defaults to all of the model's languages. If it has none, the default only drops texts without letters.
    """
    if wanted is None and not model.languages:
        return docs.where(sanitize_text().rlike(_LETTER_PATTERN))
    languages = list(model.languages if wanted is None else wanted)
    predictions = F.array(_prediction_column(docs, model))
    return docs.where(
        F.exists(
            predictions,
            lambda pred: pred.lang_pred.isin(languages) & (pred.score >= min_score),
        )
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        "text",
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_TYPE,
        _BATCH_BYTES,
    )


def _term_counts(texts: pa.Array) -> SparseRows:
    return ngram_counts(
        [f" {text} " for text in pc.utf8_lower(texts).to_pylist()],
        NGRAM_SIZES,
        BUCKET_BITS,
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _term_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    return replace(
        counts,
        values=values / counts.per_cell(np.sqrt(counts.row_sums(values * values))),
    )


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
                np.add.at(doc_counts, _term_counts(batch["text"][row_slice]).columns, 1)
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            [nonzero_buckets, doc_counts[nonzero_buckets]], schema=_DOC_FREQUENCY_SCHEMA
        )

    partial_counts = map_batches(
        labelled.select("text"), count_partition, _DOC_FREQUENCY_SCHEMA
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["documents"].to_numpy(), _BUCKETS
    )


def _train_model(
    sample: Sample, idf: np.ndarray, l1: float, l2: float
) -> LanguageModel:
    languages = sorted(set(sample.labels))
    counts = Counter()
    train_set, calibration_set = [], []
    for text, language in zip(sample.texts.to_pylist(), sample.labels):
        counts[language] += 1
        (train_set if counts[language] % 5 else calibration_set).append(
            (text, languages.index(language))
        )

    dense = _fit_ftrl(
        list(_mini_batches(train_set, idf)), len(languages), l1, l2
    ).ravel()
    weights = SparseRows.of_cells(
        np.flatnonzero(dense), dense[dense != 0], len(languages), BUCKET_BITS
    )
    # The stratified sample overrepresents rare languages. The priors restore the original class distribution.
    model = LanguageModel(
        languages,
        idf,
        weights,
        np.log([sample.totals[lang] / counts[lang] for lang in languages]),
    )

    losses = np.zeros(len(_TEMPERATURES))
    for features, labels in _mini_batches(calibration_set, idf):
        logits, label_idx = model.logits(features), (np.arange(len(labels)), labels)
        losses -= [
            np.log(softmax(logits / temperature)[label_idx] + 1e-300).sum()
            for temperature in _TEMPERATURES
        ]
    return (
        replace(model, temperature=float(_TEMPERATURES[losses.argmin()]))
        if calibration_set
        else model
    )


def _mini_batches(
    examples: list[tuple[str, int]], idf: np.ndarray
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    rng = np.random.RandomState(0)
    augmented = list(examples)
    for text, label in examples:
        words = text.split()
        for size in _EXCERPT_WORDS:
            start = rng.randint(max(len(words) - size, 0) + 1)
            augmented.append((" ".join(words[start : start + size]), label))
    rng.shuffle(augmented)
    for start in range(0, len(augmented), _MINI_BATCH_SIZE):
        texts, labels = zip(*augmented[start : start + _MINI_BATCH_SIZE])
        yield _tf_idf(pa.array(texts), idf), np.array(labels)


def _fit_ftrl(
    batches: list[tuple[SparseRows, np.ndarray]],
    num_languages: int,
    l1: float,
    l2: float,
) -> np.ndarray:
    grad_sums, squared_sums = np.zeros((2, num_languages, _BUCKETS), np.float32)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(grad_sums[:, columns]) * np.maximum(
            np.abs(grad_sums[:, columns]) - l1, 0
        )
        return -thresholded / (
            (_FTRL_BETA + np.sqrt(squared_sums[:, columns])) / _FTRL_ALPHA + l2
        )

    for features, labels in batches * _EPOCHS:
        active, inverse = np.unique(features.columns, return_inverse=True)
        features, weights = replace(features, columns=inverse), compute_weights(active)
        errors = softmax(np.stack([features.times(row) for row in weights], axis=1))
        errors[np.arange(len(labels)), labels] -= 1
        grad = np.stack(
            [features.transposed_times(column, len(active)) for column in errors.T]
        )
        new_squared = squared_sums[:, active] + grad**2
        grad_sums[:, active] += (
            grad
            - (np.sqrt(new_squared) - np.sqrt(squared_sums[:, active]))
            / _FTRL_ALPHA
            * weights
        )
        squared_sums[:, active] = new_squared
    return compute_weights(slice(None))
