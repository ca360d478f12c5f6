"""Shared classifier utilities: the held-out fold and size-limited training samples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.llm.workers import sanitize_text

MAX_LABELS = 256

_SAMPLE_HASH_RANGE = 1 << 40


def is_held_out() -> Column:
    """Return whether a document is in the 25% held out for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


@dataclass(frozen=True)
class Sample:
    """Untruncated sampled texts, their labels, and the row count per label in the full table."""

    texts: pa.Array
    labels: list
    totals: dict


def draw_stratified_sample(
    examples: DataFrame, label: str, max_rows: int, max_bytes: int
) -> Sample:
    """Sample up to ``max_rows`` distinct labelled texts, totalling at most ``max_bytes``.

    Both budgets are split equally across labels, and quota unused by rare labels is redistributed. Sampling uses
    a hash of the text, so it is independent of ids, row order and partitioning. Duplicates count once.
    """
    text_bytes = F.octet_length("text")
    labelled_df = examples.select(
        sanitize_text().alias("text"), F.col(label).alias("label")
    ).where("label IS NOT NULL")
    label_stats = (
        labelled_df.groupBy("label")
        .agg(F.count("*"), F.sum(text_bytes))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} different values")
    row_rates = _allocate_fair_shares(
        {value: count for value, count, _ in label_stats}, max_rows
    )
    byte_rates = _allocate_fair_shares(
        {value: total for value, _, total in label_stats}, max_bytes
    )
    sample_rates = [
        F.when(F.col("label") == value, min(row_rates[value], byte_rates[value]))
        for value in row_rates
    ]

    text_hash = F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE))
    sampled_df = labelled_df.where(
        (text_hash < F.coalesce(*sample_rates, F.lit(0.0)) * _SAMPLE_HASH_RANGE)
        & (text_bytes <= max_bytes)
    ).distinct()
    limited_df = (
        sampled_df.withColumn("draw", text_hash)
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    cumulative_window = Window.orderBy("draw", "label").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    table = (
        limited_df.withColumn("bytes", F.sum(text_bytes).over(cumulative_window))
        .where(F.col("bytes") <= max_bytes)
        .toArrow()
    )
    label_counts = {value: count for value, count, _ in label_stats}
    return Sample(
        table["text"].combine_chunks(), table["label"].to_pylist(), label_counts
    )


def _allocate_fair_shares(sizes: dict, budget: float) -> dict:
    sample_rates = {}
    for index, (label, size) in enumerate(
        sorted(sizes.items(), key=lambda item: item[::-1])
    ):
        allocation = min(size, budget / (len(sizes) - index))
        sample_rates[label] = allocation / size if size else 1.0
        budget -= allocation
    return sample_rates


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of ``logits`` to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
