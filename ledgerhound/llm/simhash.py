"""SimHash fingerprinting and search, based on Manku et al., "Detecting Near-Duplicates for Web Crawling".

Each term's hash casts a weighted vote for or against each of the 64 bits, so similar texts get fingerprints with
a small Hamming distance. For the search, the bits are divided into blocks. Fingerprints within the radius differ
in at most ``radius`` blocks, so they share a bucket in a table keyed on the remaining blocks.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.hashing import shingle_hashes
from ledgerhound.llm.workers import select_id_and_text, map_texts, to_utf8_bytes
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.primitives.pairs import generate_tiled_pairs
from ledgerhound.sources.scratch import materialize

BITS = 64

_BLOCK_TERMS = 4096


def simhash(text: Column | str, term_words: int = 2) -> Column:
    """Return the SimHash fingerprint of the full text as a long, or 0 if the text is null, empty or has no words.

    Terms are shingles of ``term_words`` words; with single words, stop words would dominate the fingerprint.
    A term that occurs n times has weight ``1 + floor(log2(n))``, and a tied vote gives a zero bit.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        votes = np.stack(
            [
                _count_bit_votes(shingle_hashes(text_bytes, term_words))
                for text_bytes in to_utf8_bytes(texts)
            ]
        )
        return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))

    return map_texts(text, compute_fingerprints, pa.int64())


def fingerprint_documents(docs: DataFrame, term_words: int = 2) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, including duplicates and null ids. Other columns are ignored."""
    return select_id_and_text(docs).select(
        "doc_id", simhash("text", term_words).alias("fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def find_fingerprint_pairs(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return ``a, b, distance`` once per pair of distinct ``fingerprint`` values within ``radius``, with a < b.

    The result is exact for any number of ``blocks``. More blocks mean more tables, but longer keys and therefore
    smaller buckets: the default has 20 tables with keys of about 32 bits. Large buckets are tiled, not capped.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"a radius of {radius} needs more blocks than that, and at most {BITS}"
        )
    block_masks = [
        (1 << BITS * (block + 1) // blocks) - (1 << BITS * block // blocks)
        for block in range(blocks)
    ]
    masks = np.array(
        [sum(key_blocks) for key_blocks in combinations(block_masks, blocks - radius)],
        np.uint64,
    )
    masks = [F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist()]

    distinct_df = fingerprints_df.select("fingerprint").dropna().distinct()
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast all the tables.
    tables_df = distinct_df.select(
        F.posexplode(keys).alias("table", "key"), "fingerprint"
    ).hint("merge")
    a = F.col("a.fingerprint")
    b = F.col("b.fingerprint")
    first_table = F.coalesce(
        *(
            F.when(a.bitwiseXOR(b).bitwiseAND(mask) == 0, i)
            for i, mask in enumerate(masks)
        )
    )
    return (
        generate_tiled_pairs(tables_df, ["table", "key"], "fingerprint")
        .where((hamming_distance(a, b) <= radius) & (F.col("table") == first_table))
        .select(a.alias("a"), b.alias("b"), hamming_distance(a, b).alias("distance"))
    )


def with_neighbour_counts(
    fingerprints_df: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add ``n_neighbours``, the number of other rows with a ``fingerprint`` within ``radius`` of each row's.

    Rows with identical fingerprints are counted without generating pairs. A null fingerprint has no neighbours.
    An existing ``n_neighbours`` column is replaced, and all other columns are preserved.
    """
    keyed_df = materialize(
        fingerprints_df.drop("n_neighbours").select(
            "fingerprint", F.struct("*").alias("row")
        )
    )
    counts_df = materialize(keyed_df.groupBy("fingerprint").count())
    symmetric_pairs_expr = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    pairs_df = find_fingerprint_pairs(counts_df, radius, blocks).selectExpr(
        symmetric_pairs_expr
    )
    neighbour_counts_df = pairs_df.join(counts_df.toDF("b", "count"), "b").selectExpr(
        "a AS fingerprint", "count"
    )
    totals_df = (
        counts_df.union(neighbour_counts_df)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("others"))
    )
    return skew_join(keyed_df, totals_df, "fingerprint", "left").select(
        "row.*", F.zeroifnull("others").alias("n_neighbours")
    )


def _count_bit_votes(hashes: np.ndarray) -> np.ndarray:
    terms, counts = np.unique(hashes, return_counts=True)
    # Integer weights keep the sums exact, so the fingerprint doesn't depend on summation order.
    weights = np.frexp(counts)[1].astype(np.float32)
    votes = np.zeros(BITS)
    for start in range(0, len(terms), _BLOCK_TERMS):
        block = slice(start, start + _BLOCK_TERMS)
        bits = np.unpackbits(
            terms[block].astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, BITS)
        votes += 2 * (weights[block] @ bits.astype(np.float32)) - weights[block].sum()
    return votes
