"""Near-duplicate detection using circulant MinHash (Li and Li, "C-MinHash"), LSH banding and exact Jaccard checks.

1. Exact duplicates are linked by digest, and only one representative continues to the later stages.
2. One permutation is applied to a text's shingles. Circular shifts of a second give all signature coordinates.
3. In each LSH bucket, every member is compared with the member that has the lowest id. This is linear in the
   bucket size and resolves nearly all buckets.
4. A bucket that still spans multiple components may contain more matches. Its members go through an exact
   prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"), which only pairs
   texts from different components that share one of their rarest shingles.

Bucket sizes are therefore uncapped, and neither large duplicate clusters nor boilerplate cause an all-pairs join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerhound.llm.hashing import combine_hashes, shingle_hashes, split_words
from ledgerhound.llm.joins import broadcast_if_small
from ledgerhound.llm.workers import (
    select_id_and_text,
    kept_between_tasks,
    map_batches,
    map_texts,
    to_utf8_bytes,
)
from ledgerhound.primitives.components import (
    connected_components,
    merge_components,
    build_star_edges,
)
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.sources.scratch import (
    materialize,
    materialize_counted,
    temporary_scratch,
)

_UNIVERSE_BITS = 20
_BLOCK_SHINGLES = 512

_SKETCH_TYPE = pa.struct(
    [
        ("digest", pa.binary()),
        ("n_shingles", pa.int64()),
        ("buckets", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class MinHashConfig:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. With the defaults, this
    false negative rate is one in eight million at 80 percent similarity, and falls steeply above that.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.percent, self.bands, self.rows) < 1
            or self.percent > 100
        ):
            raise ValueError(f"{self} needs positive numbers, and at most 100 percent")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    The lowest id in each group is its ``component_id`` and is marked as kept. A text shorter than the shingle
    size has one shingle. Null, empty and blank texts have no shingles and never match. Rows with a null id never
    match either, and get a null ``component_id``. Rows that share an id count as one document, with the matches
    of all their texts. Other columns are ignored.
    """
    with temporary_scratch(docs.sparkSession) as persist_result:
        return persist_result(_assign_duplicate_groups(docs, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups`` with all columns, deduplicated on id and text."""
    with temporary_scratch(docs.sparkSession) as persist_result:
        id_counts = (
            _assign_duplicate_groups(docs, similarity)
            .where("doc_id IS NOT NULL")
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicates = persist_result(id_counts.where("NOT kept OR count > 1"))
    repeated_ids = duplicates.where("kept").select("doc_id")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicates.select("doc_id"), "left_anti")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def minhash_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Compute the C-MinHash of hashed shingles. Coordinate k is their minimum under the permutation shifted by k."""
    first_perm, shifts = _permutations(length)
    positions = first_perm[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
    signature = np.full(length, 1 << _UNIVERSE_BITS, np.uint32)
    for start in range(0, len(positions), _BLOCK_SHINGLES):
        np.minimum(
            signature,
            shifts[positions[start : start + _BLOCK_SHINGLES]].min(axis=0),
            out=signature,
        )
    return signature


@kept_between_tasks
def _permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row n holds the image of n under each shift of the second."""
    rng = np.random.RandomState(0)
    first = rng.permutation(1 << _UNIVERSE_BITS)
    second = rng.permutation(1 << _UNIVERSE_BITS)
    return first, sliding_window_view(
        np.concatenate([second, second[: length - 1]]).astype(np.uint32), length
    )


def _shingle_set(text: bytes, similarity: MinHashConfig) -> np.ndarray:
    hashes = np.sort(shingle_hashes(text, similarity.shingle_words))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_sketches(texts: pa.Array, similarity: MinHashConfig) -> pa.StructArray:
    utf8_texts = to_utf8_bytes(texts)
    shingle_sets = [_shingle_set(text, similarity) for text in utf8_texts]
    signatures = np.stack(
        [
            minhash_signature(shingles, similarity.bands * similarity.rows)
            for shingles in shingle_sets
        ]
    )
    band_ids = np.tile(np.arange(similarity.bands), len(texts))
    buckets = combine_hashes(
        [band_ids, *signatures.reshape(-1, similarity.rows).T]
    ).view(np.int64)
    columns = [
        pa.array(map(xxh3_128_digest, utf8_texts), pa.binary()),
        pa.array(map(len, shingle_sets), pa.int64()),
        pa.ListArray.from_arrays(
            np.arange(0, len(buckets) + 1, similarity.bands, np.int32), buckets
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_SKETCH_TYPE))


def _assign_duplicate_groups(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Build the result of ``find_near_duplicate_groups`` as a lazy plan over materialized intermediates."""
    texts = select_id_and_text(docs)
    sketch_col = map_texts(
        "text", lambda batch: _compute_sketches(batch, similarity), _SKETCH_TYPE
    )
    sketches = materialize(
        texts.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*")
    )
    components = _find_linked_components(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL"), texts, similarity
    )
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    labelled = sketches.join(
        skew_join(components, min_ids, "component"), "doc_id", "left"
    )
    labelled = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(lowest, doc_id) AS component_id"
    )
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))


def _find_linked_components(
    sketches: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return ``doc_id, component`` for documents with at least one match."""
    unique_docs = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    banded = unique_docs.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    members = materialize(
        skew_join(banded, buckets.where("size > 1"), "bucket").where("doc_id != pivot")
    )

    pivot_pairs = members.selectExpr("pivot AS a", "doc_id AS b").distinct()
    candidate_ids = broadcast_if_small(
        members.selectExpr("explode(array(pivot, doc_id)) AS doc_id").distinct()
    )
    texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi"))
    exact_edges = build_star_edges(sketches.select("digest", "doc_id"), "doc_id")
    components = connected_components(
        exact_edges.union(_confirmed(pivot_pairs, texts, similarity))
    ).toDF("doc_id", "component")

    # Skip buckets of size two, since their only pair has already been checked.
    unresolved, num_unresolved = materialize_counted(
        _find_mixed_bucket_docs(members.where("size > 2"), components)
    )
    if num_unresolved:
        candidates = _prefix_filter_candidates(
            texts.join(unresolved, "doc_id"), similarity
        )
        merge_edges = _confirmed(candidates, texts, similarity).selectExpr(
            "component_a AS a", "component_b AS b"
        )
        components = merge_components(
            components.toDF("node", "component"), merge_edges
        ).toDF("doc_id", "component")
    return components


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Keep pairs ``a, b`` that meet the Jaccard threshold on unhashed shingles. All pair columns must be ids."""
    id_schema = pa.schema(dict.fromkeys(pairs.columns, pa.int64()))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = split_words(text)
            return set(
                zip(
                    *(
                        words[shift:]
                        for shift in range(min(similarity.shingle_words, len(words)))
                    )
                )
            )

        def is_similar(left: set, right: set) -> bool:
            overlap = len(left & right)
            return overlap > 0 and 100 * overlap >= similarity.percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            mask = [
                is_similar(get_shingles(a), get_shingles(b))
                for a, b in zip(
                    to_utf8_bytes(batch["text_a"]), to_utf8_bytes(batch["text_b"])
                )
            ]
            yield batch.select(id_schema.names).filter(pa.array(mask, pa.bool_()))

    for side in "ba":
        pairs = skew_join(pairs, texts.toDF(side, f"text_{side}"), side)
    return map_batches(pairs, verify_pairs, id_schema)


def _find_mixed_bucket_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id, component`` for documents in buckets that span multiple components."""
    bucket_docs = members.selectExpr(
        "bucket", "explode(array(doc_id, pivot)) AS doc_id"
    ).distinct()
    labelled = bucket_docs.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    mixed = (
        labelled.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return (
        skew_join(labelled, mixed, "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _prefix_filter_candidates(
    unresolved: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return cross-component candidates ``a, b, component_a, component_b``, a superset of the matching pairs."""
    percent = similarity.percent
    prefixes = materialize(
        _shared_shingles(unresolved, similarity).where(
            f"100 * rest >= {percent} * size"
        )
    )
    # The smaller text in a pair must share a larger fraction of its shingles, so its prefix is shorter.
    small = prefixes.where(f"{100 + percent} * rest >= {2 * percent} * size")
    # Adding ``usual`` to the join key avoids pairing texts within a shingle's most frequent component.
    large = prefixes.withColumn(
        "usual", F.expr("explode(if(usual, array(false), array(false, true)))")
    )
    sides = [
        df.select(
            "shingle",
            "usual",
            F.struct("doc_id", "component", "size", "rest").alias(name),
        )
        for name, df in (("small", small), ("large", large))
    ]
    return (
        skew_join(*sides, ["shingle", "usual"])
        .where(
            "small.component != large.component AND (small.size, small.doc_id) < (large.size, large.doc_id)"
        )
        .where(
            f"{100 + percent} * least(small.rest, large.rest) >= {percent} * (small.size + large.size)"
        )
        .select("small.doc_id", "large.doc_id", "small.component", "large.component")
        .toDF("a", "b", "component_a", "component_b")
        .distinct()
    )


def _shared_shingles(unresolved: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each text's shingles that also occur in another component.

    ``rest`` is the shingle's rank in the text by descending document frequency: an upper bound on the overlap of a
    pair whose rarest shared shingle is this one. ``usual`` marks the component where the shingle is most frequent.
    """

    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _shingle_set(text, similarity).view(np.int64)
                for text in to_utf8_bytes(texts)
            ],
            pa.list_(pa.int64()),
        )

    hashed = unresolved.select(
        "doc_id",
        "component",
        map_texts("text", hash_shingles, pa.list_(pa.int64())).alias("set"),
    )
    hashed = materialize(hashed.withColumn("size", F.size("set").cast("long")))
    postings = hashed.select(
        "doc_id", "component", "size", F.explode("set").alias("shingle")
    )
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("texts"),
            F.count("*").alias("owners"),
            F.max_by("component", "count").alias("top"),
        )
        .where("owners > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("texts"), "shingle")
    return skew_join(postings, shingle_stats, "shingle").select(
        *postings.columns,
        (F.col("component") == F.col("top")).alias("usual"),
        F.row_number().over(frequency_window).cast("long").alias("rest"),
    )
