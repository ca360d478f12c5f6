"""Find customers with similar merchant sets using MinHash LSH banding followed by exact verification.

See Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3.
"""

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.ratios import rate_at_least
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.primitives.pairs import tiled_join, generate_tiled_pairs
from ledgerhound.session import get_shuffle_partitions
from ledgerhound.sources.scratch import materialize


def compute_num_bands(hashes_per_band: int, similarity: float, recall: float) -> int:
    """Return the number of bands needed to find a pair at exactly ``similarity`` with probability ``recall``."""
    collision_prob = similarity**hashes_per_band
    return ceil(log(1 - recall) / log(1 - collision_prob)) if collision_prob < 1 else 1


def find_similar_customers(
    transactions: DataFrame,
    threshold: float = 0.7,
    min_merchants: int = 8,
    recall: float = 0.995,
    hashes_per_band: int = 8,
) -> DataFrame:
    """Return customer pairs whose merchant sets have a Jaccard similarity of at least ``threshold``.

    Whether a pair is found depends only on its two sets and the parameters, not on the rest of the table.
    Longer bands cost more hashing but leave fewer candidates to verify: with 8 hashes per band, two unrelated
    customers who are 15 percent similar due to popular merchants collide in one band out of four million.

    Identical sets are deduplicated before the search, so that large groups of duplicates don't skew the buckets.
    """
    purchases = materialize(
        transactions.select("customer_id", "merchant").dropna().distinct()
    )
    fingerprint = "struct(bit_xor(xxhash64(1, merchant)) AS low, bit_xor(xxhash64(2, merchant)) AS high)"
    customers = materialize(
        purchases.groupBy("customer_id")
        .agg(F.count("*").alias("size"), F.expr(fingerprint).alias("fingerprint"))
        .where(F.col("size") >= min_merchants)
    )
    distinct_sets = customers.groupBy("fingerprint", "size").agg(
        F.min("customer_id").alias("customer_id")
    )
    elements = materialize(
        skew_join(purchases, distinct_sets, "customer_id").drop("customer_id")
    )

    num_bands = compute_num_bands(hashes_per_band, threshold, recall)
    matches = _verify_candidate_pairs(
        _generate_candidate_pairs(elements, num_bands, hashes_per_band, threshold),
        elements,
        threshold,
    )
    for side in "ab":
        customer_sets = customers.selectExpr(
            f"fingerprint AS set_{side}", f"customer_id AS {side}"
        )
        matches = tiled_join(matches, customer_sets, f"set_{side}", side)
    similar_pairs = matches.selectExpr(
        "least(a, b) AS customer_a",
        "greatest(a, b) AS customer_b",
        "shared_merchants",
        "similarity",
    )
    identical_pairs = generate_tiled_pairs(customers, ["fingerprint"], "customer_id")
    return similar_pairs.union(
        identical_pairs.selectExpr("a.customer_id", "b.customer_id", "a.size", "1D")
    )


def _generate_candidate_pairs(
    elements: DataFrame, num_bands: int, hashes_per_band: int, threshold: float
) -> DataFrame:
    """Return pairs of sets that share an LSH bucket and are close enough in size to reach ``threshold``."""
    # A set has at most one hash per merchant. Shuffle it once and compute all its bands within the partition.
    by_set = elements.repartition(
        get_shuffle_partitions(elements.sparkSession), "fingerprint"
    ).groupBy("fingerprint", "size")
    minhash_sql = ", ".join(
        f"array_min(transform(members, member -> xxhash64(member, band, {i})))"
        for i in range(hashes_per_band)
    )
    buckets = by_set.agg(
        F.collect_list(F.xxhash64("merchant")).alias("members")
    ).selectExpr(
        "fingerprint",
        "size",
        f"explode(transform(sequence(1, {num_bands}), band -> xxhash64(band, {minhash_sql}))) AS bucket",
    )
    return (
        generate_tiled_pairs(materialize(buckets), ["bucket"], "fingerprint")
        .where(
            rate_at_least(
                "least(a.size, b.size)", "greatest(a.size, b.size)", threshold
            )
        )
        .selectExpr(
            "a.fingerprint AS set_a",
            "b.fingerprint AS set_b",
            "a.size + b.size AS sizes",
        )
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, elements: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidates by exact Jaccard similarity, intersecting via joins so that no row holds two full sets."""
    candidate_elements = skew_join(
        candidates, elements.selectExpr("fingerprint AS set_a", "merchant"), "set_a"
    )
    return (
        candidate_elements.join(
            elements.selectExpr("fingerprint AS set_b", "merchant"),
            ["set_b", "merchant"],
        )
        .groupBy("set_a", "set_b", "sizes")
        .agg(F.count("*").alias("shared_merchants"))
        .where(rate_at_least("shared_merchants", "sizes - shared_merchants", threshold))
        .withColumn(
            "similarity", F.expr("shared_merchants / (sizes - shared_merchants)")
        )
    )
