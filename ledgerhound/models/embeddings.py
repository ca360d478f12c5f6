"""Customer embeddings derived from the graph of customers, devices and transactions.

One part of the embedding encodes graph proximity. Each device, merchant and location has a random vector,
and these are summed over a customer's edges (fast random projection; Chen et al., CIKM 2019). The other
part holds behavioural and structural features, so similar fraud cases match across unconnected rings.
Both are then combined with the vectors of customers who share a device. Every step is an aggregation.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators.graph import get_valid_links_with_user_counts
from ledgerhound.primitives.keyed import skew_join
from ledgerhound.sources.scratch import materialize, materialize_all
from ledgerhound.sources.tables import Tables

# Per-customer aggregates over transactions and device links. Ratios are smoothed for short histories.
_PAYMENT_FEATURES = {
    "activity": "log1p(count(*))",
    "mean_size": "avg(log1p(abs(amount)))",
    "size_spread": "stddev_pop(log1p(abs(amount)))",
    "tiny_share": "count_if(amount BETWEEN 0 AND 10) / (count(*) + 3)",
    "middling_share": "count_if(amount > 2000 AND amount <= 4000) / (count(*) + 3)",
    "high_share": "count_if(amount > 4000) / (count(*) + 3)",
    "night_share": "count_if(hour(timestamp) < 6) / (count(*) + 3)",
}
_LINK_FEATURES = {
    "devices": "log1p(count(*))",
    "shared_devices": "log1p(count_if(users > 1))",
    "largest_crowd": "ln(max(users))",
}
_FEATURES = [*_PAYMENT_FEATURES, *_LINK_FEATURES]

# One dimension per bit of a 64-bit hash.
_RANDOM_DIMENSIONS = [f"x{i}" for i in range(64)]
_EMBEDDING_DIMENSIONS = [*_RANDOM_DIMENSIONS, *_FEATURES]

# A shared device is a stronger signal than a shared merchant.
_EDGE_WEIGHT_SQL = "if(kind = 'device_id', 2, 1)"

# Neighbours get double weight; otherwise similarity between distant ring members barely exceeds projection noise.
_NEIGHBOUR_WEIGHT = 2


def customer_embeddings(tables: Tables, seed: int) -> DataFrame:
    """Return ``customer_id, embedding``: a unit vector, or a zero vector for customers with no edges."""
    links = materialize(get_valid_links_with_user_counts(tables))
    payments = tables.bank_transactions.where("customer_id IS NOT NULL")
    projection, features = materialize_all(
        _position(payments, links, seed), _build_features(payments, links)
    )
    customer_vectors = projection.join(_standardize_features(features), "customer_id")

    shared_links = links.where("users > 1").drop("users")
    device_vectors = _sum_and_normalize(
        skew_join(shared_links, customer_vectors, "customer_id"),
        "device_id",
        _EMBEDDING_DIMENSIONS,
    )
    neighbour_vectors = _sum_and_normalize(
        skew_join(shared_links, device_vectors, "device_id"),
        "customer_id",
        _EMBEDDING_DIMENSIONS,
        _NEIGHBOUR_WEIGHT,
    )
    combined = _sum_and_normalize(
        customer_vectors.unionByName(neighbour_vectors),
        "customer_id",
        _EMBEDDING_DIMENSIONS,
    )
    embedding = f"array({', '.join(f'coalesce({dim}, 0)' for dim in _EMBEDDING_DIMENSIONS)}) AS embedding"
    return tables.customers.join(combined, "customer_id", "left").selectExpr(
        "customer_id", embedding
    )


def resemblance(embeddings: DataFrame, cases: DataFrame) -> DataFrame:
    """Return ``customer_id, resemblance`` for customers not in ``cases``, which must have unique customer IDs.

    The score is the cosine similarity between an embedding and the case centroid minus the global centroid.
    This takes one pass and avoids pairwise comparisons. The score is 0 if ``cases`` is empty.
    """
    labelled = embeddings.join(
        cases.selectExpr("customer_id", "true AS is_case"), "customer_id", "left"
    )
    mean_diffs = labelled.select("is_case", F.posexplode("embedding")).groupBy("pos")
    mean_diffs = mean_diffs.agg(
        F.expr("avg(col) FILTER (WHERE is_case) - avg(col) AS shift")
    )
    direction = mean_diffs.selectExpr(
        "sort_array(collect_list(struct(pos, shift))).shift"
    ).scalar()
    cosine = F.try_divide(
        _dot("embedding", "direction"), F.sqrt(_dot("direction", "direction"))
    )
    candidates = labelled.where("is_case IS NULL").withColumn("direction", direction)
    return candidates.select(
        "customer_id", F.coalesce(cosine, F.lit(0.0)).alias("resemblance")
    )


def _dot(left: str, right: str) -> Column:
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )


def _position(payments: DataFrame, links: DataFrame, seed: int) -> DataFrame:
    """Compute each customer's random projection, with TF-IDF-style weights on devices, merchants and locations."""
    payment_edges = payments.unpivot(
        "customer_id", ["device_id", "merchant", "location"], "kind", "value"
    ).dropna()
    device_edges = links.selectExpr(
        "customer_id", "'device_id' AS kind", "device_id AS value"
    )
    entity_hash = F.xxhash64(F.lit(seed), "kind", "value").alias("thing")
    edge_counts = materialize(
        payment_edges.unionByName(device_edges)
        .groupBy("customer_id", "kind", entity_hash)
        .count()
    )
    entity_degrees = edge_counts.groupBy("thing").agg(F.count("*").alias("customers"))
    weighted_edges = skew_join(edge_counts, entity_degrees, "thing").selectExpr(
        "customer_id",
        "thing",
        f"{_EDGE_WEIGHT_SQL} * log1p(count) / log1p(customers + 1) AS weight",
    )
    components = [
        f"weight * (2 * getbit(thing, {bit}) - 1) AS {dim}"
        for bit, dim in enumerate(_RANDOM_DIMENSIONS)
    ]
    return _sum_and_normalize(
        weighted_edges.selectExpr("customer_id", *components),
        "customer_id",
        _RANDOM_DIMENSIONS,
    )


def _build_features(payments: DataFrame, links: DataFrame) -> DataFrame:
    payment_features, link_features = (
        rows.groupBy("customer_id").agg(
            *(F.expr(sql).alias(name) for name, sql in feature_exprs.items())
        )
        for rows, feature_exprs in (
            (payments, _PAYMENT_FEATURES),
            (links, _LINK_FEATURES),
        )
    )
    return payment_features.join(link_features, "customer_id", "full").fillna(0.0)


def _standardize_features(features: DataFrame) -> DataFrame:
    """Return z-scores clipped to [-3, 3] and scaled so their norm roughly matches that of the random projection."""
    stat_exprs = [
        f"struct(coalesce(avg({name}), 0), greatest(stddev_pop({name}), 1e-6))"
        for name in _FEATURES
    ]
    scaled = [
        f"least(greatest(({name} - {mean}D) / {stddev}D, -3), 3) / {sqrt(len(_FEATURES))}D AS {name}"
        for name, (mean, stddev) in zip(
            _FEATURES, features.selectExpr(*stat_exprs).first()
        )
    ]
    return features.selectExpr("customer_id", *scaled)


def _sum_and_normalize(
    vectors: DataFrame, group_key: str, dimensions: list[str], norm: int = 1
) -> DataFrame:
    """Sum the vectors by ``group_key`` and scale each result to the given L2 ``norm``."""
    sums = vectors.groupBy(group_key).sum(*dimensions).toDF(group_key, *dimensions)
    scale = f"{norm} / greatest(sqrt({' + '.join(f'{dim} * {dim}' for dim in dimensions)}), 1e-12) AS scale"
    return sums.selectExpr("*", scale).selectExpr(
        group_key, *(f"{dim} * scale AS {dim}" for dim in dimensions)
    )
