"""Customer segmentation using k-means on four standardised behavioural features."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions.tiers import is_high_amount
from ledgerhound.session import run_in_parallel

MEASURES = ["activity", "spend", "high_share", "night_share"]


def build_segment_features(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute activity, spend, and high-amount and night-time shares for each customer with transactions."""
    features = transactions.groupBy("customer_id").agg(
        F.expr("log1p(count(*)) AS activity"),
        F.expr("avg(log1p(abs(amount))) AS spend"),
        F.avg(is_high_amount().cast("double")).alias("high_share"),
        F.expr("avg(double(hour(timestamp) < 6)) AS night_share"),
    )
    return features.join(customers.select("customer_id"), "customer_id")


@dataclass(frozen=True)
class Segmentation:
    """Each feature's mean and standard deviation, and each segment's centroid in standardised feature space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        z_scores = _z_score_expressions(self.means, self.deviations)
        distances = [
            f"struct({' + '.join(f'pow({x} - {_double_literal_sql(c)}, 2)' for x, c in zip(z_scores, centroid))} AS d, {i} AS n)"
            for i, centroid in enumerate(self.centres)
        ]
        return features.withColumn(
            "segment", F.expr(f"array_min(array({', '.join(distances)})).n")
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Convert the segmentation to a single-row DataFrame for storage."""
        centroids = F.array(*map(F.lit, self.centres))
        columns = {
            "means": F.lit(self.means),
            "deviations": F.lit(self.deviations),
            "centres": centroids,
        }
        return spark.range(1, numPartitions=1).withColumns(columns).drop("id")

    @classmethod
    def from_table(cls, table: DataFrame) -> "Segmentation":
        """Load a segmentation from a DataFrame produced by ``as_table``."""
        return cls(**table.first().asDict())


def fit(
    features: DataFrame, seed: int, num_segments: int = 6, num_runs: int = 3
) -> Segmentation:
    """Run k-means several times and keep the lowest-cost fit, since one run can converge to a poor local minimum."""
    means, stddevs, num_customers = features.selectExpr(
        f"array({', '.join(f'coalesce(avg({name}), 0)' for name in MEASURES)})",
        f"array({', '.join(f'if(min({name}) < max({name}), stddev_pop({name}), 0)' for name in MEASURES)})",
        "count(*)",
    ).first()
    if not num_customers:
        return Segmentation(means, stddevs, [[0.0] * len(MEASURES)])
    z_scores = F.expr(f"array({', '.join(_z_score_expressions(means, stddevs))})")
    vectors = features.select(array_to_vector(z_scores).alias("features"))
    models = run_in_parallel(
        features.sparkSession,
        lambda run: KMeans(k=num_segments, seed=seed + run, tol=0.02).fit(vectors),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return Segmentation(
        means,
        stddevs,
        sorted(centroid.tolist() for centroid in best_model.clusterCenters()),
    )


def _double_literal_sql(value: float) -> str:
    return f"double('{value}')"


def _z_score_expressions(means: list[float], stddevs: list[float]) -> list[str]:
    return [
        (
            f"({name} - {_double_literal_sql(mean)}) / {_double_literal_sql(stddev)}"
            if stddev
            else "0D"
        )
        for name, mean, stddev in zip(MEASURES, means, stddevs)
    ]
