"""Logistic regression helpers shared by the fraud and customer risk models."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(expressions: Iterable[str]) -> Column:
    """Assemble SQL expressions into an array of doubles, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double({expression}), 0)' for expression in expressions)})"
    )


def fit(
    examples: DataFrame, num_features: int, reg_param: float = 0.01
) -> LogisticRegressionModel:
    """Fit a logistic regression on rows with an ``inputs`` array and a boolean ``label``.

    One all-zero example per class acts as a weak prior. It keeps the model parameters finite when the
    training data has only one class or is empty.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {num_features}) AS inputs", "id = 1 AS label"
    )
    rows = examples.select("inputs", "label").union(prior)
    training = rows.select(
        array_to_vector("inputs").alias("features"), F.col("label").cast("double")
    )
    return LogisticRegression(
        regParam=reg_param, maxIter=50, tol=1e-5, family="binomial"
    ).fit(training)


def with_log_odds(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add the ``log_odds`` predicted from each row's ``inputs``.

    Only the weights are sent to executors: a newly fitted model holds its session, which isn't always serializable.
    """
    weights = enumerate(model.coefficients.toArray().tolist())
    terms = [f"double('{weight}') * inputs[{i}]" for i, weight in weights]
    return rows.withColumn("log_odds", F.expr(" + ".join(terms)) + model.intercept)


def area_under_roc(rows: DataFrame, score: str, label: str) -> float:
    """Return the ROC AUC of the ``score`` column against the ``label`` column."""
    predictions = rows.selectExpr(
        f"double({score}) AS score", f"double({label}) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(predictions)
