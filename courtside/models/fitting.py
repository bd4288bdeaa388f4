"""Helpers to train, persist and evaluate MLlib models.

Features are passed in ``inputs``, a numeric array column. Training examples also have a ``label``
and a ``weight``.
"""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Evaluation:
    """Model and baseline errors on held-out data. Both are None if there are no test cases."""

    measure: str
    cases: int
    error: float | None
    baseline_error: float | None


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects, built from ``inputs``."""
    return df.withColumn(
        "features", array_to_vector(F.col("inputs").cast("array<double>"))
    )


def logistic_regression() -> Estimator:
    """Return a logistic regression estimator whose ``prediction`` is a probability.

    With few features, reweighted least squares needs about five passes where L-BFGS needs dozens.
    """
    return GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-4)


def fit_and_reload(
    estimator: Estimator, examples: DataFrame, num_features: int, path: str
) -> Model:
    """Fit ``estimator``, save the model to ``path``, and return the reloaded model.

    Two all-zero examples, labelled 0 and 1, act as a weak prior. They keep the fit well-defined
    when the training set is empty or has a single class, and have negligible effect on real data.
    """
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_features).alias("inputs"),
        F.col("id").alias("label"),
        F.lit(1).alias("weight"),
    )
    training = with_feature_vector(examples.unionByName(prior))
    model = estimator.setWeightCol("weight").fit(training)
    model.write().overwrite().save(path)
    return type(model).load(path)
