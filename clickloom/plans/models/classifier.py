"""Binary classification: logistic regression over a list of numeric feature expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def train(
    examples: DataFrame, features: Sequence[Column], label: str
) -> LogisticRegressionModel:
    """Fit a logistic regression model to predict the boolean column ``label``.

    One all-zero example per class is added as a prior, so training still succeeds when the input
    is empty or contains only one class.
    """
    labeled = examples.select(
        F.array(*features).cast("array<double>").alias("values"),
        F.col(label).cast("double").alias("label"),
    )
    prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)), F.col("id").cast("double")
    )
    training_set = labeled.union(prior).select(
        array_to_vector("values").alias("features"), "label"
    )
    return LogisticRegression(regParam=0.01, tol=1e-5).fit(training_set)


def save_and_reload(
    model: LogisticRegressionModel, path: str
) -> LogisticRegressionModel:
    """Save ``model`` to ``path``, overwriting any existing model, and return the reloaded copy."""
    model.write().overwrite().save(path)
    return LogisticRegressionModel.load(path)


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the positive-class probability as a native expression compiled with the query plan."""
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
