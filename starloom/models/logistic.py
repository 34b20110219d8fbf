"""Logistic regression with a single pass over the training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import eager_checkpoint

# For training, features are rounded to multiples of this step.
FEATURE_STEP = 0.125
_L2_PENALTY = 1e-3
# Round coefficients to this many decimals to mask floating-point differences from task summation order.
_DECIMALS = 6


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a boolean ``label`` and return its probability as an expression over the same non-null ``features``.

    Features should be scaled to a range of a few units. Examples are binned and counted first, so the solver iterates
    over a weighted grid whose size does not scale with the number of examples.
    """
    binned_features = F.array(
        *(F.rint(feature / FEATURE_STEP) * FEATURE_STEP for feature in features)
    )
    bin_counts = examples.groupBy(
        binned_features.alias("features"), label.cast("double").alias("label")
    ).count()
    # A pseudo-count of 0.5 per class keeps the fit finite when the training set is small, single-class or empty.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id", F.lit(0.5)
    )
    training = eager_checkpoint(
        bin_counts.union(prior).withColumn(
            "features", array_to_vector(F.col("features"))
        )
    )
    model = LogisticRegression(weightCol="count", regParam=_L2_PENALTY, tol=1e-4).fit(
        training
    )
    terms = (
        round(float(weight), _DECIMALS) * feature
        for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, _DECIMALS)))))
