"""Shared helpers for supervised models: the train/test split, feature vectors, fitting and scoring."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOLDOUT_MODULUS = 5


def is_test_app() -> Column:
    """Return whether an app is in the test set. Splitting by app id keeps the set stable across runs."""
    return F.col("appid") % _HOLDOUT_MODULUS == 0


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Build a vector of ``features``, each followed by a missing-value indicator so a linear model can impute it."""
    values = F.array(*[feature.cast("double") for feature in features.values()])

    def with_missing_indicator(value: Column) -> Column:
        is_finite = F.abs(value) < float("inf")
        return F.when(is_finite, F.array(value, F.lit(0.0))).otherwise(
            F.array(F.lit(0.0), F.lit(1.0))
        )

    return array_to_vector(F.flatten(F.transform(values, with_missing_indicator)))


def ridge_regression() -> LinearRegression:
    """Create a ridge regression with the normal equation solver, which needs only one scan of the data."""
    return LinearRegression(solver="normal", regParam=0.01)


def fit_and_score(
    estimator: Estimator,
    train_df: DataFrame,
    test_df: DataFrame,
    model_dir: str,
    output_col: str = "prediction",
) -> DataFrame:
    """Fit a model, save it to the new directory ``model_dir``, then reload it to add ``output_col`` to ``test_df``.

    If ``train_df`` is empty, no model is fitted and ``output_col`` is null.
    """
    if train_df.isEmpty():
        return test_df.withColumn(output_col, F.lit(None).cast("double"))
    model = estimator.fit(train_df)
    model.save(model_dir)
    return type(model).load(model_dir).transform(test_df)
