"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotwatch.scratch import cached

_GROUP_FIT_ITERATIONS = 200


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit the log-odds of ``label`` on ``features``, which must not be null, and return them as a column.

    Newton's method needs few passes and converges tightly, so results are reproducible. A small L2 penalty
    keeps the weights finite on small samples. With only one class, or no examples, the log-odds are constant.
    """
    features = [feature.cast("double") for feature in features]
    vector = array_to_vector(F.array(*features))
    with cached(
        examples.select(vector.alias("features"), label.cast("double").alias("label"))
    ) as training:
        num_examples, num_positives = training.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if num_positives in (0, num_examples):
            return F.lit(log((num_positives + 1) / (num_examples - num_positives + 1)))
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1 / num_examples, tol=1e-5, maxIter=50
        ).fit(training)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def fit_per_group(
    examples: DataFrame,
    group_col: str,
    log_odds: Column,
    features: Sequence[Column],
    label: Column,
) -> DataFrame:
    """Fit per-group ``weights`` for ``features``, using the global model's ``log_odds`` as a fixed offset.

    An L2 penalty shrinks the weights toward 0, keeping small groups close to the global model. Examples are first
    aggregated into bins of width 0.1, which suits log-scale features and bounds task input even for the largest group.
    """

    def fit_group(group_bins: pa.Table) -> pa.Table:
        values = (
            group_bins["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group_bins), -1)
        )
        offset = values[:, 0]
        design_matrix = values[:, 1:]
        counts = group_bins["size"].to_numpy()
        positives = group_bins["positives"].to_numpy()
        weights = np.zeros(design_matrix.shape[1])
        # Use an upper bound on the Hessian to avoid overshooting, which Newton's method can do on small samples.
        inv_hessian_bound = np.linalg.inv(
            design_matrix.T @ (design_matrix * counts[:, None]) / 4
            + np.eye(len(weights))
        )
        for _ in range(_GROUP_FIT_ITERATIONS):
            expected = (
                counts * (1 + np.tanh((offset + design_matrix @ weights) / 2)) / 2
            )
            weights += inv_hessian_bound @ (
                design_matrix.T @ (positives - expected) - weights
            )
        return pa.table({group_col: group_bins[group_col][:1], "weights": [weights]})

    values = F.array(
        *(F.rint(10 * value) / 10 for value in (log_odds, *features))
    ).alias("values")
    bins = examples.groupBy(group_col, values).agg(
        F.count("*").alias("size"), F.sum(label).alias("positives")
    )
    schema = examples.select(
        group_col, F.lit(None).cast("array<double>").alias("weights")
    ).schema
    return bins.groupBy(group_col).applyInArrow(fit_group, schema)
