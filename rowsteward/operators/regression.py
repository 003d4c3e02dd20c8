"""Linear regression with one intercept per group, fitted from grouped moments.

Each pass over the data is a single aggregation. The group intercepts stay in a DataFrame, so
there may be any number of groups; only the small feature covariance system is solved on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsteward.operators.joins import lookup_join
from rowsteward.sources.scratch import materialize

# Shrink each group's intercept toward the global one, as if it had this many extra average rows.
PRIOR_ROWS = 2
# Each refit excludes rows whose residual from the previous fit exceeds this many standard errors.
OUTLIER_THRESHOLD = 3
NUM_REFITS = 2
# Round the fitted parameters so that floating-point summation order does not affect predictions.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class GroupedLinearModel:
    """The model ``intercept + dot(slopes, features) + group offset``; unseen groups get no offset."""

    group: str
    slopes: dict[str, float]
    intercept: float
    offsets: DataFrame
    standard_error: float

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        offset = F.coalesce("_offset", F.lit(0.0))
        return (
            lookup_join(df, self.offsets, self.group, nulls_match=True)
            .withColumn(name, _dot_product(self.slopes) + self.intercept + offset)
            .drop("_offset")
        )


def fit_robust_regression(
    df: DataFrame, target: str, features: Sequence[str], group: str
) -> GroupedLinearModel:
    """Fit least squares and refit without outliers. Features and target must be non-null doubles."""
    df = df.select(group, *features, target)
    model = _fit(df, target, features, group)
    for _ in range(NUM_REFITS):
        max_residual = OUTLIER_THRESHOLD * model.standard_error + 10 ** (
            -_DECIMAL_PLACES / 2
        )
        is_inlier = F.abs(F.col(target) - F.col("_fitted")) <= max_residual
        model = _fit(
            model.predict(df, "_fitted").filter(is_inlier), target, features, group
        )
    return model


def _fit(
    df: DataFrame, target: str, features: Sequence[str], group: str
) -> GroupedLinearModel:
    variables = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(variables)), 2))
    means = {name: F.avg(name) for name in variables}
    covariances = {
        f"_cov_{i}_{j}": F.covar_pop(variables[i], variables[j]) for i, j in index_pairs
    }
    moments = means | covariances
    group_size = F.col("_rows")
    group_stats = materialize(
        df.groupBy(group).agg(
            F.count("*").alias("_rows"),
            *(moment.alias(name) for name, moment in moments.items()),
        )
    )
    pooled = (
        group_stats.agg(
            *(
                (F.sum(group_size * F.col(name)) / F.sum(group_size)).alias(name)
                for name in moments
            )
        )
        .fillna(0.0)
        .first()
    )

    within_cov = np.zeros((len(variables), len(variables)))
    for (i, j), name in zip(index_pairs, covariances):
        within_cov[i, j] = within_cov[j, i] = pooled[name]
    coefficients = np.linalg.lstsq(
        within_cov[:-1, :-1], within_cov[:-1, -1], rcond=1e-10
    )[0]
    slopes = dict(zip(features, coefficients.round(_DECIMAL_PLACES).tolist()))
    intercept = round(
        pooled[target] - sum(pooled[n] * s for n, s in slopes.items()), _DECIMAL_PLACES
    )
    residual_variance = max(
        within_cov[-1, -1] - coefficients @ within_cov[:-1, -1], 0.0
    )
    standard_error = round(float(residual_variance) ** 0.5, _DECIMAL_PLACES)

    offset = (
        (F.col(target) - _dot_product(slopes) - intercept)
        * group_size
        / (group_size + PRIOR_ROWS)
    )
    offsets = group_stats.select(
        group, F.round(offset, _DECIMAL_PLACES).alias("_offset")
    )
    return GroupedLinearModel(group, slopes, intercept, offsets, standard_error)


def _dot_product(slopes: dict[str, float]) -> Column:
    return sum((F.col(name) * slope for name, slope in slopes.items()), F.lit(0.0))
