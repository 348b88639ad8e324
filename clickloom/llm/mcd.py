"""Minimum covariance determinant (MCD) estimation per group, using DataFrame operations.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose
covariance has the smallest determinant. It is computed with concentration steps (Rousseeuw and Van
Driessen, 1999) from two deterministic initializations. Every covariance is regularized by adding
the identity matrix (Boudt et al., 2020), so it stays invertible when a feature is nearly constant.
Scale the features so that a difference of 1 is negligible.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize, materialize_with_metrics

# Quantization steps per unit. Quantized coordinates sum exactly in any order, and computing a
# median only needs a count per step instead of every value.
_GRID = 64

# Number of bands per doubling of squared distance, used to rank points in a concentration step.
_BANDS = 16

_REWEIGHTED_SHARE = 0.975
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    shape, x = dof / 2, value / 2
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in range(500)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _cell_name(i: int, j: int) -> str:
    return f"cell_{min(i, j)}_{max(i, j)}"


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``center`` and ``precision``."""
    diff = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{index}] * {diff[i]} * {diff[j]}"
        for index, (i, j) in enumerate(_upper_triangle_indices(dimensions))
    )
    return F.expr(" + ".join(terms))


def _invert_covariance(covariance: DataFrame, dimensions: int) -> DataFrame:
    """Compute ``precision`` and ``log_det`` of the regularized covariance by the sweep operator."""
    indices = _upper_triangle_indices(dimensions)
    cell_cols = [_cell_name(i, j) for i, j in indices]
    other_cols = [name for name in covariance.columns if name not in cell_cols]
    regularized = (
        f"{_cell_name(i, j)} + {int(i == j)} AS {_cell_name(i, j)}" for i, j in indices
    )
    swept = covariance.selectExpr(*other_cols, "0D AS log_det", *regularized)

    def sweep_expr(i: int, j: int, k: int) -> str:
        if i == j == k:
            return f"-1 / {_cell_name(k, k)}"
        if k in (i, j):
            return f"{_cell_name(i, j)} / {_cell_name(k, k)}"
        return f"{_cell_name(i, j)} - {_cell_name(i, k)} * {_cell_name(k, j)} / {_cell_name(k, k)}"

    for k in range(dimensions):
        updated = (f"{sweep_expr(i, j, k)} AS {_cell_name(i, j)}" for i, j in indices)
        swept = swept.selectExpr(
            *other_cols, f"log_det + ln({_cell_name(k, k)}) AS log_det", *updated
        )
    precision = ", ".join(f"-{name}" for name in cell_cols)
    return swept.selectExpr(*other_cols, "log_det", f"array({precision}) AS precision")


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Return two initial estimates per group: median with IQR, and mean with variance."""
    axes = range(dimensions)
    summary = points.groupBy("group").agg(
        *(
            F.expr(f"percentile(point[{i}], array(0.25, 0.5, 0.75)) AS quartiles_{i}")
            for i in axes
        ),
        *(F.expr(f"avg(point[{i}]) AS mean_{i}") for i in axes),
        *(F.expr(f"avg(point[{i}] * point[{i}]) AS square_{i}") for i in axes),
    )

    def estimate_expr(name: str, center_template: str, variance_template: str) -> str:
        center = ", ".join(center_template.format(i=i) for i in axes)
        precision = ", ".join(
            f"1 / (1 + {variance_template.format(i=i)})" if i == j else "0D"
            for i, j in _upper_triangle_indices(dimensions)
        )
        fields = f"'{name}' AS start, array({center}) AS center, array({precision}) AS precision"
        return f"struct({fields}, double('inf') AS log_det)"

    iqr_variance = f"pow((quartiles_{{i}}[2] - quartiles_{{i}}[0]) / {_NORMAL_IQR}, 2)"
    robust = estimate_expr("median", "quartiles_{i}[1]", iqr_variance)
    classical = estimate_expr("mean", "mean_{i}", "square_{i} - mean_{i} * mean_{i}")
    return summary.selectExpr("group", f"inline(array({robust}, {classical}))")


def _moment_aggregates(dimensions: int) -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.min("log_det").alias("earlier_log_det"),
        *(F.expr(f"sum(point[{i}]) AS sum_{i}") for i in range(dimensions)),
        *(
            F.expr(f"sum(point[{i}] * point[{j}]) AS sum_{i}_{j}")
            for i, j in _upper_triangle_indices(dimensions)
        ),
    ]


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Compute estimates from the weighted moments of the innermost ``fraction`` of each group."""
    # Correct for the variance that trimming removes from a normal distribution.
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )

    def mean(*axes: int) -> str:
        return f"(sum(weight * sum_{'_'.join(map(str, axes))}) / sum(weight * n))"

    covariance = moments.groupBy("group", "start").agg(
        F.min("earlier_log_det").alias("earlier_log_det"),
        F.expr(f"array({', '.join(mean(i) for i in range(dimensions))}) AS center"),
        *(
            F.expr(
                f"{consistency_factor}D * ({mean(i, j)} - {mean(i)} * {mean(j)}) AS {_cell_name(i, j)}"
            )
            for i, j in _upper_triangle_indices(dimensions)
        ),
    )
    return _invert_covariance(covariance, dimensions)


def _concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit each estimate on the ``support`` fraction of points closest to its center.

    Points are aggregated by distance band instead of sorted, so a large group doesn't produce an
    oversized task. The band that contains the cutoff is weighted proportionally.
    """
    band = F.floor(
        F.log2(squared_mahalanobis_distance(dimensions) + 1 / _GRID) * _BANDS
    ).alias("band")
    bands = salted_join(points, estimates, ["group"]).groupBy("group", "start", band)
    group_window = Window.partitionBy("group", "start")
    preceding_count = F.sum("n").over(group_window.orderBy("band")) - F.col("n")
    support_size = F.ceil(F.sum("n").over(group_window) * support)
    weight = F.least(F.lit(1.0), (support_size - preceding_count) / F.col("n"))
    weighted = bands.agg(*_moment_aggregates(dimensions)).withColumn("weight", weight)
    return _estimate_from_moments(
        weighted.filter(F.col("weight") > 0), dimensions, support
    )


def fit_mcd(
    points: DataFrame, dimensions: int, *, support: float = 0.6, tolerance: float = 0.01
) -> DataFrame:
    """Fit an MCD estimate per group and return ``(group, center, precision, log_det)``.

    Input rows need a non-null ``group`` and a ``point``. ``precision`` is the upper triangle of the
    inverse covariance in row-major order. Concentration steps run until no log-determinant drops by
    more than ``tolerance``. The better of the two fits is then reweighted by refitting it on all
    its inliers.
    """
    quantized = F.array(
        *(F.rint(F.col("point")[i] * _GRID) / _GRID for i in range(dimensions))
    )
    points = points.select("group", quantized.alias("point"))
    estimates = materialize(_initial_estimates(points, dimensions))
    improving = True
    while improving:
        estimates, metrics = materialize_with_metrics(
            _concentration_step(points, estimates, dimensions, support),
            improving=F.count_if(
                F.col("earlier_log_det") - F.col("log_det") > tolerance
            ),
        )
        improving = metrics["improving"]

    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
    )
    best_estimates = estimates.withColumn("rank", rank).filter(F.col("rank") == 1)
    inliers = salted_join(points, best_estimates, ["group"]).filter(
        squared_mahalanobis_distance(dimensions)
        <= chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
    )
    moments = inliers.groupBy("group", "start").agg(
        *_moment_aggregates(dimensions), F.lit(1).alias("weight")
    )
    reweighted = _estimate_from_moments(moments, dimensions, _REWEIGHTED_SHARE)
    return materialize(reweighted.select("group", "center", "precision", "log_det"))
