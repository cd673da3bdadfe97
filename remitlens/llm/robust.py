"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

Starting from the medians, each concentration step (C-step) refits a group's center and covariance
to its nearest rows under the current fit, until the determinant stops decreasing. Each step is an
aggregation: rows are summed into narrow distance buckets, which are selected in ascending order.
Tasks therefore sort and hold only a few hundred buckets per group, never the group's rows.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    median,
    struct,
    transform,
    when,
)

from remitlens.operators.joins import broadcast_if_small
from remitlens.sources import scratch

_RINGS_PER_DOUBLING = 32
# A fit has converged when the relative decrease in its determinant is below roughly this value.
_TOLERANCE = 0.01


def fit(
    points: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Estimate the `center` and `precision` matrix of each `cell` from its feature vectors `x`.

    Estimates use the most concentrated `support_fraction` of the rows, with a consistency
    correction for normally distributed data. The squares of `std_floors` are added to the
    variances, which keeps the matrix invertible when most rows have identical values.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("support must be at least 0.5 and below 1.")
    axes = range(len(std_floors))
    # Round to limit the number of distinct values the exact median has to track.
    medians = array(*(median(F.round(col("x")[axis], 2)) for axis in axes))
    initial_precision = [
        float(row == column) / std_floors[row] ** 2
        for row, column in product(axes, axes)
    ]
    initial_centers = points.groupBy("cell").agg(medians.alias("center"))
    state = scratch.save(
        initial_centers.withColumns(
            {"precision": lit(initial_precision), "lowest": lit(math.inf)}
        )
    )
    while state.figures.get("falling", 1):
        updated_fits = _run_concentration_step(
            points.join(broadcast_if_small(state), "cell"), std_floors, support_fraction
        )
        state = state.replace(updated_fits, falling=count_if("has_fallen"))
    return state.rows.select("cell", "center", "precision")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `x` from `center` under `precision`."""
    terms = (
        f"{1 + (row != column)} * precision[{row * dimensions + column}]"
        f" * (x[{row}] - center[{row}]) * (x[{column}] - center[{column}])"
        for row, column in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(f"abs({' + '.join(terms)})")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom at `value`."""
    half_value = value / 2
    probability = (
        math.erf(math.sqrt(half_value)) if dof % 2 else 1 - math.exp(-half_value)
    )
    for k in range(2 - dof % 2, dof, 2):
        probability -= (
            half_value ** (k / 2) * math.exp(-half_value) / math.gamma(k / 2 + 1)
        )
    return probability


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _run_concentration_step(
    points_with_fit: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    dimensions = len(std_floors)
    axes = range(len(std_floors))
    moments = {f"m{axis}": f"x[{axis}]" for axis in axes} | {
        f"m{row}_{column}": f"x[{row}] * x[{column}]"
        for row, column in combinations_with_replacement(axes, 2)
    }
    distance_bucket = floor(
        _RINGS_PER_DOUBLING * log2(1 + squared_mahalanobis_distance(dimensions))
    ).alias("ring")
    sums = (expr(f"sum({term}) AS {name}") for name, term in moments.items())
    buckets = points_with_fit.groupBy("cell", "lowest", distance_bucket).agg(
        count("*").alias("n"), *sums
    )

    # The bucket that straddles the support cutoff gets a fractional weight.
    cell_window = Window.partitionBy("cell")
    preceding_rows = F.sum("n").over(cell_window.orderBy("ring")) - col("n")
    rows_needed = ceil(support_fraction * F.sum("n").over(cell_window)) - preceding_rows
    support_buckets = buckets.withColumn(
        "share", least(lit(1), rows_needed / col("n"))
    ).filter("share > 0")
    means = (
        expr(f"sum(share * {name}) / sum(share * n) AS {name}") for name in moments
    )

    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dimensions), dimensions + 2
    )
    covariance = (
        expr(f"m{min(row, column)}_{max(row, column)} - m{row} * m{column}")
        * consistency_factor
        + (row == column) * std_floors[row] ** 2
        for row, column in product(axes, axes)
    )
    fits = (
        support_buckets.groupBy("cell", "lowest")
        .agg(*means)
        .select(
            "cell",
            "lowest",
            array(*(f"m{axis}" for axis in axes)).alias("center"),
            inline(array(_invert_matrix(array(*covariance), dimensions))),
        )
    )
    return fits.select(
        "cell",
        "center",
        col("matrix").alias("precision"),
        least("lowest", "log_determinant").alias("lowest"),
        (col("log_determinant") < col("lowest") - _TOLERANCE).alias("has_fallen"),
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a covariance matrix by in-place Gauss-Jordan elimination.

    Returns a struct with the inverse as `matrix` and the input's `log_determinant`.
    """

    def eliminate_column(state: Column, axis: Column) -> Column:
        entries = state["matrix"]
        pivot = entries[axis * size + axis]

        def reduce_entry(entry: Column, index: Column) -> Column:
            row_start = index - index % size
            column = index % size
            pivot_row_entry = (
                when(column == axis, 1).otherwise(entries[axis * size + column]) / pivot
            )
            base_entry = when(column == axis, 0).otherwise(entry)
            reduced_entry = base_entry - entries[row_start + axis] * pivot_row_entry
            return when(row_start == axis * size, pivot_row_entry).otherwise(
                reduced_entry
            )

        return _elimination_state(
            transform(entries, reduce_entry), state["log_determinant"] + log(pivot)
        )

    return aggregate(
        lit([*range(size)]), _elimination_state(matrix, lit(0.0)), eliminate_column
    )


def _elimination_state(matrix: Column, log_determinant: Column) -> Column:
    return struct(matrix.alias("matrix"), log_determinant.alias("log_determinant"))
