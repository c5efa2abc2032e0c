"""Getis-Ord style hot-spot scores as column expressions.

Both scores share the shape

    g = (sigma - mean * W) / (S * sqrt(q))

where sigma is the summed count of the 3 x 3 x 3 block around a cell, W a neighbour
weight, mean and S the mean and population standard deviation of counts over every
grid cell (empty ones included) and N the number of cells.

* ``project_g_score``: W counts the *occupied* cells of the block and
  ``q = (N*W - W*W) div (N - 1)`` uses integer division (the project's own form).
* ``standard_g_score``: the published Gi* statistic (Ord and Getis, 1995), where W
  counts the block cells that lie inside the grid and q uses real division.

A zero standard deviation (or a one-cell grid) gives a null score instead of an
error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(v: Column | float | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def project_g_score(
    mean: Column | float,
    stddev: Column | float,
    n_neighbors: Column,
    neighbor_sum: Column,
    n_cells: Column | int,
) -> Column:
    """Score with integer division under the root; null when the deviation is zero."""
    # mean and stddev each appear once in the expression, so a scalar subquery
    # passed for either is planned once.
    mean, stddev, n_cells = _as_col(mean), _as_col(stddev), _as_col(n_cells)
    w = n_neighbors.cast("bigint")
    n = n_cells.cast("bigint")
    # Integer division of non-negative integers below 2**53: floor of the double
    # quotient is exact because a non-integral quotient is at least 1/(N-1) away
    # from the next integer.
    q = F.floor(F.try_divide(n * w - w * w, n - 1)).cast("bigint")
    return F.try_divide(
        neighbor_sum.cast("double") - mean * w, stddev * F.sqrt(q.cast("double"))
    )


def standard_g_score(
    mean: Column | float,
    stddev: Column | float,
    n_block_cells: Column,
    block_sum: Column,
    n_cells: Column | int,
) -> Column:
    """Published Gi* with real division; null when the deviation is zero."""
    mean, stddev, n_cells = _as_col(mean), _as_col(stddev), _as_col(n_cells)
    w = n_block_cells.cast("bigint")
    n = n_cells.cast("bigint")
    q = F.try_divide(n * w - w * w, n - 1)
    return F.try_divide(block_sum.cast("double") - mean * w, stddev * F.sqrt(q))
