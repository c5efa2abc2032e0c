"""Trends of hot spots: does a place grow hotter from day to day, or does it fade?

The Mann-Kendall test compares every two days of a place by their Gi* score and counts how
often the later one is higher.  Only days with pickups in a cell's neighbourhood have rows.
All others of a place share one score, so they enter by their number before and after each
of those rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geospot.functions.scores import standard_g_score
from geospot.grid import Grid
from geospot.operators.hotcells import block_sums, grid_moments

#: Score from which a cell is hot with 95% confidence.
HOT_SCORE = 1.96


def trend_counts(days: np.ndarray, scores: np.ndarray, n_days: int, usual: float) -> tuple[int, int]:
    """Rises less falls over all pairs of days, and 18 times the variance of that number.

    ``days`` (ascending, from 1 to ``n_days``) have ``scores``, all others the score ``usual``.
    """
    before = days - 1 - np.arange(len(days))
    after = n_days - len(days) - before
    balance = int((np.sign(scores - usual) * (before - after)).sum())
    for k in range(1, len(days)):
        balance += int(np.sign(scores[k] - scores[:k]).sum())
    values, times = np.unique(np.append(scores, usual), return_counts=True)
    times[values == usual] += n_days - len(days) - 1
    ties = sum(t * (t - 1) * (2 * t + 5) for t in times.tolist())
    return balance, n_days * (n_days - 1) * (2 * n_days + 5) - ties


def _trend(n_days: int, scored: Column, usual: Column) -> Column:
    @F.pandas_udf("s bigint, v bigint")
    def trend(scored: pd.Series, usual: pd.Series) -> pd.DataFrame:
        found = []
        for rows, other in zip(scored, usual):
            days = np.array([row["z"] for row in rows], np.int64)
            found.append(trend_counts(days, np.array([row["g"] for row in rows], float), n_days, other))
        return pd.DataFrame(found, columns=["s", "v"])

    return trend(scored, usual)


def hot_spot_trends(counts: DataFrame, grid: Grid) -> DataFrame:
    """The trend of every place ``x, y`` with at least one point, over all time steps of ``grid``.

    ``counts`` is the sparse cube ``x, y, z, n``.  Returns ``n_hot_days`` (scores above 1.96),
    ``trend_s`` (pairs of days on which the score rises, less those on which it falls) and
    ``trend_z`` (its standard score, null if all days are alike).  A place's rows meet in one
    task; there are at most as many as time steps.
    """
    counts = counts.checkpoint()
    moments = grid_moments(counts, grid).first()

    def score(block_cells: Column, total: Column) -> Column:
        g = standard_g_score(moments["mean"], moments["stddev"], block_cells, total, grid.n_cells)
        return F.coalesce(g, F.lit(0.0))

    sums = block_sums(counts, grid)
    # The first and the last step have smaller blocks, so they always get a row.
    first, last = grid.z_min, grid.z_max
    ends = counts.select("x", "y").distinct().select(
        "x", "y", F.explode(F.array(*(F.lit(z).cast("bigint") for z in {first, last}))).alias("z"),
        F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("block_sum"))
    rows = sums.select("x", "y", "z", "n", "block_sum").union(ends).groupBy("x", "y", "z").agg(
        F.max("n").alias("n"), F.max("block_sum").alias("block_sum"))
    g = score(grid.block_cells_in_grid(F.col("x"), F.col("y"), F.col("z")), F.col("block_sum"))
    places = rows.withColumn("g", g).groupBy("x", "y").agg(
        F.sum("n").alias("n"), F.count_if(F.col("g") > HOT_SCORE).alias("n_hot_days"),
        F.array_sort(F.collect_list(F.struct((F.col("z") - (first - 1)).alias("z"), "g"))).alias("scored"),
    ).where("n > 0")
    inner = grid.block_cells_in_grid(F.col("x"), F.col("y"), F.lit(min(first + 1, last)))
    found = places.select("x", "y", "n_hot_days", _trend(
        last - first + 1, F.col("scored"), score(inner, F.lit(0))).alias("t"))
    s = F.col("t.s")
    return found.select("x", "y", "n_hot_days", s.alias("trend_s"),
                        F.try_divide(s - F.signum(s), F.sqrt(F.col("t.v") / 18)).alias("trend_z"))
