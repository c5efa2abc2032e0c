"""Which hot cells are hot beyond chance, and what ground do they cover?"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geospot.operators.clusters import touching_clusters


@F.pandas_udf(T.DoubleType())
def upper_tail(score: pd.Series) -> pd.Series:
    """The chance that a standard normal value is above ``score``."""
    return pd.Series([math.erfc(s / math.sqrt(2)) / 2 for s in score], dtype=float)


def significant_cells(scored: DataFrame, n_cells: int, rate: float = 0.05) -> DataFrame:
    """Cells whose ``g_score`` is high beyond chance, with all ``n_cells`` cells tested at once.

    At most the share ``rate`` of the returned cells is expected to be there by chance
    (the step-up rule of Benjamini and Hochberg on one-sided normal tails).  ``scored`` may
    leave out cells with scores below 0, which can never pass; null scores do not pass.
    """
    # Only one row for each distinct score that could pass alone, at most one for each cell of the grid.
    levels = scored.where("g_score > 0").groupBy("g_score").agg(F.count(F.lit(1)).alias("n")).select(
        "g_score", "n", upper_tail("g_score").alias("p")).where(F.col("p") <= rate)
    reached = F.sum("n").over(Window.orderBy(F.desc("g_score")))
    least = levels.withColumn("reached", reached).where(F.col("p") <= rate * F.col("reached") / n_cells).agg(
        F.min("g_score")).first()[0]
    return scored.where(F.col("g_score") >= F.lit(least).cast("double"))


def outline(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the convex hull, counter-clockwise from the smallest point on."""
    halves = []
    for run in (sorted(points), sorted(points, reverse=True)):
        half: list[tuple[int, int]] = []
        for x, y in run:
            while len(half) > 1 and ((half[-1][0] - half[-2][0]) * (y - half[-2][1])
                                     <= (half[-1][1] - half[-2][1]) * (x - half[-2][0])):
                half.pop()
            half.append((x, y))
        halves += half[:-1]
    return halves


@F.pandas_udf(T.ArrayType(T.StructType().add("x", "long").add("y", "long")))
def corners(edges: pd.Series) -> pd.Series:
    """The outline around the lowest and highest point at each ``x``."""
    return pd.Series([[{"x": x, "y": y} for x, y in outline(
        [(e["x"], e[side]) for e in some for side in ("low", "high")])] for some in edges])


def cluster_outlines(cells: DataFrame) -> DataFrame:
    """The convex outline of every group of touching cells of one time step.

    ``cells`` has distinct ``x, y, z``; a cell covers the ground up to the next one.  Returns ``z``,
    ``first_x, first_y`` (the group's first cell), ``position`` (from 1, counter-clockwise) and
    ``corner_x, corner_y``.  Before a group's cells meet, each column of them is reduced to its
    ends, so a task holds no more than a group's width.
    """
    # With doubled steps, cells of different steps never touch.
    apart = cells.select("x", "y", (2 * F.col("z")).alias("z"), F.row_number().over(
        Window.partitionBy("z").orderBy("x", "y")).alias("_n"))
    named = apart.withColumn("id", F.shiftleft("z", 32) + F.col("_n")).drop("_n").checkpoint()
    groups = touching_clusters(named, "id").withColumn("z", F.shiftright("z", 1))
    first = named.select(F.col("id").alias("cluster"), F.col("x").alias("first_x"), F.col("y").alias("first_y"))
    columns = groups.select("cluster", "z", "y", F.explode(F.array("x", F.col("x") + 1)).alias("x")).groupBy(
        "cluster", "z", "x").agg(F.min("y").alias("low"), (F.max("y") + 1).alias("high"))
    found = columns.groupBy("cluster", "z").agg(F.collect_list(F.struct("x", "low", "high")).alias("edges"))
    return found.join(first, "cluster").select(
        "z", "first_x", "first_y", F.posexplode(corners("edges")).alias("at", "corner")).select(
        "z", "first_x", "first_y", (F.col("at") + 1).alias("position"),
        F.col("corner.x").alias("corner_x"), F.col("corner.y").alias("corner_y"))
