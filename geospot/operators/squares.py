"""Squares of about equal demand: a quadtree cut from counts.

A square that holds too many points is replaced by its four quarters, again and again.  No
point is moved for that: one aggregation counts the smallest squares, a second one, over
those counts, every larger square.  The squares that must be split are then known at once,
and what remains are their quarters that need no split, empty ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demand_squares(points: DataFrame, west: float, south: float, side: float, parts: int = 100,
                   depth: int = 12) -> DataFrame:
    """Squares that tile one square, each with at most one ``parts``-th of the points in it.

    ``points`` needs valid ``lon, lat``; those outside do not count.  The start square has its
    lower left corner at ``west, south``; a square is split at most ``depth`` times, so one
    that is smaller by that factor may hold more.  Squares include their left and lower
    edges only.  Returns ``xmin, ymin, xmax, ymax, n``.  With binary fractions for all three
    numbers no corner is rounded.
    """
    least = side / 2 ** depth
    placed = points.select(
        (F.floor(F.col("lon") / least) - F.lit(round(west / least))).alias("x"),
        (F.floor(F.col("lat") / least) - F.lit(round(south / least))).alias("y"),
    ).where(F.col("x").between(0, 2 ** depth - 1) & F.col("y").between(0, 2 ** depth - 1))
    smallest = placed.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    counts = smallest.select("n", F.inline(F.array(*(
        F.struct(F.lit(level).alias("level"), F.shiftright("x", depth - level).alias("x"),
                 F.shiftright("y", depth - level).alias("y")) for level in range(depth + 1)))),
    ).groupBy("level", "x", "y").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.where("level = 0").first()
    crowded = (F.col("level") < depth) & (parts * F.col("n") > F.lit(total["n"] if total else 0))
    quarters = F.array(*(F.struct((F.col("level") + 1).alias("level"), (2 * F.col("x") + dx).alias("x"),
                                  (2 * F.col("y") + dy).alias("y")) for dx in (0, 1) for dy in (0, 1)))
    # Each level has fewer than ``parts`` crowded squares.
    squares = counts.where(crowded).select(F.inline(quarters)).union(
        points.sparkSession.range(1).selectExpr("0", "id", "id"))
    size = side / F.pow(F.lit(2.0), "level")
    return squares.join(counts, ["level", "x", "y"], "left").na.fill(0, ["n"]).where(~crowded).select(
        (west + F.col("x") * size).alias("xmin"), (south + F.col("y") * size).alias("ymin"),
        (west + (F.col("x") + 1) * size).alias("xmax"), (south + (F.col("y") + 1) * size).alias("ymax"), "n")
