"""Places where points gather: dense groups of any shape, told apart from scattered points.

Points are first counted in small squares, so a place that holds a third of them is one row.
A square is busy when the squares near it, itself included, hold enough points; busy squares
that are near each other form one stand.  Only where a coarse block of squares holds enough
points can there be a busy one.  As all blocks together hold all points, there are few of
those, however many points there are, and only their squares are looked at one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geospot.operators.clusters import connected


def _near(squares: DataFrame, reach: int) -> DataFrame:
    """Each square with every place ``na, nb`` at most ``reach`` squares away.

    The hint keeps joins from broadcasting these rows, whose number Spark underestimates.
    """
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    around = squares.select("*", F.explode(steps).alias("da")).select("*", F.explode(steps).alias("db"))
    return around.where(F.col("da") * F.col("da") + F.col("db") * F.col("db") <= reach * reach).select(
        *squares.columns, (F.col("a") + F.col("da")).alias("na"), (F.col("b") + F.col("db")).alias("nb")).hint("merge")


def _block(width: int, a: str = "a", b: str = "b") -> tuple:
    return F.floor(F.col(a) / width), F.floor(F.col(b) / width)


def dense_groups(points: DataFrame, side: float = 0.0001, reach: int = 10, parts: int = 1000) -> DataFrame:
    """Groups of squares around which at least one ``parts``-th of all points lies.

    ``points`` needs valid ``lon, lat``.  Returns ``a, b`` (the group's square with the most
    points around it, in steps of ``side``), ``n_squares`` (busy ones) and ``n_pickups``
    (points in all squares near a busy one; a square near two groups counts in both).
    """
    squares = points.groupBy(
        F.floor(F.col("lon") / side).alias("a"), F.floor(F.col("lat") / side).alias("b")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    total = F.lit(squares.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

    width = max(reach // 2, 1)
    away = -(-reach // width)
    big_a, big_b = _block(width)
    blocks = squares.groupBy(big_a.alias("a"), big_b.alias("b")).agg(F.sum("n").alias("n"))
    step = F.sequence(F.lit(-away), F.lit(away))
    full = blocks.select("a", "n", F.explode(step).alias("da"), "b").select(
        "n", (F.col("a") + F.col("da")).alias("ba"), "b", F.explode(step).alias("db")).groupBy(
        "ba", (F.col("b") + F.col("db")).alias("bb")).agg(F.sum("n").alias("n")).where(parts * F.col("n") >= total)
    asked = squares.select("a", "b", big_a.alias("ba"), big_b.alias("bb")).join(full, ["ba", "bb"], "left_semi")

    held = squares.withColumnsRenamed({"a": "na", "b": "nb"})
    busy = _near(asked.select("a", "b"), reach).join(held, ["na", "nb"]).groupBy("a", "b").agg(
        F.sum("n").alias("weight")).where(parts * F.col("weight") >= total)
    # Squares in one tile are near each other, so only tiles need to be linked.
    tile_side = int(reach / 2 ** 0.5) + 1 if reach else 1

    def tile(a: str, b: str):
        x, y = _block(tile_side, a, b)
        return F.shiftleft(x, 32) + y

    busy = busy.withColumn("tile", tile("a", "b")).checkpoint()
    around = _near(busy, reach)
    other = busy.select(F.col("a").alias("na"), F.col("b").alias("nb"), F.col("tile").alias("dst"))
    links = around.join(other, ["na", "nb"]).select(F.col("tile").alias("src"), "dst").distinct()
    labels = connected(links)
    grouped = around.join(labels, F.col("tile") == F.col("node"))
    pickups = grouped.select("label", "na", "nb").distinct().hint("merge").join(held, ["na", "nb"]).groupBy("label").agg(
        F.sum("n").alias("n_pickups"))
    heaviest = F.min(F.struct((-F.col("weight")).alias("w"), "a", "b")).alias("top")
    return busy.join(labels, F.col("tile") == F.col("node")).groupBy("label").agg(
        heaviest, F.count(F.lit(1)).alias("n_squares")).join(pickups, "label").select(
        "top.a", "top.b", "n_squares", "n_pickups")
