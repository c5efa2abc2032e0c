"""The k nearest neighbours of every point, however far away they are.

A distance join needs a limit; here there is none.  Both sides are laid on one grid whose
squares are split, level by level, into sixteen.  For every occupied square of the points a
list is kept of the target squares that may hold one of the k nearest: counts show within
which distance k targets must lie, and squares beyond it are dropped.  A square is final as
soon as its list names few targets, so dense towns are split finely and empty country is
not.  Work grows with the occupied squares, not with pairs of rows, and a point far from
all targets costs no more than others.  Distances between squares are whole numbers of
squares, so nothing is rounded before the last, exact comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geospot.functions.geometry import planar_distance
from geospot.operators.spatial_joins import salt_hot_keys

#: Side of the smallest squares in degrees; a power of two, so that borders are exact.
FINEST = 1.0 / 1024
# A square is split until at most this many targets remain for it.
CAPACITY = 40
#: Each level's squares are 2 ** STEP times as wide as those of the level below.
STEP = 2


def _square(value: str, size: float = FINEST) -> Column:
    return F.floor(F.col(value) / F.lit(size))


def _occupied(rows: DataFrame) -> DataFrame:
    """``fx, fy, n``: rows in each of the smallest squares."""
    return rows.groupBy(_square("lon").alias("fx"), _square("lat").alias("fy")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()


def _upper(cells: DataFrame, level: int, x: str, y: str, low: tuple[int, int]) -> DataFrame:
    """The squares of a level that ``cells`` fill, counted from ``low``, and ``n`` in each."""
    return cells.groupBy(
        F.shiftright(F.col("fx") - low[0], STEP * level).alias(x),
        F.shiftright(F.col("fy") - low[1], STEP * level).alias(y)).agg(F.sum("n").alias("n"))


def _nearby(pairs: DataFrame, k: int) -> DataFrame:
    """The pairs whose target square may hold one of the k nearest, with all their ``targets``."""
    square = Window.partitionBy("qx", "qy")
    apart = [F.abs(F.col(f"q{axis}") - F.col(f"c{axis}")) for axis in "xy"]
    near = reduce(Column.__add__, (F.greatest(d - 1, F.lit(0)) * F.greatest(d - 1, F.lit(0)) for d in apart))
    far = reduce(Column.__add__, ((d + 1) * (d + 1) for d in apart))
    measured = pairs.select("*", near.alias("near"), far.alias("far")).withColumn(
        "within", F.sum("n").over(square.orderBy("far")))
    # Fewer than k targets in all: every one of them counts.
    reach = F.min(F.when(F.col("within") >= k, F.col("far"))).over(square)
    return measured.withColumn("reach", reach).where("reach IS NULL OR near <= reach").select(
        "qx", "qy", "cx", "cy", F.sum("n").over(square).alias("targets"))


def _by_level(rows: DataFrame, levels: list[int], x: str, y: str, low: tuple[int, int]) -> DataFrame:
    """``rows`` once for each level, with the square they lie in."""
    squares = F.array(*(F.struct(
        F.lit(level).alias("level"),
        F.shiftright(_square("lon") - low[0], STEP * level).alias(x),
        F.shiftright(_square("lat") - low[1], STEP * level).alias(y)) for level in levels))
    return rows.select("*", F.inline(squares))


def nearest_join(points: DataFrame, targets: DataFrame, k: int, target_id: str,
                 capacity: int = CAPACITY, hot_key_rows: int | None = None) -> DataFrame:
    """The ``k`` nearest targets of every point row, by planar distance in degrees.

    Both sides need valid ``lon, lat`` below a billion degrees; ``targets`` also needs a
    unique ``target_id``.  Returns the columns of ``points``, ``rank`` (from 1), ``target_id``
    and ``dist``; of targets at the same distance the smaller id comes first.  With fewer
    than ``k`` targets all of them appear.  ``hot_key_rows`` spreads the points of a square
    that holds at least so many over several tasks.
    """
    # At one place only the k smallest ids can be among the nearest.
    place = Window.partitionBy("lon", "lat").orderBy(target_id)
    spots = targets.select("lon", "lat", target_id).withColumn("_at", F.row_number().over(place)).where(
        F.col("_at") <= k).drop("_at").checkpoint()
    asked, held = _occupied(points.select("lon", "lat")), _occupied(spots)
    edges = asked.union(held).agg(F.min("fx"), F.min("fy"), F.max("fx"), F.max("fy")).first()
    low = (edges[0] or 0, edges[1] or 0)
    widest = max((edges[2] or 0) - low[0], (edges[3] or 0) - low[1])
    level = -(-widest.bit_length() // STEP)

    # One square holds everything; its list names itself.
    pairs = _upper(held, level, "cx", "cy", low).select(F.col("cx").alias("qx"), F.col("cy").alias("qy"), "cx", "cy",
                                                        F.col("n").alias("targets"))
    final, levels = [], []
    while True:
        done = F.col("targets") <= capacity if level else F.lit(True)
        final.append(pairs.where(done).select(F.lit(level).alias("level"), "qx", "qy", "cx", "cy"))
        levels.append(level)
        pairs = pairs.where(~done)
        if not level or pairs.isEmpty():
            break
        level -= 1
        for cells, x, y in ((asked, "qx", "qy"), (held, "cx", "cy")):
            below = _upper(cells, level, "_x", "_y", low)
            inside = (F.shiftright("_x", STEP) == F.col(x)) & (F.shiftright("_y", STEP) == F.col(y))
            pairs = pairs.drop("n").join(below, inside).drop(x, y).withColumnsRenamed({"_x": x, "_y": y})
        pairs = _nearby(pairs, k).checkpoint()

    spot = F.struct(F.col("lon").alias("x"), F.col("lat").alias("y"), F.col(target_id).alias("id"))
    lists = reduce(DataFrame.union, final).join(
        _by_level(spots, levels, "cx", "cy", low), ["level", "cx", "cy"]).groupBy("level", "qx", "qy").agg(
        F.collect_list(spot).alias("_near"))
    keys = ["level", "qx", "qy"]
    renamed = [f"_{key}" for key in keys]
    lists = lists.withColumnsRenamed(dict(zip(keys, renamed)))
    keyed = _by_level(points.select(F.struct("*").alias("_row"), "lon", "lat"), levels, "qx", "qy", low).select(
        "_row", *(F.col(key).alias(name) for key, name in zip(keys, renamed)))
    if hot_key_rows:
        keyed, lists, renamed = salt_hot_keys(keyed, lists, renamed, hot_key_rows)
    by_distance = F.array_sort(F.transform("_near", lambda t: F.struct(
        planar_distance(F.col("_row.lon"), F.col("_row.lat"), t["x"], t["y"]).alias("dist"), t["id"].alias("id"))))
    return keyed.join(lists, renamed).select("_row", F.posexplode(F.slice(by_distance, 1, k)).alias("_at", "_t")).select(
        "_row.*", (F.col("_at") + 1).alias("rank"), F.col("_t.id").alias(target_id), F.col("_t.dist").alias("dist"))
