"""Spatial joins as equi-joins on grid keys.

A theta join on "point inside rectangle" or "distance <= D" compares every pair of
rows.  Here each side gets integer grid keys so that every matching pair shares at
least one key, Spark joins on the keys (hash or broadcast hash join, with adaptive
skew splitting), and the exact predicate filters the candidates.  One side carries
exactly one key per row and level, so every matching pair comes out exactly once and
no ``distinct`` is needed; repeated input rows multiply as a bag join should.

Key sizes:

* Rectangles: a rectangle goes to the coarsest level it needs, where its longer side
  spans at most ``level_ratio`` cells, so it explodes to at most
  ``(level_ratio + 1) ** 2`` keys however large it is.  Points get one key per level
  in use.  The levels in use and the exploded size are measured once, on the
  rectangle side, and the rectangle keys are broadcast only when that measured size
  is under ``broadcast_max_keys``; otherwise both sides shuffle on the key.  Jobs that
  list the pairs then join bundles of neighbouring points, as distance joins do.
* Distances: cells a few D wide.  Neighbouring rows of a cell travel as one bundle; one
  side's bundles keep their cell, the other's go to every cell within D of them.  Joins
  with a time span key single rows by cells of side 2 D instead, streams by cells of side D.

Hot keys: when one cell holds a large share of the rows (a taxi stand), adaptive
query execution already splits the skewed shuffle partition at run time.  Passing
``hot_key_rows`` makes the split explicit: cells of the single-key side holding at
least that many rows are found by one aggregation, their rows are spread over up to
``salt_buckets`` salts, and only the other side's rows for those cells are
replicated once per salt.  Every pair is still produced exactly once.  Finding the
hot cells costs one more pass over that side, so it is off unless asked for; jobs
that only count pairs never need it, because they join weighted distinct locations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geospot.functions.geometry import (
    chord_for_km,
    contains,
    haversine_km,
    planar_distance,
    unit_vector,
)

# Default finest cell for rectangle keys (degrees) and growth factor between levels.
BASE_BUCKET = 1.0 / 32
LEVEL_RATIO = 4
# Rectangle-key rows under which the rectangle side is broadcast (a key row is about
# a hundred bytes plus the caller's columns, so this keeps broadcasts to tens of MB).
BROADCAST_MAX_KEYS = 250_000

_K = ("_gk_level", "_gk_x", "_gk_y")


def _pad(distance: float) -> float:
    """Distance widened by a hair so rounding never hides a matching cell."""
    return distance * (1 + 1e-9) + 1e-12


def _empty_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both schemas side by side with no rows; the optimizer folds it to an empty scan."""
    return left.join(right, F.lit(False), "inner")


class RectangleKeys:
    """Grid keys for a rectangle table, measured once and reused by several joins."""

    def __init__(
        self,
        rects: DataFrame,
        *,
        bucket: float | None = None,
        base_bucket: float = BASE_BUCKET,
        level_ratio: int = LEVEL_RATIO,
        broadcast_max_keys: int = BROADCAST_MAX_KEYS,
        span: int | None = None,
    ) -> None:
        """``span``: cells that the longer side of a rectangle spans at most (``level_ratio``)."""
        if bucket is not None and not bucket > 0:
            raise ValueError("bucket must be positive")
        xmin, ymin, xmax, ymax = (F.col(c) for c in ("xmin", "ymin", "xmax", "ymax"))
        if bucket is not None:
            level = F.lit(0)
            size = F.lit(float(bucket))
        else:
            side = F.greatest(xmax - xmin, ymax - ymin)
            raw = F.ceil(F.log(float(level_ratio), side / F.lit((span or level_ratio) * base_bucket)))
            level = F.coalesce(F.greatest(F.lit(0), raw), F.lit(0)).cast("int")
            size = F.lit(base_bucket) * F.pow(F.lit(float(level_ratio)), level)
        keyed = rects.withColumns({"_gk_level": level, "_gk_size": size}).withColumns(
            {
                "_gk_x0": F.floor(xmin / F.col("_gk_size")),
                "_gk_x1": F.floor(xmax / F.col("_gk_size")),
                "_gk_y0": F.floor(ymin / F.col("_gk_size")),
                "_gk_y1": F.floor(ymax / F.col("_gk_size")),
            }
        )
        stats = keyed.agg(
            F.array_sort(F.collect_set("_gk_level")).alias("levels"),
            F.sum(
                (F.col("_gk_x1") - F.col("_gk_x0") + 1) * (F.col("_gk_y1") - F.col("_gk_y0") + 1)
            ).alias("n_keys"),
        ).first()
        self.levels: list[int] = list(stats["levels"] or [])
        self.n_keys: int = int(stats["n_keys"] or 0)
        self.sizes = {
            lv: (float(bucket) if bucket is not None else base_bucket * level_ratio**lv)
            for lv in self.levels
        }
        self.exploded = (
            keyed.withColumn("_gk_x", F.explode(F.sequence("_gk_x0", "_gk_x1")))
            .withColumn("_gk_y", F.explode(F.sequence("_gk_y0", "_gk_y1")))
            .drop("_gk_size", "_gk_x0", "_gk_x1", "_gk_y0", "_gk_y1")
        )
        self.broadcast = self.n_keys <= broadcast_max_keys
        # Spark's size estimate ignores the exploding, so it would broadcast far too much.
        self.keyed = F.broadcast(self.exploded) if self.broadcast else self.exploded.hint("merge")

    def key_points(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        """One row per point and level in use, carrying that level's cell."""
        if not self.levels:
            return points.withColumns(
                {"_gk_level": F.lit(None).cast("int"), "_gk_x": F.lit(None).cast("bigint"),
                 "_gk_y": F.lit(None).cast("bigint")}
            ).where(F.lit(False))
        if len(self.levels) == 1:
            lv = self.levels[0]
            size = self.sizes[lv]
            return points.withColumns(
                {
                    "_gk_level": F.lit(lv),
                    "_gk_x": F.floor(F.col(lon) / F.lit(size)),
                    "_gk_y": F.floor(F.col(lat) / F.lit(size)),
                }
            )
        per_level = F.array(
            *[
                F.struct(
                    F.lit(lv).alias("_gk_level"),
                    F.floor(F.col(lon) / F.lit(self.sizes[lv])).alias("_gk_x"),
                    F.floor(F.col(lat) / F.lit(self.sizes[lv])).alias("_gk_y"),
                )
                for lv in self.levels
            ]
        )
        return points.withColumn("_gk", F.explode(per_level)).select(
            "*", "_gk._gk_level", "_gk._gk_x", "_gk._gk_y"
        ).drop("_gk")

    def join(
        self,
        points: DataFrame,
        how: str = "inner",
        lon: str = "lon",
        lat: str = "lat",
        hot_key_rows: int | None = None,
    ) -> DataFrame:
        """Point rows joined to rectangles that contain them (closed), by ``how``.

        ``how`` is ``inner`` (one row per matching pair) or ``left_semi`` (point rows,
        once per level, that lie in at least one rectangle).  ``hot_key_rows`` salts
        cells holding at least that many points when the keys are not broadcast.
        """
        keyed_points = self.key_points(points, lon, lat)
        rect_keys = self.keyed
        keys = list(_K)
        if hot_key_rows and not self.broadcast:
            keyed_points, rect_keys, keys = salt_hot_keys(
                keyed_points, rect_keys, keys, hot_key_rows
            )
        r = rect_keys.alias("_r")
        p = keyed_points.alias("_p")
        cond = [F.col(f"_p.{k}") == F.col(f"_r.{k}") for k in keys] + [
            contains(
                F.col("_r.xmin"), F.col("_r.ymin"), F.col("_r.xmax"), F.col("_r.ymax"),
                F.col(f"_p.{lon}"), F.col(f"_p.{lat}"),
            )
        ]
        cond_all = cond[0]
        for c in cond[1:]:
            cond_all = cond_all & c
        if how == "left_semi":
            return p.join(r, cond_all, "left_semi").drop(*keys)
        joined = p.join(r, cond_all, "inner")
        point_cols = [F.col(f"_p.{c}") for c in points.columns]
        rect_cols = [F.col(f"_r.{c}") for c in self.keyed.columns
                     if not c.startswith("_gk") and c != "_salt"]
        return joined.select(*rect_cols, *point_cols)


#: Finest cell (degrees) when bundles of points are joined: their bounds rule out most of a cell.
BUNDLE_BUCKET = 1.0 / 8
#: Keyed rows for each task of such a join.  A Parquet column refers to its values by short
#: numbers only while the different ones fit a dictionary of 1 MB.
KEYED_ROWS_PER_TASK = 40_000


def range_join(rects: DataFrame, points: DataFrame, hot_key_rows: int | None = None,
               **key_options) -> DataFrame:
    """One row per (rectangle row, point row) with the point inside or on the rectangle.

    ``rects`` needs valid ``xmin, ymin, xmax, ymax``; ``points`` valid ``lon, lat``.
    All other columns of both sides are kept and must not clash.  Unless the rectangles are
    few enough to broadcast, pairs come out in runs of neighbours, which take few bytes in files.
    """
    keys = RectangleKeys(rects, **key_options)
    if keys.broadcast or points.isStreaming:
        return keys.join(points, hot_key_rows=hot_key_rows)
    keys = RectangleKeys(rects, **{"base_bucket": BUNDLE_BUCKET, "span": 1} | key_options)
    lon, lat = F.col("lon"), F.col("lat")
    points = points.where(lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat))
    tasks = max(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                math.ceil((keys.n_keys + points.count() * len(keys.levels)) / KEYED_ROWS_PER_TASK))
    single, multi, on = keys.key_points(points), keys.exploded, list(_K)
    if hot_key_rows:
        single, multi, on = salt_hot_keys(single, multi, on, hot_key_rows)
    strips = F.create_map(*(F.lit(x) for level, size in keys.sizes.items() for x in (level, size / 8)))
    bundles = _bundles(single.repartition(tasks, *on), points.columns, [lon, lat], on, strips[F.col("_gk_level")])
    meet = (F.col("_min0") <= F.col("xmax")) & (F.col("_max0") >= F.col("xmin")) & (
        F.col("_min1") <= F.col("ymax")) & (F.col("_max1") >= F.col("ymin"))
    for key in on:
        meet = (F.col(f"_p.{key}") == F.col(f"_r.{key}")) & meet
    # Bundles come first: all rectangles over the same few points follow each other.
    met = bundles.alias("_p").join(multi.repartition(tasks, *on).hint("merge").alias("_r"), meet)
    return met.select(*rects.columns, F.explode("_rows").alias("_point")).where(
        contains(*(F.col(side) for side in ("xmin", "ymin", "xmax", "ymax")), F.col("_point.lon"), F.col("_point.lat"))
    ).select(*rects.columns, "_point.*")


def overlap_join(rects: DataFrame, id_col: str) -> DataFrame:
    """Pairs of rectangles whose common part has a width and a height above 0.

    Returns ``<id_col>_a < <id_col>_b``, ``overlap`` (common area) and ``share`` (of the
    smaller rectangle), each pair once; ``id_col`` must be unique.  A rectangle is keyed by
    the cells of its own level, and once more by those of every coarser level in use, where
    it covers few.  A pair meets at the coarser of its two levels and counts only in the
    cell that holds the lower left corner of the common part.
    """
    solid = rects.select(id_col, "xmin", "ymin", "xmax", "ymax").where("xmin < xmax AND ymin < ymax")
    keys = RectangleKeys(solid)
    if not keys.levels:
        return solid.select(F.col(id_col).alias(f"{id_col}_a"), F.col(id_col).alias(f"{id_col}_b"),
                            F.col("xmin").alias("overlap"), F.col("xmin").alias("share")).limit(0)
    own = keys.keyed.withColumn("_own", F.col("_gk_level")).alias("a")
    levels = F.array(*(F.struct(F.lit(level).alias("_gk_level"), F.lit(size).alias("_size"))
                       for level, size in keys.sizes.items()))
    least = keys.keyed.groupBy(*solid.columns).agg(F.first("_gk_level").alias("_own"))
    coarser = least.select("*", F.inline(levels)).where("_gk_level >= _own")
    for axis in "xy":
        coarser = coarser.withColumn(f"_gk_{axis}", F.explode(F.sequence(
            F.floor(F.col(f"{axis}min") / F.col("_size")), F.floor(F.col(f"{axis}max") / F.col("_size")))))
    low = {axis: F.greatest(f"a.{axis}min", f"b.{axis}min") for axis in "xy"}
    high = {axis: F.least(f"a.{axis}max", f"b.{axis}max") for axis in "xy"}
    meets = (F.col("a._own") > F.col("b._own")) | (F.col(f"a.{id_col}") < F.col(f"b.{id_col}"))
    for key in _K:
        meets = (F.col(f"a.{key}") == F.col(f"b.{key}")) & meets
    for axis in "xy":
        meets = meets & (low[axis] < high[axis]) & (
            F.floor(low[axis] / F.col("b._size")) == F.col(f"a._gk_{axis}"))

    def area(side: str) -> Column:
        return (F.col(f"{side}.xmax") - F.col(f"{side}.xmin")) * (F.col(f"{side}.ymax") - F.col(f"{side}.ymin"))

    return own.join(coarser.alias("b"), meets).select(
        F.least(f"a.{id_col}", f"b.{id_col}").alias(f"{id_col}_a"),
        F.greatest(f"a.{id_col}", f"b.{id_col}").alias(f"{id_col}_b"),
        ((high["x"] - low["x"]) * (high["y"] - low["y"])).alias("overlap"),
        F.least(area("a"), area("b")).alias("_smaller"),
    ).withColumn("share", F.col("overlap") / F.col("_smaller")).drop("_smaller")


def _cells_around(value: Column, reach: float, size: float) -> Column:
    return F.sequence(F.floor((value - F.lit(reach)) / F.lit(size)),
                      F.floor((value + F.lit(reach)) / F.lit(size)))


#: Pairs of rows that one task of a distance join compares: seconds of work.
PAIRS_PER_TASK = 1_000_000_000


def _spread_pairs(left: tuple[DataFrame, list[Column]], right: tuple[DataFrame, list[Column]],
                  single: DataFrame, multi: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Deal both keyed sides to tasks by the pairs they compare, not by their bytes.

    In dense country few bytes make many pairs, so partitions that look small must not be
    merged.  ``left`` and ``right`` are the rows before keying and the cell that each lies in;
    the counts of the cells give the number of pairs without listing them.
    """
    axes = [f"_c{i}" for i in range(len(left[1]))]
    held, around = (side.groupBy(*(cell.alias(axis) for cell, axis in zip(own, axes))).agg(
        F.count(F.lit(1)).alias(n)) for (side, own), n in ((left, "_held"), (right, "_around")))
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    pairs = held.join(around.hint("merge"), axes).agg(F.sum(F.col("_held").cast("double") * F.col("_around"))).first()[0]
    tasks = max(int(single.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                math.ceil((pairs or 0) / PAIRS_PER_TASK))
    return single.repartition(tasks, *keys), multi.repartition(tasks, *keys)


#: Rows of one bundle at most, and the width of the cells that bundles are made in, in distances.
BUNDLE_ROWS = 64
BUNDLE_CELL = 4


def _bundles(rows: DataFrame, columns: list[str], axes: list[Column], keys: list[str],
             strip: float | Column) -> DataFrame:
    """Neighbouring rows of each key as one row: ``_rows`` and their bounds ``_min0, _max0, ...``."""
    order = [F.floor(axis / F.lit(strip)) for axis in axes[:-1]] + [axes[-1]]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    bounds = [end(axis).alias(f"_{end.__name__}{i}") for i, axis in enumerate(axes) for end in (F.min, F.max)]
    return rows.withColumn("_bundle", F.floor((place - 1) / BUNDLE_ROWS)).groupBy(*keys, "_bundle").agg(
        F.collect_list(F.struct(*columns)).alias("_rows"), *bounds).drop("_bundle")


def _join_bundles(left: DataFrame, right: DataFrame, axes: tuple[list[Column], list[Column]], left_axes: list[Column],
                  near: Column, reach: float, size: float, hot_key_rows: int | None) -> DataFrame:
    """Structs ``_l`` and ``_r`` of the pairs for which ``near`` holds, none of them further apart than
    ``reach`` on any axis; ``left_axes`` are those of the left side, read from ``_l``.

    Pairs come out bundle by bundle, so the same few rows follow each other again and again.
    Columnar files store such runs in a fraction of the bytes that scattered pairs take.
    """
    width, n = BUNDLE_CELL * size, len(left_axes)
    keys = [f"_dk{i}" for i in range(n)]
    placed = []
    for side, own in zip((left, right), axes):
        for axis in own:
            side = side.where(axis.isNotNull() & ~F.isnan(axis))
        placed.append(side.withColumns({key: F.floor(axis / F.lit(width)) for key, axis in zip(keys, own)}))
    single, multi = placed[0], _bundles(placed[1], right.columns, axes[1], keys, size / 2)
    for i, key in enumerate(keys):
        multi = multi.withColumn(key, F.explode(F.sequence(
            F.floor((F.col(f"_min{i}") - F.lit(reach)) / F.lit(width)),
            F.floor((F.col(f"_max{i}") + F.lit(reach)) / F.lit(width)))))
    if hot_key_rows:
        single, multi, keys = salt_hot_keys(single, multi, keys, hot_key_rows)
    cells = [[F.floor(axis / F.lit(size)) for axis in own] for own in axes]
    single, multi = _spread_pairs((left, cells[0]), (right, cells[1]), single, multi, keys)
    meet = F.lit(True)
    for i in range(n):
        meet = meet & (F.col(f"_a._min{i}") - F.col(f"_b._max{i}") <= reach) & (
            F.col(f"_b._min{i}") - F.col(f"_a._max{i}") <= reach)
    for key in keys:
        meet = (F.col(f"_a.{key}") == F.col(f"_b.{key}")) & meet
    # The copied side is many times larger than Spark's estimate: never broadcast it.
    met = _bundles(single, left.columns, axes[0], keys, size / 2).alias("_a").join(multi.hint("merge").alias("_b"), meet)
    rows = met.select(F.explode("_a._rows").alias("_l"), F.col("_b._rows").alias("_rows"),
                      *(F.col(f"_b._{end}{i}") for i in range(n) for end in ("min", "max")))
    for i, axis in enumerate(left_axes):
        rows = rows.where((axis - F.col(f"_max{i}") <= reach) & (F.col(f"_min{i}") - axis <= reach))
    return rows.select("_l", F.explode("_rows").alias("_r")).where(near)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    distance: float,
    *,
    lon: str = "lon",
    lat: str = "lat",
    right_lon: str | None = None,
    right_lat: str | None = None,
    distance_col: str | None = None,
    hot_key_rows: int | None = None,
    ahead: tuple[str, str, int] | None = None,
) -> DataFrame:
    """One row per (left row, right row) at planar distance ``<= distance``.

    The comparison is ``sqrt(dx*dx + dy*dy) <= distance`` in doubles, inclusive; a
    negative distance matches nothing.  Column names of the two sides must not clash
    (rename before calling); ``right_lon``/``right_lat`` name the right coordinates.
    ``ahead``, as (right column, left column, span), keeps pairs whose left value is 0 to
    ``span`` above the right one; both columns are whole numbers.
    """
    right_lon = right_lon or lon
    right_lat = right_lat or lat
    if distance is None or math.isnan(distance) or distance < 0:
        joined = _empty_join(left, right)
        return joined.withColumn(distance_col, F.lit(None).cast("double")) if distance_col else joined
    size = max(distance, 1e-9)
    reach = _pad(distance)
    dist = planar_distance(
        F.col(f"_l.{lon}"), F.col(f"_l.{lat}"), F.col(f"_r.{right_lon}"), F.col(f"_r.{right_lat}")
    )
    cols = [F.col(f"_l.{c}") for c in left.columns] + [F.col(f"_r.{c}") for c in right.columns]
    if distance_col:
        cols.append(dist.alias(distance_col))
    if not (ahead or left.isStreaming or right.isStreaming):
        axes = [F.col(lon), F.col(lat)], [F.col(right_lon), F.col(right_lat)]
        return _join_bundles(left, right, axes, [F.col(f"_l.{lon}"), F.col(f"_l.{lat}")], dist <= F.lit(distance),
                             reach, size, hot_key_rows).select(*cols)
    if not (left.isStreaming or right.isStreaming):
        # Cells as wide as what a row can reach: its copies go to two on each axis instead of three.
        # Streams keep narrow cells, as the state in their checkpoints is keyed by them.
        size *= 2
    lk = left.withColumns(
        {"_dk_x": F.floor(F.col(lon) / F.lit(size)), "_dk_y": F.floor(F.col(lat) / F.lit(size))}
    )
    rk = (
        right.withColumn("_dk_x", F.explode(_cells_around(F.col(right_lon), reach, size)))
        .withColumn("_dk_y", F.explode(_cells_around(F.col(right_lat), reach, size)))
    )
    keys = ["_dk_x", "_dk_y"]
    if ahead:
        start, value, span = ahead
        lk = lk.withColumn("_dk_t", F.floor(F.col(value) / span))
        rk = rk.withColumn("_dk_t", F.explode(F.sequence(
            F.floor(F.col(start) / span), F.floor((F.col(start) + span) / span))))
        keys.append("_dk_t")
    if hot_key_rows:
        lk, rk, keys = salt_hot_keys(lk, rk, keys, hot_key_rows)
    if not (left.isStreaming or right.isStreaming):
        # The copied side is many times larger than Spark's estimate: never broadcast it.
        rk = rk.hint("merge")
    l_alias, r_alias = lk.alias("_l"), rk.alias("_r")
    cond = dist <= F.lit(distance)
    if ahead:
        cond = (F.col(f"_l.{value}") - F.col(f"_r.{start}")).between(0, span) & cond
    for k in keys:
        cond = (F.col(f"_l.{k}") == F.col(f"_r.{k}")) & cond
    return l_alias.join(r_alias, cond, "inner").select(*cols)


def distance_join_km(
    left: DataFrame,
    right: DataFrame,
    km: float,
    *,
    lon: str = "lon",
    lat: str = "lat",
    right_lon: str | None = None,
    right_lat: str | None = None,
    distance_col: str | None = "km",
    hot_key_rows: int | None = None,
) -> DataFrame:
    """One row per (left row, right row) within ``km`` kilometres by haversine.

    Points become unit vectors and are keyed by cells of the chord length that
    matches ``km``; no special case is needed at the poles or the antimeridian.
    """
    right_lon = right_lon or lon
    right_lat = right_lat or lat
    if km is None or math.isnan(km) or km < 0:
        joined = _empty_join(left, right)
        return joined.withColumn(distance_col, F.lit(None).cast("double")) if distance_col else joined
    chord = chord_for_km(km)
    dist = haversine_km(
        F.col(f"_l.{lon}"), F.col(f"_l.{lat}"), F.col(f"_r.{right_lon}"), F.col(f"_r.{right_lat}")
    )
    axes = [list(unit_vector(F.col(x), F.col(y))) for x, y in ((lon, lat), (right_lon, right_lat), (f"_l.{lon}", f"_l.{lat}"))]
    cols = [F.col(f"_l.{c}") for c in left.columns] + [F.col(f"_r.{c}") for c in right.columns]
    if distance_col:
        cols.append(dist.alias(distance_col))
    return _join_bundles(left, right, (axes[0], axes[1]), axes[2], dist <= F.lit(km), _pad(chord), max(chord, 1e-12),
                         hot_key_rows).select(*cols)


SALT_BUCKETS = 32
# A hot key holds at least this share of all rows, so there are at most 10,000 of them.
HOT_SHARE = 1e-4


def salt_hot_keys(
    single: DataFrame,
    multi: DataFrame,
    keys: list[str],
    hot_key_rows: int,
    salt_buckets: int = SALT_BUCKETS,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a ``_salt`` join key that spreads the hot keys of ``single`` over buckets.

    ``single`` is the side with one row per original row and key; ``multi`` the side
    whose rows are replicated for hot keys.  Returns both sides and the extended key
    list.  A key is hot from ``hot_key_rows`` rows and ``HOT_SHARE`` of all rows on, which
    bounds the number of hot keys, so their table is broadcast.  Each gets only as many
    salts, up to ``salt_buckets``, as its rows call for, so that few rows are replicated.
    """
    least = max(hot_key_rows, HOT_SHARE * single.count())
    hot = (
        single.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= least)
        .select(*keys, F.least(F.ceil(4 * F.col("_rows") / F.lit(least)), F.lit(salt_buckets)).cast("int").alias("_hot"))
    )
    hot = F.broadcast(hot)
    # The salt is a hash of the row, not a random draw: a task re-run after a lost
    # executor assigns every row the same salt again.  Exact copies of one row share
    # a salt; distinct rows at a hot key spread over all of them.
    row_hash = F.xxhash64(*[F.col(c) for c in single.columns])
    salted_single = single.join(hot, keys, "left").withColumn(
        "_salt",
        F.coalesce(F.pmod(row_hash, F.col("_hot")).cast("int"), F.lit(0)),
    ).drop("_hot")
    salted_multi = multi.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_hot") - 1, F.lit(0)))),
    ).drop("_hot")
    return salted_single, salted_multi, [*keys, "_salt"]


def weighted_points(points: DataFrame, lon: str = "lon", lat: str = "lat",
                    keys: tuple[str, ...] = ()) -> DataFrame:
    """Collapse rows with equal coordinates (and ``keys``) into one row with weight ``w``.

    Counting jobs join the weighted rows instead of every copy: a location that holds
    a third of all rows becomes one row per map task before the shuffle (partial
    aggregation), so it cannot skew the join.
    """
    return points.groupBy(lon, lat, *keys).agg(F.count(F.lit(1)).alias("w"))
