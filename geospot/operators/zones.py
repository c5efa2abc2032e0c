"""Point counts per zone, where a zone is identified by its rectangle text.

A text listed k times counts every inside point k times, so zone rows are first
collapsed to distinct valid texts with a ``copies`` count: the join sees each shape
once and the multiplicity enters the sum.  When the zone keys are broadcast (their
measured size allows it) the point side is never shuffled: the join and a map-side
partial count run in one stage.  Otherwise points are first collapsed to weighted
distinct locations, so a location holding a third of all rows cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geospot.operators.spatial_joins import RectangleKeys, weighted_points
from geospot.sources.loaders import with_rectangle


def valid_rectangles(zones: DataFrame) -> DataFrame:
    """Zone rows whose rectangle text is valid, with ordered bounds."""
    return with_rectangle(zones).where(F.col("rect_ok")).drop("rect_ok")


def zone_texts(zones: DataFrame) -> DataFrame:
    """Distinct valid rectangle texts with bounds and ``copies``, their number of rows."""
    return valid_rectangles(zones).groupBy("rectangle", "xmin", "ymin", "xmax", "ymax").agg(
        F.count(F.lit(1)).alias("copies")
    )


def count_points_in(
    rects: DataFrame,
    points: DataFrame,
    rect_keys: Sequence[str],
    point_keys: Sequence[str] = (),
    weight: Column | None = None,
    **key_options,
) -> DataFrame:
    """``rect_keys, point_keys, n_points``: weighted count of points inside each rectangle.

    ``rects`` holds valid bounds; ``weight`` (default 1) is a column of ``rects``
    multiplying each matching pair.  Only rectangles with at least one point appear.
    """
    weight = weight if weight is not None else F.lit(1)
    r = rects.select(*rect_keys, "xmin", "ymin", "xmax", "ymax", weight.alias("_rw"))
    keys = RectangleKeys(r, **key_options)
    pts = points.select("lon", "lat", *point_keys)
    pts = pts.withColumn("_pw", F.lit(1).cast("bigint")) if keys.broadcast else \
        weighted_points(pts, keys=tuple(point_keys)).withColumnRenamed("w", "_pw")
    matched = keys.join(pts)
    return matched.groupBy(*rect_keys, *point_keys).agg(
        F.sum(F.col("_rw") * F.col("_pw")).cast("bigint").alias("n_points")
    )


def zone_counts(
    zones: DataFrame, points: DataFrame, point_keys: Sequence[str] = (), **key_options
) -> DataFrame:
    """``rectangle, point_keys, n_points`` per distinct zone text with at least one point."""
    return count_points_in(
        zone_texts(zones), points, ["rectangle"], point_keys, F.col("copies"), **key_options
    )


def zone_counts_all(zones: DataFrame, points: DataFrame, **key_options) -> DataFrame:
    """Every distinct valid zone text with its count, 0 when no point lies inside."""
    texts = zone_texts(zones)
    counts = count_points_in(texts, points, ["rectangle"], (), F.col("copies"), **key_options)
    return texts.select("rectangle").join(counts, "rectangle", "left").select(
        "rectangle", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points")
    )


def counts_per_row(
    rects: DataFrame, points: DataFrame, id_cols: Sequence[str], **key_options
) -> DataFrame:
    """``id_cols, n_points`` for every rectangle row, 0 when no point lies inside."""
    counts = count_points_in(rects, points, list(id_cols), (), None, **key_options)
    return rects.select(*id_cols).join(counts, list(id_cols), "left").select(
        *id_cols, F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points")
    )


def hot_zones(points: DataFrame, zones: DataFrame, **key_options) -> DataFrame:
    """Points per zone text with at least one point, sorted by the text as bytes."""
    return zone_counts(zones, points, **key_options).orderBy("rectangle")


def hot_zones_all(points: DataFrame, zones: DataFrame, **key_options) -> DataFrame:
    """Every valid zone text with its point count (0 when empty), sorted by the text."""
    return zone_counts_all(zones, points, **key_options).orderBy("rectangle")
