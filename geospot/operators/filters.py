"""Filters of a point table by one rectangle or one centre and distance.

The query geometry is a literal, so the whole filter is a comparison of typed columns
that runs inside generated code; points must carry parsed ``lon``/``lat`` (see
``geospot.sources.loaders``).  Literal geometry text is parsed on the driver with the
same rule as the tables: trimmed fields that are finite decimal numbers.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geospot.functions.geometry import contains, haversine_km, planar_distance

_NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def parse_number(text: str) -> float:
    """A finite decimal number from text with optional blanks around it."""
    if text is None:
        raise ValueError("missing number")
    s = str(text).strip()
    if not _NUMBER.match(s):
        raise ValueError(f"not a number: {text!r}")
    value = float(s)
    if not math.isfinite(value):
        raise ValueError(f"not a finite number: {text!r}")
    return value


def parse_point_text(text: str) -> tuple[float, float]:
    """``(lon, lat)`` from ``x,y`` text; parentheses and further fields are ignored."""
    if text is None:
        raise ValueError("missing point")
    fields = str(text).replace("(", "").replace(")", "").split(",")
    if len(fields) < 2:
        raise ValueError(f"point needs two fields: {text!r}")
    return parse_number(fields[0]), parse_number(fields[1])


def parse_rectangle_text(text: str) -> tuple[float, float, float, float]:
    """``(xmin, ymin, xmax, ymax)`` from ``x1,y1,x2,y2`` text with any corner order."""
    if text is None:
        raise ValueError("missing rectangle")
    fields = str(text).split(",")
    if len(fields) < 4:
        raise ValueError(f"rectangle needs four fields: {text!r}")
    x1, y1, x2, y2 = (parse_number(f) for f in fields[:4])
    return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)


def range_query(points: DataFrame, rectangle: str | tuple[float, float, float, float]) -> DataFrame:
    """Point rows inside or on the rectangle (closed, any corner order)."""
    if isinstance(rectangle, str):
        rectangle = parse_rectangle_text(rectangle)
    xmin, ymin, xmax, ymax = (F.lit(v) for v in rectangle)
    return points.where(contains(xmin, ymin, xmax, ymax, F.col("lon"), F.col("lat")))


def distance_query(
    points: DataFrame,
    center: str | tuple[float, float],
    distance: float,
    distance_col: str | None = "dist",
) -> DataFrame:
    """Point rows at planar distance ``<= distance`` from ``center``; adds the distance.

    A bounding-box test runs first so most rows never reach the square root; the
    exact comparison is ``sqrt(dx*dx + dy*dy) <= distance``, inclusive.
    """
    if isinstance(center, str):
        center = parse_point_text(center)
    cx, cy = center
    dist = planar_distance(F.col("lon"), F.col("lat"), F.lit(cx), F.lit(cy))
    if distance < 0 or math.isnan(distance):
        out = points.where(F.lit(False))
    else:
        reach = distance * (1 + 1e-9) + 1e-12
        box = F.col("lon").between(cx - reach, cx + reach) & F.col("lat").between(
            cy - reach, cy + reach
        )
        out = points.where(box & (dist <= F.lit(distance)))
    return out.withColumn(distance_col, dist) if distance_col else out


def distance_query_km(
    points: DataFrame,
    center: str | tuple[float, float],
    km: float,
    distance_col: str | None = "km",
) -> DataFrame:
    """Point rows within ``km`` kilometres of ``center`` by haversine; adds the distance."""
    if isinstance(center, str):
        center = parse_point_text(center)
    cx, cy = center
    dist = haversine_km(F.lit(cx), F.lit(cy), F.col("lon"), F.col("lat"))
    if km < 0 or math.isnan(km):
        out = points.where(F.lit(False))
    else:
        # A latitude band first: no point further than km along a meridian can match.
        band = math.degrees(km / 6371.0088) * (1 + 1e-9) + 1e-9
        out = points.where(F.col("lat").between(cy - band, cy + band) & (dist <= F.lit(km)))
    return out.withColumn(distance_col, dist) if distance_col else out


def count_matches(named: dict[str, DataFrame], weight_col: str | None = None) -> DataFrame:
    """``query, n_rows``: the row count of each named result, one job per result.

    A result with the column ``weight_col`` stands for more rows than it has: each counts
    that many times.  So a join can be counted from distinct locations, without its pairs.
    Counting runs on the executors; only one number per result reaches the driver
    side of the union.
    """
    parts = []
    for name, df in named.items():
        n = F.coalesce(F.sum(weight_col), F.lit(0)).cast("bigint") if weight_col in df.columns else F.count(F.lit(1))
        parts.append(df.agg(n.alias("n_rows")).select(F.lit(name).alias("query"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)
