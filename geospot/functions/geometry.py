"""Column expressions that parse geometry text and test it.

Points arrive as ``lon,lat`` text (trip pickups as ``(lon,lat)``) and rectangles as
``x1,y1,x2,y2`` with any two opposite corners.  Everything here is built from Spark's
own expressions, so parsing stays inside whole-stage code generation and never calls
into Python.

Validity rule shared by every job: after dropping ``(`` and ``)``, the text splits at
commas into enough fields and the leading fields, trimmed, cast to finite doubles.
Further fields are ignored.  Null, empty, short, non-numeric, NaN and infinite values
are invalid.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used by every kilometre distance (IUGG mean radius, km).
EARTH_RADIUS_KM = 6371.0088


def is_finite(value: Column) -> Column:
    """True when ``value`` is a finite double; false for null, NaN and infinities."""
    return F.coalesce(
        value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(math.inf)),
        F.lit(False),
    )


def number_fields(text: Column, count: int, strip_parens: bool) -> list[Column]:
    """The first ``count`` comma fields of ``text``, trimmed and cast to double (or null)."""
    cleaned = F.translate(text, "()", "") if strip_parens else text
    parts = F.split(cleaned, ",")
    return [F.trim(F.get(parts, i)).try_cast("double") for i in range(count)]


def parse_point(text: Column | str) -> Column:
    """Struct ``(lon, lat, ok)`` parsed from point text; lon and lat are null unless ok.

    Fine in a projection.  To filter on the parsed values, parse through
    ``geospot.sources.loaders.with_point``, which computes them once per row.
    """
    text = F.col(text) if isinstance(text, str) else text
    lon, lat = number_fields(text, 2, strip_parens=True)
    ok = is_finite(lon) & is_finite(lat)
    return F.struct(
        F.when(ok, lon).alias("lon"),
        F.when(ok, lat).alias("lat"),
        ok.alias("ok"),
    )


def point_reason(text: Column | str) -> Column:
    """Why a point text is invalid, or null when it is valid."""
    text = F.col(text) if isinstance(text, str) else text
    lon, lat = number_fields(text, 2, strip_parens=True)
    n_fields = F.size(F.split(F.translate(text, "()", ""), ","))
    return (
        F.when(text.isNull(), F.lit("null point"))
        .when(F.trim(text) == "", F.lit("empty point"))
        .when(n_fields < 2, F.lit("fewer than two fields"))
        .when(lon.isNull() | lat.isNull(), F.lit("non-numeric coordinate"))
        .when(~(is_finite(lon) & is_finite(lat)), F.lit("NaN or infinite coordinate"))
    )


def parse_rectangle(text: Column | str) -> Column:
    """Struct ``(xmin, ymin, xmax, ymax, ok)`` from rectangle text with any corner order.

    Fine in a projection; to filter on the bounds use
    ``geospot.sources.loaders.with_rectangle``, which parses once per row.
    """
    text = F.col(text) if isinstance(text, str) else text
    x1, y1, x2, y2 = number_fields(text, 4, strip_parens=False)
    ok = is_finite(x1) & is_finite(y1) & is_finite(x2) & is_finite(y2)
    return F.struct(
        F.when(ok, F.least(x1, x2)).alias("xmin"),
        F.when(ok, F.least(y1, y2)).alias("ymin"),
        F.when(ok, F.greatest(x1, x2)).alias("xmax"),
        F.when(ok, F.greatest(y1, y2)).alias("ymax"),
        ok.alias("ok"),
    )


def rectangle_reason(text: Column | str) -> Column:
    """Why a rectangle text is invalid, or null when it is valid."""
    text = F.col(text) if isinstance(text, str) else text
    values = number_fields(text, 4, strip_parens=False)
    n_fields = F.size(F.split(text, ","))
    any_null = values[0].isNull()
    all_finite = is_finite(values[0])
    for v in values[1:]:
        any_null = any_null | v.isNull()
        all_finite = all_finite & is_finite(v)
    return (
        F.when(text.isNull(), F.lit("null rectangle"))
        .when(F.trim(text) == "", F.lit("empty rectangle"))
        .when(n_fields < 4, F.lit("fewer than four fields"))
        .when(any_null, F.lit("non-numeric coordinate"))
        .when(~all_finite, F.lit("NaN or infinite coordinate"))
    )


def contains(
    xmin: Column, ymin: Column, xmax: Column, ymax: Column, lon: Column, lat: Column
) -> Column:
    """Closed rectangle test: edges and corners count."""
    return lon.between(xmin, xmax) & lat.between(ymin, ymax)


def planar_distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Euclidean distance in coordinate degrees, ``sqrt(dx*dx + dy*dy)``."""
    dx = lon1 - lon2
    dy = lat1 - lat2
    return F.sqrt(dx * dx + dy * dy)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in kilometres on a sphere of radius ``EARTH_RADIUS_KM``."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    s_phi = F.sin(dphi / 2)
    s_lam = F.sin(dlam / 2)
    h = s_phi * s_phi + F.cos(phi1) * F.cos(phi2) * s_lam * s_lam
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Straight-line distance through the unit sphere that matches ``km`` along it."""
    angle = min(max(km, 0.0), math.pi * EARTH_RADIUS_KM) / EARTH_RADIUS_KM
    return 2.0 * math.sin(angle / 2.0)
