"""Shared DuckDB fragments for the plain SQL statements that check each job.

Every job in ``geospot.plans`` that has an exact answer keeps beside it a plain SQL
statement, written without grid keys or any other optimisation, that computes the same
rows in DuckDB over the raw tables registered as views under their own names.  The
tests compare each Spark job with its statement.  These fragments hold the parsing
rules the statements share, so all of them state validity the same way.
"""

from __future__ import annotations


def point_lon(text: str) -> str:
    return (
        f"TRY_CAST(trim(split_part(replace(replace({text}, '(', ''), ')', ''), ',', 1)) AS DOUBLE)"
    )


def point_lat(text: str) -> str:
    return (
        f"TRY_CAST(trim(split_part(replace(replace({text}, '(', ''), ')', ''), ',', 2)) AS DOUBLE)"
    )


def rect_field(text: str, i: int) -> str:
    return f"TRY_CAST(trim(split_part({text}, ',', {i})) AS DOUBLE)"


def finite(*cols: str) -> str:
    return "coalesce(" + " AND ".join(f"isfinite({c})" for c in cols) + ", false)"


def pickup_ts(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match(trim({text}), '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        rf"THEN TRY_STRPTIME(trim({text}), '%Y-%m-%d %H:%M:%S') END"
    )


# Every trip row with its pickup parsed: lon and lat null unless point_ok.
TRIPS_PARSED = f"""
trips_raw AS (
  SELECT *, {point_lon('pickup_point')} AS lon0, {point_lat('pickup_point')} AS lat0,
         {pickup_ts('pickup_time')} AS pickup_ts
  FROM taxi_trips
),
trips_parsed AS (
  SELECT *, {finite('lon0', 'lat0')} AS point_ok, pickup_ts IS NOT NULL AS time_ok,
         CASE WHEN {finite('lon0', 'lat0')} THEN lon0 END AS lon,
         CASE WHEN {finite('lon0', 'lat0')} THEN lat0 END AS lat
  FROM trips_raw
)"""

# Landmarks with a valid point.
LANDMARKS_VALID = f"""
landmarks_raw AS (
  SELECT *, {point_lon('point')} AS lon, {point_lat('point')} AS lat FROM landmarks
),
landmarks_valid AS (
  SELECT point_id, name, category, point, lon, lat FROM landmarks_raw WHERE {finite('lon', 'lat')}
)"""

# Ride requests with a valid point.
REQUESTS_VALID = f"""
requests_raw AS (
  SELECT *, {point_lon('point')} AS lon, {point_lat('point')} AS lat FROM ride_requests
),
requests_valid AS (
  SELECT * FROM requests_raw WHERE {finite('lon', 'lat')}
)"""


def rectangles_valid(table: str, name: str) -> str:
    """CTE ``name`` with the valid rows of ``table`` and their ordered bounds."""
    f = [rect_field("rectangle", i) for i in range(1, 5)]
    return f"""
{name}_raw AS (
  SELECT *, {f[0]} AS x1, {f[1]} AS y1, {f[2]} AS x2, {f[3]} AS y2 FROM {table}
),
{name} AS (
  SELECT *, least(x1, x2) AS xmin, least(y1, y2) AS ymin,
         greatest(x1, x2) AS xmax, greatest(y1, y2) AS ymax
  FROM {name}_raw WHERE {finite('x1', 'y1', 'x2', 'y2')}
)"""


def trip_cube_sql(step: str = "0.01", xr=(-7450, -7370), yr=(4050, 4090), zr=(1, 31),
              z_expr: str = "dayofmonth(pickup_ts)", source: str = "trips_parsed",
              extra: str = "") -> str:
    """CTEs ``cells`` (valid in-grid trips with x, y, z) and ``cube`` (counts per cell)."""
    group = f"{extra}, " if extra else ""
    return f"""
cells AS (
  SELECT *, CAST(floor(lon / {step}) AS BIGINT) AS x, CAST(floor(lat / {step}) AS BIGINT) AS y,
         CAST({z_expr} AS BIGINT) AS z
  FROM {source} WHERE point_ok AND time_ok
),
clipped AS (
  SELECT * FROM cells
  WHERE x BETWEEN {xr[0]} AND {xr[1]} AND y BETWEEN {yr[0]} AND {yr[1]} AND z BETWEEN {zr[0]} AND {zr[1]}
),
cube AS (SELECT {group}x, y, z, count(*) AS n FROM clipped GROUP BY ALL)"""


def project_scores_sql(n_cells: int, extra: str = "") -> str:
    """CTEs ``moments``, ``nb`` and ``scored`` over ``cube`` with the project's score."""
    on = f"a.{extra} = b.{extra} AND " if extra else ""
    by = f"{extra}, " if extra else ""
    sel = f"a.{extra}, " if extra else ""
    join_m = f"JOIN moments m ON m.{extra} = nb.{extra}" if extra else "CROSS JOIN moments m"
    return f"""
moments AS (
  SELECT {by}CAST(coalesce(sum(n), 0) AS BIGINT) AS sum_n,
         CAST(coalesce(sum(n * n), 0) AS BIGINT) AS sum_sq,
         CAST({n_cells} AS BIGINT) AS n_cells,
         CAST(coalesce(sum(n), 0) AS BIGINT) / CAST({n_cells} AS BIGINT) AS mean,
         sqrt(CAST(coalesce(sum(n * n), 0) AS BIGINT) / CAST({n_cells} AS BIGINT)
              - (CAST(coalesce(sum(n), 0) AS BIGINT) / CAST({n_cells} AS BIGINT))
              * (CAST(coalesce(sum(n), 0) AS BIGINT) / CAST({n_cells} AS BIGINT))) AS stddev
  FROM cube {"GROUP BY " + extra if extra else ""}
),
nb AS (
  SELECT {sel}a.x, a.y, a.z, a.n, count(*) AS n_neighbors, CAST(sum(b.n) AS BIGINT) AS neighbor_sum
  FROM cube a JOIN cube b
    ON {on}abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
  GROUP BY ALL
),
scored AS (
  SELECT nb.*, CASE WHEN m.stddev = 0 THEN NULL ELSE
      (CAST(neighbor_sum AS DOUBLE) - m.mean * n_neighbors)
      / (m.stddev * sqrt(CAST((m.n_cells * n_neighbors - n_neighbors * n_neighbors) // (m.n_cells - 1) AS DOUBLE)))
    END AS g_score
  FROM nb {join_m}
)"""
