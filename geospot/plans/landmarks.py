"""Landmark and postal-area jobs: range and distance queries and joins.

Landmarks are named points (``point`` text ``lon,lat``); postal areas are rectangles.
Rows with invalid geometry take no part; repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.operators import approx, filters, spatial_joins, zones
from geospot.plans.oracle_sql import LANDMARKS_VALID, REQUESTS_VALID, rectangles_valid
from geospot.session import job_dir
from geospot.sources import loaders
from geospot.sources.tables import read_table, table_path


#: Landmarks in one cell from which a join spreads them over several tasks.
HOT_CELL_ROWS = 10_000


def valid_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = loaders.parse_landmarks(read_table(spark, data_dir, "landmarks"), reasons=False)
    return parsed.where(F.col("point_ok")).select(*loaders.LANDMARK_COLUMNS)


def valid_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = loaders.parse_postal_areas(read_table(spark, data_dir, "postal_areas"),
                                        reasons=False)
    return parsed.where(F.col("rect_ok")).select(*loaders.AREA_COLUMNS)


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = loaders.parse_ride_requests(read_table(spark, data_dir, "ride_requests"),
                                         reasons=False)
    return parsed.where(F.col("point_ok"))


def load_landmarks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed landmark table; rows with an invalid point go to a quarantine with a reason.

    Both outputs are written in one pass to ``out_dir`` (default: a folder under
    ``spark.checkpoint.dir``); the typed table is returned, read back.
    """
    out_dir = out_dir or job_dir(spark, "load_landmarks", table_path(data_dir, "landmarks"))
    parsed = loaders.parse_landmarks(read_table(spark, data_dir, "landmarks"))
    good, _ = loaders.write_split(spark, parsed, loaders.LANDMARK_COLUMNS, ["point_id", "point"],
                                  out_dir)
    return good


LOAD_LANDMARKS_SQL = f"""
WITH {LANDMARKS_VALID}
SELECT point_id, name, category, point, lon, lat FROM landmarks_valid
"""


def load_ride_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ride requests with parsed location; invalid points quarantined with a reason."""
    out_dir = out_dir or job_dir(spark, "load_ride_requests", table_path(data_dir, "ride_requests"))
    parsed = loaders.parse_ride_requests(read_table(spark, data_dir, "ride_requests"))
    good, _ = loaders.write_split(spark, parsed, loaders.RIDE_REQUEST_COLUMNS,
                                  ["request_id", "point"], out_dir)
    return good


LOAD_RIDE_REQUESTS_SQL = f"""
WITH {REQUESTS_VALID}
SELECT request_id, customer_id, requested_at, received_at, lon, lat, lower(trim(channel)) AS channel
FROM requests_valid
"""


def normalize_rectangles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postal areas with ordered bounds; unparseable rectangles quarantined with area_id."""
    out_dir = out_dir or job_dir(spark, "normalize_rectangles",
                                 table_path(data_dir, "postal_areas"))
    parsed = loaders.parse_postal_areas(read_table(spark, data_dir, "postal_areas"))
    good, _ = loaders.write_split(spark, parsed, loaders.AREA_COLUMNS, ["area_id", "rectangle"],
                                  out_dir)
    return good


NORMALIZE_RECTANGLES_SQL = f"""
WITH {rectangles_valid("postal_areas", "areas")}
SELECT area_id, area_code, rectangle, xmin, ymin, xmax, ymax FROM areas
"""

RANGE_QUERY_RECTANGLE = "-93.63173,33.0183,-93.359203,33.219456"


def range_query(spark: SparkSession, data_dir: str, rectangle: str = RANGE_QUERY_RECTANGLE) -> DataFrame:
    """Landmarks inside or on one rectangle: ``point_id, point, lon, lat``."""
    return filters.range_query(valid_landmarks(spark, data_dir), rectangle).select(
        "point_id", "point", "lon", "lat"
    )


RANGE_QUERY_SQL = f"""
WITH {LANDMARKS_VALID}
SELECT point_id, point, lon, lat FROM landmarks_valid
WHERE lon BETWEEN -93.63173 AND -93.359203 AND lat BETWEEN 33.0183 AND 33.219456
"""


def range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (postal area, landmark) pair with the landmark inside or on the area."""
    areas = valid_areas(spark, data_dir).select("area_id", "rectangle", "xmin", "ymin", "xmax", "ymax")
    points = valid_landmarks(spark, data_dir).select("point_id", "point", "lon", "lat")
    pairs = spatial_joins.range_join(areas, points, hot_key_rows=HOT_CELL_ROWS)
    return pairs.select("area_id", "rectangle", "point_id", "point")


RANGE_JOIN_SQL = f"""
WITH {LANDMARKS_VALID}, {rectangles_valid("postal_areas", "areas")}
SELECT a.area_id, a.rectangle, l.point_id, l.point
FROM areas a JOIN landmarks_valid l ON l.lon BETWEEN a.xmin AND a.xmax AND l.lat BETWEEN a.ymin AND a.ymax
"""

DISTANCE_CENTER = "-88.331492,32.324142"


def distance_query(spark: SparkSession, data_dir: str, center: str = DISTANCE_CENTER,
                   distance: float = 1.0) -> DataFrame:
    """Landmarks within planar ``distance`` degrees of ``center``, with the distance."""
    return filters.distance_query(valid_landmarks(spark, data_dir), center, distance).select(
        "point_id", "point", "lon", "lat", "dist"
    )


DISTANCE_QUERY_SQL = f"""
WITH {LANDMARKS_VALID},
d AS (SELECT *, sqrt((lon - -88.331492) * (lon - -88.331492) + (lat - 32.324142) * (lat - 32.324142)) AS dist
      FROM landmarks_valid)
SELECT point_id, point, lon, lat, dist FROM d WHERE dist <= 1
"""


def _pair_sides(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = points.select(
        F.col("point_id").alias("point_id_left"), F.col("point").alias("point_left"),
        F.col("lon").alias("lon_l"), F.col("lat").alias("lat_l"),
    )
    right = points.select(
        F.col("point_id").alias("point_id_right"), F.col("point").alias("point_right"),
        F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r"),
    )
    return left, right


def distance_join(spark: SparkSession, data_dir: str, distance: float = 0.1) -> DataFrame:
    """All ordered pairs of landmark rows within planar ``distance`` (self-join)."""
    left, right = _pair_sides(valid_landmarks(spark, data_dir))
    pairs = spatial_joins.distance_join(
        left, right, distance, lon="lon_l", lat="lat_l", right_lon="lon_r", right_lat="lat_r",
        hot_key_rows=HOT_CELL_ROWS,
    )
    return pairs.select("point_id_left", "point_left", "point_id_right", "point_right")


DISTANCE_JOIN_SQL = f"""
WITH {LANDMARKS_VALID}
SELECT a.point_id AS point_id_left, a.point AS point_left, b.point_id AS point_id_right, b.point AS point_right
FROM landmarks_valid a JOIN landmarks_valid b
  ON sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) <= 0.1
"""


def distance_query_km(spark: SparkSession, data_dir: str, center: str = DISTANCE_CENTER,
                      km: float = 100.0) -> DataFrame:
    """Landmarks within ``km`` kilometres of ``center`` by haversine, with the distance."""
    return filters.distance_query_km(valid_landmarks(spark, data_dir), center, km).select(
        "point_id", "point", "lon", "lat", "km"
    )


def _haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (
        f"2 * 6371.0088 * asin(sqrt("
        f"sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2)))"
    )


DISTANCE_QUERY_KM_SQL = f"""
WITH {LANDMARKS_VALID},
d AS (SELECT *, {_haversine_sql("-88.331492", "32.324142", "lon", "lat")} AS km FROM landmarks_valid)
SELECT point_id, point, lon, lat, km FROM d WHERE km <= 100
"""


def distance_join_km(spark: SparkSession, data_dir: str, km: float = 10.0) -> DataFrame:
    """All ordered pairs of landmark rows within ``km`` kilometres (haversine)."""
    left, right = _pair_sides(valid_landmarks(spark, data_dir))
    pairs = spatial_joins.distance_join_km(
        left, right, km, lon="lon_l", lat="lat_l", right_lon="lon_r", right_lat="lat_r",
        hot_key_rows=HOT_CELL_ROWS,
    )
    return pairs.select("point_id_left", "point_left", "point_id_right", "point_right", "km")


DISTANCE_JOIN_KM_SQL = f"""
WITH {LANDMARKS_VALID},
d AS (SELECT a.point_id AS point_id_left, a.point AS point_left, b.point_id AS point_id_right,
             b.point AS point_right, {_haversine_sql("a.lon", "a.lat", "b.lon", "b.lat")} AS km
      FROM landmarks_valid a JOIN landmarks_valid b ON abs(a.lat - b.lat) <= 0.1)
SELECT * FROM d WHERE km <= 10
"""


def landmarks_outside_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landmark rows with a valid point inside or on no valid postal area."""
    points = valid_landmarks(spark, data_dir).select("point_id", "point", "lon", "lat")
    areas = valid_areas(spark, data_dir).select("xmin", "ymin", "xmax", "ymax")
    keys = spatial_joins.RectangleKeys(areas)
    # Distinct locations that some area covers; repeated rows share one location.
    covered = keys.join(points.select("lon", "lat").distinct(), how="left_semi").distinct()
    return points.join(covered, ["lon", "lat"], "left_anti").select("point_id", "point", "lon", "lat")


LANDMARKS_OUTSIDE_AREAS_SQL = f"""
WITH {LANDMARKS_VALID}, {rectangles_valid("postal_areas", "areas")}
SELECT point_id, point, lon, lat FROM landmarks_valid l
WHERE NOT EXISTS (SELECT 1 FROM areas a
                  WHERE l.lon BETWEEN a.xmin AND a.xmax AND l.lat BETWEEN a.ymin AND a.ymax)
"""


def postal_area_landmark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landmark rows inside each valid postal area, zero included."""
    areas = valid_areas(spark, data_dir)
    points = valid_landmarks(spark, data_dir)
    counts = zones.counts_per_row(areas, points, ["area_id", "area_code"])
    return counts.select("area_id", "area_code", "n_points")


POSTAL_AREA_LANDMARK_COUNTS_SQL = f"""
WITH {LANDMARKS_VALID}, {rectangles_valid("postal_areas", "areas")}
SELECT a.area_id, a.area_code, count(l.point_id) AS n_points
FROM areas a LEFT JOIN landmarks_valid l
  ON l.lon BETWEEN a.xmin AND a.xmax AND l.lat BETWEEN a.ymin AND a.ymax
GROUP BY a.area_id, a.area_code
"""


def overlapping_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of postal areas that cover the same ground, with the common area and its share
    of the smaller one."""
    return spatial_joins.overlap_join(valid_areas(spark, data_dir), "area_id")


OVERLAPPING_AREAS_SQL = f"""
WITH {rectangles_valid("postal_areas", "areas")},
pairs AS (
  SELECT a.area_id AS area_id_a, b.area_id AS area_id_b,
         least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin) AS width,
         least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin) AS height,
         least((a.xmax - a.xmin) * (a.ymax - a.ymin), (b.xmax - b.xmin) * (b.ymax - b.ymin)) AS smaller
  FROM areas a JOIN areas b ON a.area_id < b.area_id
)
SELECT area_id_a, area_id_b, width * height AS overlap, width * height / smaller AS share
FROM pairs WHERE width > 0 AND height > 0
"""


def _weighted_neighbour_counts(left: DataFrame, right: DataFrame, distance: float,
                               id_col: str) -> DataFrame:
    """Per left id, the number of right rows within ``distance``; right rows collapse
    to weighted distinct locations first so repeated rows cost one comparison.  The left
    rows, the fewer ones, are copied to the cells around them."""
    r = spatial_joins.weighted_points(right).select(
        F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r"), "w"
    )
    pairs = spatial_joins.distance_join(r, left, distance, lon="lon_r", lat="lat_r",
                                        right_lon="lon", right_lat="lat")
    return pairs.groupBy(id_col).agg(F.sum("w").cast("bigint").alias("n"))


def distance_neighbor_counts(spark: SparkSession, data_dir: str, distance: float = 0.1) -> DataFrame:
    """Per distinct landmark id, landmark rows within planar ``distance`` (itself included)."""
    points = valid_landmarks(spark, data_dir)
    left = points.select("point_id", "lon", "lat").dropDuplicates(["point_id"])
    counts = _weighted_neighbour_counts(left, points.select("lon", "lat"), distance, "point_id")
    return counts.select("point_id", F.col("n").alias("n_within"))


DISTANCE_NEIGHBOR_COUNTS_SQL = f"""
WITH {LANDMARKS_VALID},
ids AS (SELECT DISTINCT point_id, lon, lat FROM landmarks_valid)
SELECT a.point_id, count(*) AS n_within
FROM ids a JOIN landmarks_valid b
  ON sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) <= 0.1
GROUP BY a.point_id
"""


def requests_near_landmarks(spark: SparkSession, data_dir: str, distance: float = 0.01) -> DataFrame:
    """Per landmark id with at least one ride request within ``distance``: the count."""
    left = valid_landmarks(spark, data_dir).select("point_id", "lon", "lat").dropDuplicates(
        ["point_id"]
    )
    requests = valid_requests(spark, data_dir).select("lon", "lat")
    counts = _weighted_neighbour_counts(left, requests, distance, "point_id")
    return counts.select("point_id", F.col("n").alias("n_requests"))


REQUESTS_NEAR_LANDMARKS_SQL = f"""
WITH {LANDMARKS_VALID}, {REQUESTS_VALID},
ids AS (SELECT DISTINCT point_id, lon, lat FROM landmarks_valid)
SELECT a.point_id, count(*) AS n_requests
FROM ids a JOIN requests_valid r
  ON sqrt((a.lon - r.lon) * (a.lon - r.lon) + (a.lat - r.lat) * (a.lat - r.lat)) <= 0.01
GROUP BY a.point_id
"""


def approx_distance_join_count(spark: SparkSession, data_dir: str, distance: float = 0.1,
                               fraction: float = 1.0) -> DataFrame:
    """Number of ordered landmark pairs within planar ``distance``, without the pairs.

    Repeated locations are weighted instead of compared; ``fraction`` < 1 samples the
    left side and scales up (the default counts every distinct location).
    """
    est = approx.distance_pair_count(valid_landmarks(spark, data_dir), distance, fraction)
    return est.select(F.col("estimate").alias("est_pairs"))


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four spatial queries on their default parameters:
    range, range join, distance and distance join over landmarks and postal areas.

    Both joins are counted from distinct locations and how often they occur."""
    spots = spatial_joins.weighted_points(valid_landmarks(spark, data_dir))
    areas = valid_areas(spark, data_dir).select("xmin", "ymin", "xmax", "ymax")
    others = spots.toDF("other_lon", "other_lat", "other_w")
    near = spatial_joins.distance_join(spots, others, 0.1, right_lon="other_lon", right_lat="other_lat")
    return filters.count_matches(
        {
            "rangequery": range_query(spark, data_dir),
            "rangejoinquery": spatial_joins.range_join(areas, spots).select("w"),
            "distancequery": distance_query(spark, data_dir),
            "distancejoinquery": near.select((F.col("w") * F.col("other_w")).alias("w")),
        },
        weight_col="w",
    )


COUNT_MATCHES_SQL = f"""
SELECT 'rangequery' AS query, (SELECT count(*) FROM ({RANGE_QUERY_SQL})) AS n_rows
UNION ALL SELECT 'rangejoinquery', (SELECT count(*) FROM ({RANGE_JOIN_SQL}))
UNION ALL SELECT 'distancequery', (SELECT count(*) FROM ({DISTANCE_QUERY_SQL}))
UNION ALL SELECT 'distancejoinquery', (SELECT count(*) FROM ({DISTANCE_JOIN_SQL}))
"""
