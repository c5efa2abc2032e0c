"""Dispatch jobs: where cabs go, and how long customers wait for one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.functions.timeparse import wall_micros
from geospot.operators import zones
from geospot.operators.nearest import nearest_join
from geospot.operators.spatial_joins import RectangleKeys, distance_join
from geospot.operators.versions import latest_by_key
from geospot.plans.landmarks import valid_landmarks, valid_requests
from geospot.plans.oracle_sql import LANDMARKS_VALID, REQUESTS_VALID, TRIPS_PARSED, finite, point_lat, point_lon, rectangles_valid
from geospot.sources import loaders
from geospot.sources.tables import read_table


def _latest_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    trips = read_table(spark, data_dir, "taxi_trips").select("trip_id", "loaded_at", *columns)
    return latest_by_key(trips, "trip_id", "loaded_at")


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each taxi zone to each taxi zone, by the current state of every trip.

    A trip counts in each pair of zones that it fits, as zones overlap.
    """
    trips = _latest_trips(spark, data_dir, "pickup_point", "dropoff_point")
    ends = loaders.with_point(loaders.with_point(trips, "pickup_point"), "dropoff_point", "to_").where(
        "point_ok AND to_point_ok").select("lon", "lat", "to_lon", "to_lat")
    rects = zones.valid_rectangles(read_table(spark, data_dir, "taxi_zones")).select(
        "zone_id", "xmin", "ymin", "xmax", "ymax")
    keys = RectangleKeys(rects)
    started = keys.join(ends).select(F.col("zone_id").alias("from_zone"), "to_lon", "to_lat")
    return keys.join(started, lon="to_lon", lat="to_lat").groupBy(
        "from_zone", F.col("zone_id").alias("to_zone")).agg(F.count(F.lit(1)).alias("n_trips"))


_LATEST_SQL = f"""
WITH {TRIPS_PARSED},
latest AS (SELECT * FROM trips_parsed QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1)"""

ZONE_FLOWS_SQL = f"""{_LATEST_SQL},
ends AS (SELECT *, {point_lon("dropoff_point")} AS to_lon, {point_lat("dropoff_point")} AS to_lat FROM latest),
{rectangles_valid("taxi_zones", "zones")}
SELECT a.zone_id AS from_zone, b.zone_id AS to_zone, count(*) AS n_trips
FROM ends t
JOIN zones a ON t.lon BETWEEN a.xmin AND a.xmax AND t.lat BETWEEN a.ymin AND a.ymax
JOIN zones b ON t.to_lon BETWEEN b.xmin AND b.xmax AND t.to_lat BETWEEN b.ymin AND b.ymax
WHERE t.point_ok AND {finite("to_lon", "to_lat")}
GROUP BY ALL
"""


def request_waits(spark: SparkSession, data_dir: str, distance: float = 0.01, seconds: int = 600) -> DataFrame:
    """For each ride request, the pickups near it within some time, and the wait for the first.

    Requests and pickups meet on cells of space and slices of time, so a taxi stand that
    holds many pickups is spread over all its slices.
    """
    requests = valid_requests(spark, data_dir).dropDuplicates(["request_id"]).select(
        "request_id", "lon", "lat", wall_micros("requested_at").alias("asked"))
    pickups = loaders.parse_taxi_trips(
        _latest_trips(spark, data_dir, "pickup_point", "pickup_time"), reasons=False).where(
        "point_ok AND time_ok").select(
        F.col("lon").alias("at_lon"), F.col("lat").alias("at_lat"), wall_micros("pickup_ts").alias("picked"))
    near = distance_join(pickups, requests, distance, lon="at_lon", lat="at_lat", right_lon="lon", right_lat="lat",
                         ahead=("asked", "picked", 1_000_000 * seconds))
    waits = near.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_pickups"), (F.min(F.col("picked") - F.col("asked")) / 1e6).alias("wait_seconds"))
    return requests.select("request_id").join(waits, "request_id", "left").select(
        "request_id", F.coalesce("n_pickups", F.lit(0)).cast("bigint").alias("n_pickups"), "wait_seconds")


REQUEST_WAITS_SQL = f"""{_LATEST_SQL}, {REQUESTS_VALID},
asked AS (SELECT DISTINCT request_id, requested_at, lon, lat FROM requests_valid)
SELECT r.request_id, count(t.trip_id) AS n_pickups,
       min(epoch_us(t.pickup_ts) - epoch_us(r.requested_at)) / 1e6 AS wait_seconds
FROM asked r LEFT JOIN latest t
  ON t.point_ok AND t.time_ok AND t.pickup_ts BETWEEN r.requested_at AND r.requested_at + INTERVAL 600 SECOND
 AND sqrt((r.lon - t.lon) * (r.lon - t.lon) + (r.lat - t.lat) * (r.lat - t.lat)) <= 0.01
GROUP BY r.request_id
"""

#: Requests in one square from which they are spread over several tasks.
HOT_SQUARE_ROWS = 100_000


def nearest_landmarks(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` landmarks nearest to each ride request, as places to meet, however far they are."""
    requests = valid_requests(spark, data_dir).select("request_id", "lon", "lat").dropDuplicates(["request_id"])
    landmarks = valid_landmarks(spark, data_dir).select("point_id", "lon", "lat").dropDuplicates(["point_id"])
    return nearest_join(requests, landmarks, k, "point_id", hot_key_rows=HOT_SQUARE_ROWS).select(
        "request_id", "rank", "point_id", "dist")


NEAREST_LANDMARKS_SQL = f"""
WITH {REQUESTS_VALID}, {LANDMARKS_VALID},
requests AS (SELECT request_id, any_value(lon) AS lon, any_value(lat) AS lat FROM requests_valid GROUP BY request_id),
places AS (SELECT point_id, any_value(lon) AS lon, any_value(lat) AS lat FROM landmarks_valid GROUP BY point_id)
SELECT r.request_id, row_number() OVER (PARTITION BY r.request_id ORDER BY
         sqrt((r.lon - p.lon) * (r.lon - p.lon) + (r.lat - p.lat) * (r.lat - p.lat)), p.point_id) AS rank,
       p.point_id, sqrt((r.lon - p.lon) * (r.lon - p.lon) + (r.lat - p.lat) * (r.lat - p.lat)) AS dist
FROM requests r CROSS JOIN places p
QUALIFY rank <= 3
"""
