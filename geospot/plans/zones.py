"""Hot-zone jobs: taxi pickups (and ride requests) counted per zone rectangle.

A zone is identified by its exact rectangle text.  Pickup times are ignored unless
the job splits counts by date, hour or month; then the time must be valid too.
"""

from __future__ import annotations

import datetime as dt
import uuid
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geospot.operators import filters, zones
from geospot.operators.clustered import lookup_clustered, write_clustered
from geospot.operators.squares import demand_squares
from geospot.operators.stands import dense_groups
from geospot.plans.oracle_sql import REQUESTS_VALID, TRIPS_PARSED, rectangles_valid
from geospot.plans.trips import parsed_trips
from geospot.session import job_dir, shared_dir
from geospot.sources import loaders
from geospot.sources.csv_io import write_report
from geospot.sources.tables import read_table, table_path


def _pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a valid pickup point; the time is neither read nor parsed."""
    trips = read_table(spark, data_dir, "taxi_trips")
    return loaders.with_point(trips, "pickup_point").where(F.col("point_ok"))


def _timed_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_trips(spark, data_dir).where(F.col("point_ok") & F.col("time_ok"))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


_ZONE_PAIRS = f"""
WITH {TRIPS_PARSED}, {rectangles_valid("taxi_zones", "zones")},
pairs AS (
  SELECT z.rectangle, t.pickup_ts FROM zones z JOIN trips_parsed t
    ON t.point_ok AND t.lon BETWEEN z.xmin AND z.xmax AND t.lat BETWEEN z.ymin AND z.ymax
)"""


def hot_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone text with at least one pickup, sorted by the text as bytes."""
    return zones.zone_counts(_zones(spark, data_dir), _pickup_points(spark, data_dir)).orderBy(
        "rectangle"
    )


def hot_zone_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hot zones written as one headerless CSV file (rectangle quoted) in text order.

    Overwrites ``out_dir`` (default: a folder under ``spark.checkpoint.dir``) and
    returns the written rows: ``rectangle, n_points``.
    """
    out_dir = out_dir or job_dir(spark, "hot_zone_analysis", table_path(data_dir, "taxi_trips"),
                                 table_path(data_dir, "taxi_zones"))
    # The single output file is sorted by the writer; no global sort before it.
    counts = zones.zone_counts(_zones(spark, data_dir), _pickup_points(spark, data_dir))
    return write_report(counts, out_dir, "rectangle STRING, n_points BIGINT", ["rectangle"])


HOT_ZONE_ANALYSIS_SQL = f"""{_ZONE_PAIRS}
SELECT rectangle, count(*) AS n_points FROM pairs GROUP BY rectangle ORDER BY rectangle
"""


def hot_zones_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid zone text with its pickup count, zero included."""
    return zones.zone_counts_all(
        _zones(spark, data_dir), _pickup_points(spark, data_dir)
    ).orderBy("rectangle")


HOT_ZONES_ALL_SQL = f"""{_ZONE_PAIRS},
texts AS (SELECT DISTINCT rectangle FROM zones),
counts AS (SELECT rectangle, count(*) AS n_points FROM pairs GROUP BY rectangle)
SELECT t.rectangle, coalesce(c.n_points, 0) AS n_points
FROM texts t LEFT JOIN counts c USING (rectangle) ORDER BY t.rectangle
"""


def hot_zones_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone text and pickup date."""
    pts = _timed_pickups(spark, data_dir).withColumn("pickup_date", F.to_date("pickup_ts"))
    return zones.zone_counts(_zones(spark, data_dir), pts, ["pickup_date"])


HOT_ZONES_BY_DAY_SQL = f"""{_ZONE_PAIRS}
SELECT rectangle, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS n_points
FROM pairs WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""


def hot_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone text and hour of day (0 to 23) over the whole span."""
    pts = _timed_pickups(spark, data_dir).withColumn("hour", F.hour("pickup_ts").cast("int"))
    return zones.zone_counts(_zones(spark, data_dir), pts, ["hour"])


HOT_ZONES_BY_HOUR_SQL = f"""{_ZONE_PAIRS}
SELECT rectangle, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS n_points
FROM pairs WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""


def hot_zones_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone text and month (``yyyy-MM``), ordered by text then month."""
    pts = _timed_pickups(spark, data_dir).withColumn(
        "month", F.date_format("pickup_ts", "yyyy-MM")
    )
    return zones.zone_counts(_zones(spark, data_dir), pts, ["month"]).orderBy(
        "rectangle", "month"
    )


HOT_ZONES_BY_MONTH_SQL = f"""{_ZONE_PAIRS}
SELECT rectangle, strftime(pickup_ts, '%Y-%m') AS month, count(*) AS n_points
FROM pairs WHERE pickup_ts IS NOT NULL GROUP BY ALL ORDER BY rectangle, month
"""


def top_hot_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` zone texts with the most pickups, ties by text, with rank from 1."""
    counts = zones.zone_counts(_zones(spark, data_dir), _pickup_points(spark, data_dir))
    order = [F.col("n_points").desc(), F.col("rectangle").asc()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "rectangle",
        "n_points",
    )


TOP_HOT_ZONES_SQL = f"""{_ZONE_PAIRS},
counts AS (SELECT rectangle, count(*) AS n_points FROM pairs GROUP BY rectangle)
SELECT CAST(row_number() OVER (ORDER BY n_points DESC, rectangle) AS INTEGER) AS rank, rectangle, n_points
FROM counts QUALIFY rank <= 10
"""


def sample_fraction_for(min_count: int, rel_error: float, failure: float, n_groups: int) -> float:
    """Bernoulli sampling rate that keeps every group count >= ``min_count`` within
    ``rel_error`` with probability ``1 - failure`` (normal bound, union over groups)."""
    z = NormalDist().inv_cdf(1 - failure / (2 * max(n_groups, 1)))
    p = 1.0 / (1.0 + (rel_error**2) * min_count / (z * z))
    return min(1.0, p)


def approx_hot_zone_counts(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 1000,
    rel_error: float = 0.02,
    failure: float = 0.01,
    seed: int | None = None,
) -> DataFrame:
    """Estimated pickups per zone text from a Bernoulli sample of the trips.

    The sampling rate is the smallest that keeps every zone whose exact count is at
    least ``min_count`` within ``rel_error`` with probability ``1 - failure``; the
    estimate is the sampled count divided by the rate.  Zones without a sampled
    pickup do not appear, so zones with no pickup never do.  Large ``min_count``
    (as on very large tables) gives small rates and a proportionally cheaper join.
    """
    texts = zones.zone_texts(_zones(spark, data_dir))
    n_texts = texts.count()
    p = sample_fraction_for(min_count, rel_error, failure, n_texts)
    trips = read_table(spark, data_dir, "taxi_trips")
    if p < 1.0:
        # Sample raw rows before parsing, so the parsing work shrinks with the rate.
        trips = trips.sample(withReplacement=False, fraction=p, seed=seed)
    pts = loaders.with_point(trips, "pickup_point").where(F.col("point_ok"))
    counts = zones.count_points_in(texts, pts, ["rectangle"], (), F.col("copies"))
    return counts.select("rectangle", (F.col("n_points") / F.lit(p)).alias("est_points"))


def range_query_trips(
    spark: SparkSession, data_dir: str, rectangle: str = "-74.0,40.74,-73.97,40.77"
) -> DataFrame:
    """Trip rows whose valid pickup lies inside or on the rectangle."""
    return filters.range_query(_pickup_points(spark, data_dir), rectangle).select(
        "trip_id", "loaded_at", "pickup_point", "lon", "lat"
    )


RANGE_QUERY_TRIPS_SQL = f"""
WITH {TRIPS_PARSED}
SELECT trip_id, loaded_at, pickup_point, lon, lat FROM trips_parsed
WHERE point_ok AND lon BETWEEN -74.0 AND -73.97 AND lat BETWEEN 40.74 AND 40.77
"""


def range_query_clustered(
    spark: SparkSession, data_dir: str, rectangle: str = "-74.0,40.74,-73.97,40.77",
    first: dt.date = dt.date(2009, 2, 9), last: dt.date = dt.date(2009, 2, 15), store: str | None = None,
) -> DataFrame:
    """Pickups in a small area and period, from a store that keeps near trips together.

    Without a ``store`` written earlier, all valid trips are first stored in a new folder
    under ``spark.checkpoint.dir``.
    """
    if store is None:
        store = f"{shared_dir(spark)}/geospot/clustered-trips-{uuid.uuid4().hex}"
        write_clustered(_timed_pickups(spark, data_dir).select("trip_id", "loaded_at", "pickup_ts", "lon", "lat"), store)
    return lookup_clustered(spark, store, rectangle, first, last).select(
        "trip_id", "loaded_at", "pickup_ts", "lon", "lat")


RANGE_QUERY_CLUSTERED_SQL = f"""
WITH {TRIPS_PARSED}
SELECT trip_id, loaded_at, pickup_ts, lon, lat FROM trips_parsed
WHERE point_ok AND lon BETWEEN -74.0 AND -73.97 AND lat BETWEEN 40.74 AND 40.77
  AND pickup_ts >= TIMESTAMP '2009-02-09' AND pickup_ts < TIMESTAMP '2009-02-16'
"""


def distance_query_trips(
    spark: SparkSession, data_dir: str, center: str = "-73.985,40.755", distance: float = 0.01
) -> DataFrame:
    """Trip rows whose valid pickup lies within planar ``distance`` of ``center``."""
    return filters.distance_query(_pickup_points(spark, data_dir), center, distance).select(
        "trip_id", "loaded_at", "pickup_point", "lon", "lat", "dist"
    )


DISTANCE_QUERY_TRIPS_SQL = f"""
WITH {TRIPS_PARSED},
d AS (SELECT *, sqrt((lon - -73.985) * (lon - -73.985) + (lat - 40.755) * (lat - 40.755)) AS dist
      FROM trips_parsed WHERE point_ok)
SELECT trip_id, loaded_at, pickup_point, lon, lat, dist FROM d WHERE dist <= 0.01
"""


def ride_requests_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride requests inside each valid taxi zone row, by zone id, zero included."""
    requests = loaders.parse_ride_requests(read_table(spark, data_dir, "ride_requests"),
                                           reasons=False)
    rects = zones.valid_rectangles(_zones(spark, data_dir))
    counts = zones.counts_per_row(rects, requests.where(F.col("point_ok")), ["zone_id"])
    return counts.select("zone_id", F.col("n_points").alias("n_requests"))


RIDE_REQUESTS_PER_ZONE_SQL = f"""
WITH {REQUESTS_VALID}, {rectangles_valid("taxi_zones", "zones")}
SELECT z.zone_id, count(r.request_id) AS n_requests
FROM zones z LEFT JOIN requests_valid r
  ON r.lon BETWEEN z.xmin AND z.xmax AND r.lat BETWEEN z.ymin AND z.ymax
GROUP BY z.zone_id
"""


def equal_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city cut into squares for dispatch, each with at most about one percent of all pickups."""
    return demand_squares(_pickup_points(spark, data_dir), -74.5, 40.25, 1.0)


EQUAL_DEMAND_ZONES_SQL = f"""
WITH {TRIPS_PARSED},
inside AS (
  SELECT lon + 74.5 AS x, lat - 40.25 AS y FROM trips_parsed
  WHERE point_ok AND lon >= -74.5 AND lon < -73.5 AND lat >= 40.25 AND lat < 41.25
),
total AS (SELECT count(*) AS t FROM inside),
counts AS (
  SELECT level, CAST(floor(x * 2 ** level) AS BIGINT) AS x, CAST(floor(y * 2 ** level) AS BIGINT) AS y, count(*) AS n
  FROM inside CROSS JOIN generate_series(0, 12) AS l(level) GROUP BY ALL
),
split AS (SELECT level, x, y FROM counts CROSS JOIN total WHERE level < 12 AND n > t / 100),
squares AS (
  SELECT 0 AS level, 0 AS x, 0 AS y
  UNION ALL SELECT level + 1, 2 * x + dx, 2 * y + dy FROM split CROSS JOIN range(2) AS a(dx) CROSS JOIN range(2) AS b(dy)
)
SELECT -74.5 + x / 2 ** level AS xmin, 40.25 + y / 2 ** level AS ymin, -74.5 + (x + 1) / 2 ** level AS xmax,
       40.25 + (y + 1) / 2 ** level AS ymax, coalesce(n, 0) AS n
FROM (SELECT * FROM squares ANTI JOIN split USING (level, x, y)) LEFT JOIN counts USING (level, x, y)
"""


def taxi_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places in the city where cabs habitually pick people up, with the squares and pickups of each."""
    inside = F.col("lon").between(-74.5, -73.7) & F.col("lat").between(40.5, 40.9)
    return dense_groups(_pickup_points(spark, data_dir).where(inside))
