"""Hot-cell jobs over taxi pickups: cube, moments, neighbourhoods, scores and ranks.

Every job reads ``taxi_trips``, keeps rows whose pickup point *and* time are valid
(repeats count), bins them on a grid (0.01 degrees and day of month by default) and
works on the sparse cube of occupied cells.  See ``geospot.operators.hotcells``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geospot.functions.timeparse import parse_pickup_time
from geospot.grid import DAY_OF_YEAR_GRID, DEFAULT_GRID, FINE_GRID, Grid
from geospot.operators import approx, clusters, demand, significance, trends
from geospot.operators import hotcells as hc
from geospot.operators.versions import latest_by_key
from geospot.plans.oracle_sql import TRIPS_PARSED, project_scores_sql, trip_cube_sql
from geospot.plans.trips import valid_pickups
from geospot.session import job_dir
from geospot.sources import loaders
from geospot.sources.csv_io import write_report
from geospot.sources.tables import read_table, table_path

N_DEFAULT = DEFAULT_GRID.n_cells


def trip_cells(spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Valid pickups with their cell ``x, y, z`` and ``in_grid``."""
    return hc.assign_cells(valid_pickups(spark, data_dir), grid)


def trip_cube(spark: SparkSession, data_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return hc.cell_counts(trip_cells(spark, data_dir, grid), grid)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with a valid pickup point and time, binned: ``trip_id, x, y, z, in_grid``."""
    return trip_cells(spark, data_dir).select("trip_id", "x", "y", "z", "in_grid")


ASSIGN_CELLS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}
SELECT trip_id, x, y, z,
       x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31 AS in_grid
FROM cells
"""


def clip_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips whose cell is inside the study grid, with coordinates and cell."""
    return hc.clip_to_grid(trip_cells(spark, data_dir)).select(
        "trip_id", "pickup_ts", "lon", "lat", "x", "y", "z"
    )


CLIP_TO_GRID_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}
SELECT trip_id, pickup_ts, lon, lat, x, y, z FROM clipped
"""


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse space-time cube: ``x, y, z, n`` per occupied in-grid cell."""
    return trip_cube(spark, data_dir)


CELL_COUNTS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}
SELECT x, y, z, n FROM cube
"""


def grid_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``sum_n, sum_sq, n_cells, mean, stddev`` over all grid cells."""
    return hc.grid_moments(trip_cube(spark, data_dir))


GRID_MOMENTS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}
SELECT sum_n, sum_sq, n_cells, mean, stddev FROM moments
"""


def neighborhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupied cell: occupied cells in its 3 x 3 x 3 block and their summed count."""
    return hc.neighborhood_sums(trip_cube(spark, data_dir)).select(
        "x", "y", "z", "n_neighbors", "neighbor_sum"
    )


NEIGHBORHOOD_SUMS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}
SELECT x, y, z, n_neighbors, neighbor_sum FROM nb
"""


def cell_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of occupied cells at most one step apart on every axis."""
    return hc.cell_neighbors(trip_cube(spark, data_dir))


CELL_NEIGHBORS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}
SELECT a.x, a.y, a.z, b.x AS nx, b.y AS ny, b.z AS nz, b.n
FROM cube a JOIN cube b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
"""


def hot_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occupied cell with count, neighbourhood figures and the project's score."""
    return hc.score_cells(trip_cube(spark, data_dir))


HOT_CELL_SCORES_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}
SELECT x, y, z, n, n_neighbors, neighbor_sum, g_score FROM scored
"""


def rank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All occupied cells with a consecutive rank by the project's score."""
    scored = hc.score_cells(trip_cube(spark, data_dir))
    return hc.rank_cells(scored).select("x", "y", "z", "rank")


RANK_CELLS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}
SELECT x, y, z, row_number() OVER (ORDER BY g_score DESC NULLS LAST, x, y, z) AS rank FROM scored
"""


def _hot_cells(cells: DataFrame, grid: Grid, k: int) -> DataFrame:
    scored = hc.score_cells(hc.cell_counts(cells, grid), grid)
    return hc.top_cells(scored, k)


def hot_cell_analysis(spark: SparkSession, data_dir: str, k: int = 50,
                      out_dir: str | None = None) -> DataFrame:
    """The ``k`` hottest cells by the project's score, hottest first: ``x, y, z``.

    Writes them as one headerless CSV file in rank order to ``out_dir`` (default: a
    folder under ``spark.checkpoint.dir``, overwritten) and returns the written rows.
    """
    out_dir = out_dir or job_dir(spark, "hot_cell_analysis", table_path(data_dir, "taxi_trips"))
    top = _hot_cells(trip_cells(spark, data_dir), DEFAULT_GRID, k).select("x", "y", "z", "g_score")
    return write_report(top, out_dir, "x BIGINT, y BIGINT, z BIGINT", hc.score_order(),
                        drop=["g_score"])


HOT_CELL_ANALYSIS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}
SELECT x, y, z FROM scored ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50
"""


def hot_cells_standard(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` hottest in-grid cells by the published Gi* statistic, with the score."""
    scored = hc.standard_scores(trip_cube(spark, data_dir))
    return hc.top_cells(scored, k).select("x", "y", "z", "g_score")


_STANDARD = f"""
bs AS (
  SELECT g.x, g.y, g.z, coalesce(c.n, 0) AS n,
         CAST((least(g.x + 1, -7370) - greatest(g.x - 1, -7450) + 1)
            * (least(g.y + 1, 4090) - greatest(g.y - 1, 4050) + 1)
            * (least(g.z + 1, 31) - greatest(g.z - 1, 1) + 1) AS BIGINT) AS n_block_cells,
         (SELECT CAST(sum(b.n) AS BIGINT) FROM cube b
           WHERE abs(b.x - g.x) <= 1 AND abs(b.y - g.y) <= 1 AND abs(b.z - g.z) <= 1) AS block_sum
  FROM (SELECT DISTINCT x + dx AS x, y + dy AS y, z + dz AS z
        FROM cube, range(-1, 2) t1(dx), range(-1, 2) t2(dy), range(-1, 2) t3(dz)) g
  LEFT JOIN cube c ON c.x = g.x AND c.y = g.y AND c.z = g.z
  WHERE g.x BETWEEN -7450 AND -7370 AND g.y BETWEEN 4050 AND 4090 AND g.z BETWEEN 1 AND 31
),
std AS (
  SELECT bs.*, CASE WHEN m.stddev = 0 THEN NULL ELSE
     (CAST(block_sum AS DOUBLE) - m.mean * n_block_cells)
     / (m.stddev * sqrt((m.n_cells * n_block_cells - n_block_cells * n_block_cells) / (m.n_cells - 1)))
   END AS g_score
  FROM bs CROSS JOIN moments m
)"""

HOT_CELLS_STANDARD_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}, {_STANDARD}
SELECT x, y, z, g_score FROM std ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50
"""


def hot_cell_standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gi* for every in-grid cell with an occupied cell in its block."""
    return hc.standard_scores(trip_cube(spark, data_dir))


HOT_CELL_STANDARD_SCORES_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}, {_STANDARD}
SELECT x, y, z, n, n_block_cells, block_sum, g_score FROM std
"""


def hot_cell_rank_comparison(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Cells in either top ``k``: rank under the project's score and under Gi*."""
    cube = trip_cube(spark, data_dir).checkpoint()
    project = hc.rank_top_cells(hc.top_cells(hc.score_cells(cube), k)).select(
        "x", "y", "z", F.col("rank").cast("int").alias("rank_project")
    )
    standard = hc.rank_top_cells(hc.top_cells(hc.standard_scores(cube), k)).select(
        "x", "y", "z", F.col("rank").cast("int").alias("rank_standard")
    )
    return project.join(standard, ["x", "y", "z"], "full_outer")


HOT_CELL_RANK_COMPARISON_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}, {_STANDARD},
p AS (SELECT x, y, z, CAST(row_number() OVER (ORDER BY g_score DESC NULLS LAST, x, y, z) AS INT) AS rank_project
      FROM scored QUALIFY rank_project <= 50),
s AS (SELECT x, y, z, CAST(row_number() OVER (ORDER BY g_score DESC NULLS LAST, x, y, z) AS INT) AS rank_standard
      FROM std QUALIFY rank_standard <= 50)
SELECT coalesce(p.x, s.x) AS x, coalesce(p.y, s.y) AS y, coalesce(p.z, s.z) AS z, rank_project, rank_standard
FROM p FULL OUTER JOIN s ON p.x = s.x AND p.y = s.y AND p.z = s.z
"""


def hot_cells_per_month(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Hot-cell analysis run separately for each calendar month: top ``k`` per month."""
    cells = trip_cells(spark, data_dir).withColumn(
        "month", F.date_format("pickup_ts", "yyyy-MM")
    )
    counts = hc.cell_counts(cells, DEFAULT_GRID, ["month"])
    scored = hc.score_cells(counts, DEFAULT_GRID, ["month"])
    return hc.top_cells_per_group(scored, ["month"], k).select(
        "month", F.col("rank").cast("int").alias("rank"), "x", "y", "z"
    )


HOT_CELLS_PER_MONTH_SQL = f"""
WITH {TRIPS_PARSED},
months AS (SELECT *, strftime(pickup_ts, '%Y-%m') AS month FROM trips_parsed),
{trip_cube_sql(source="months", extra="month")}, {project_scores_sql(N_DEFAULT, extra="month")}
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY g_score DESC NULLS LAST, x, y, z) AS INT) AS rank,
       x, y, z
FROM scored QUALIFY rank <= 50
"""


def hot_cells_per_month_standard(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Per calendar month, the ``k`` hottest in-grid cells by the published Gi*.

    Each month is analysed alone on the default grid (moments over that month's
    cells); ``month, rank, x, y, z, g_score``, ties by x, y, z, null scores last.
    """
    cells = trip_cells(spark, data_dir).withColumn(
        "month", F.date_format("pickup_ts", "yyyy-MM")
    )
    counts = hc.cell_counts(cells, DEFAULT_GRID, ["month"])
    scored = hc.standard_scores(counts, DEFAULT_GRID, ["month"])
    return hc.top_cells_per_group(scored, ["month"], k).select(
        "month", F.col("rank").cast("int").alias("rank"), "x", "y", "z", "g_score"
    )


HOT_CELLS_PER_MONTH_STANDARD_SQL = f"""
WITH {TRIPS_PARSED},
months AS (SELECT *, strftime(pickup_ts, '%Y-%m') AS month FROM trips_parsed),
{trip_cube_sql(source="months", extra="month")}, {project_scores_sql(N_DEFAULT, extra="month")},
targets AS (
  SELECT DISTINCT month, x + dx AS x, y + dy AS y, z + dz AS z
  FROM cube, range(-1, 2) t1(dx), range(-1, 2) t2(dy), range(-1, 2) t3(dz)
),
bs AS (
  SELECT g.month, g.x, g.y, g.z,
         CAST((least(g.x + 1, -7370) - greatest(g.x - 1, -7450) + 1)
            * (least(g.y + 1, 4090) - greatest(g.y - 1, 4050) + 1)
            * (least(g.z + 1, 31) - greatest(g.z - 1, 1) + 1) AS BIGINT) AS w,
         CAST(sum(b.n) AS BIGINT) AS sigma
  FROM targets g JOIN cube b
    ON b.month = g.month AND abs(b.x - g.x) <= 1 AND abs(b.y - g.y) <= 1 AND abs(b.z - g.z) <= 1
  WHERE g.x BETWEEN -7450 AND -7370 AND g.y BETWEEN 4050 AND 4090 AND g.z BETWEEN 1 AND 31
  GROUP BY ALL
),
std AS (
  SELECT bs.month, bs.x, bs.y, bs.z, CASE WHEN m.stddev = 0 THEN NULL ELSE
     (CAST(sigma AS DOUBLE) - m.mean * w) / (m.stddev * sqrt((m.n_cells * w - w * w) / (m.n_cells - 1)))
   END AS g_score
  FROM bs JOIN moments m ON m.month = bs.month
)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY g_score DESC NULLS LAST, x, y, z) AS INT) AS rank,
       x, y, z, g_score
FROM std QUALIFY rank <= 50
"""


def dropoff_hot_cells(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` hottest (lon, lat, day) cells of taxi drop-offs by the project's score.

    The same analysis as ``hot_cell_analysis`` on the other end of each trip: rows
    whose drop-off point and drop-off time are valid by the pickup rules.
    """
    trips = read_table(spark, data_dir, "taxi_trips").select("dropoff_point", "dropoff_time")
    parsed = loaders.parse_once(
        loaders.with_point(trips, "dropoff_point"),
        {"dropoff_ts": parse_pickup_time(F.col("dropoff_time"))},
    )
    valid = parsed.where(F.col("point_ok") & F.col("dropoff_ts").isNotNull())
    cells = hc.assign_cells(valid, DEFAULT_GRID, ts="dropoff_ts")
    return _hot_cells(cells, DEFAULT_GRID, k).select("x", "y", "z")


DROPOFF_HOT_CELLS_SQL = f"""
WITH {TRIPS_PARSED.replace("pickup_point", "dropoff_point").replace("pickup_time", "dropoff_time")},
{trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}
SELECT x, y, z FROM scored ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50
"""


def hot_cell_scores_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occupied cell of each calendar month with its count, neighbourhood figures
    and the project's score, each month analysed alone on the default grid."""
    cells = trip_cells(spark, data_dir).withColumn(
        "month", F.date_format("pickup_ts", "yyyy-MM")
    )
    counts = hc.cell_counts(cells, DEFAULT_GRID, ["month"])
    return hc.score_cells(counts, DEFAULT_GRID, ["month"])


HOT_CELL_SCORES_PER_MONTH_SQL = f"""
WITH {TRIPS_PARSED},
months AS (SELECT *, strftime(pickup_ts, '%Y-%m') AS month FROM trips_parsed),
{trip_cube_sql(source="months", extra="month")}, {project_scores_sql(N_DEFAULT, extra="month")}
SELECT month, x, y, z, n, n_neighbors, neighbor_sum, g_score FROM scored
"""


def hot_cells_day_of_year(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Hot cells with day of year as the time step (z in [1, 366])."""
    grid = DAY_OF_YEAR_GRID
    return _hot_cells(trip_cells(spark, data_dir, grid), grid, k).select("x", "y", "z", "g_score")


HOT_CELLS_DAY_OF_YEAR_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql(zr=(1, 366), z_expr="dayofyear(pickup_ts)")},
{project_scores_sql(DAY_OF_YEAR_GRID.n_cells)}
SELECT x, y, z, g_score FROM scored ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50
"""


def hot_cells_custom_grid(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Hot cells on a finer 0.005-degree grid over the same area and days."""
    grid = FINE_GRID
    return _hot_cells(trip_cells(spark, data_dir, grid), grid, k).select("x", "y", "z", "g_score")


HOT_CELLS_CUSTOM_GRID_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql(step="0.005", xr=(-14900, -14740), yr=(8100, 8180))},
{project_scores_sql(FINE_GRID.n_cells)}
SELECT x, y, z, g_score FROM scored ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50
"""


def hot_cells_latest_trips(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Hot cells over the current trip state: repeats and superseded re-sends removed."""
    # Only the pickup fields travel through the shuffle, not whole trip rows.
    trips = read_table(spark, data_dir, "taxi_trips").select(
        "trip_id", "loaded_at", "pickup_point", "pickup_time"
    )
    current = latest_by_key(trips, "trip_id", "loaded_at")
    pickups = loaders.parse_taxi_trips(current, reasons=False).where(F.col("point_ok") & F.col("time_ok"))
    cells = hc.assign_cells(pickups, DEFAULT_GRID)
    return _hot_cells(cells, DEFAULT_GRID, k).select("x", "y", "z")


HOT_CELLS_LATEST_TRIPS_SQL = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM taxi_trips)
  WHERE rn = 1
),
{TRIPS_PARSED.replace("FROM taxi_trips", "FROM latest")}, {trip_cube_sql()}, {project_scores_sql(N_DEFAULT)}
SELECT x, y, z FROM scored ORDER BY g_score DESC NULLS LAST, x, y, z LIMIT 50
"""


def trip_cell_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per in-area cell and calendar date: ``x, y, pickup_date, n``."""
    g = DEFAULT_GRID
    cells = trip_cells(spark, data_dir).where(
        F.col("x").between(g.x_min, g.x_max) & F.col("y").between(g.y_min, g.y_max)
    )
    return cells.groupBy("x", "y", F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("n")
    )


TRIP_CELL_DAILY_SERIES_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()}
SELECT x, y, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS n
FROM cells WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090
GROUP BY ALL
"""


def significant_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cells that are hot beyond chance, although every cell of the grid is tested."""
    scored = hc.standard_scores(trip_cube(spark, data_dir)).checkpoint()
    return significance.significant_cells(scored, N_DEFAULT).select("x", "y", "z", "n", "g_score")


def hot_cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outline of each hot area on each day, in hundredths of a degree."""
    return significance.cluster_outlines(significant_hot_cells(spark, data_dir).select("x", "y", "z"))


def hot_cell_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each place of the study area grows into a hot spot or fades over all dates."""
    daily = trip_cell_daily_series(spark, data_dir).checkpoint()
    # Dates with pickups are numbered from 1; a short list, one row for each date.
    dates = daily.select("pickup_date").distinct().withColumn(
        "z", F.row_number().over(Window.orderBy("pickup_date")).cast("bigint"))
    n_dates = dates.count()
    grid = replace(DEFAULT_GRID, z_min=1, z_max=max(n_dates, 1))
    return trends.hot_spot_trends(daily.join(F.broadcast(dates), "pickup_date").select("x", "y", "z", "n"), grid)


HOT_CELL_TRENDS_SQL = f"""
WITH {TRIPS_PARSED}, {trip_cube_sql()},
daily AS (
  SELECT x, y, CAST(pickup_ts AS DATE) AS day, count(*) AS n
  FROM cells WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 GROUP BY ALL
),
dates AS (SELECT day, row_number() OVER (ORDER BY day) AS z FROM (SELECT DISTINCT day FROM daily)),
size AS (SELECT count(*) AS d, 81 * 41 * count(*) AS cells FROM dates),
m AS (
  SELECT any_value(d) AS d, any_value(cells) AS cells, sum(n) / any_value(cells) AS mean,
         sqrt(sum(n * n) / any_value(cells) - (sum(n) / any_value(cells)) * (sum(n) / any_value(cells))) AS s
  FROM daily CROSS JOIN size
),
places AS (SELECT DISTINCT x, y FROM daily),
-- Every day of every place, with the pickups and the number of cells of its block.
blocks AS (
  SELECT p.x, p.y, t.z, coalesce(sum(c.n), 0) AS total,
         (least(p.x + 1, -7370) - greatest(p.x - 1, -7450) + 1) * (least(p.y + 1, 4090) - greatest(p.y - 1, 4050) + 1)
         * (least(t.z + 1, any_value(size.d)) - greatest(t.z - 1, 1) + 1) AS w
  FROM places p CROSS JOIN dates t CROSS JOIN size
  LEFT JOIN (SELECT x, y, z, n FROM daily JOIN dates USING (day)) c
    ON abs(c.x - p.x) <= 1 AND abs(c.y - p.y) <= 1 AND abs(c.z - t.z) <= 1
  GROUP BY p.x, p.y, t.z
),
scored AS (
  SELECT x, y, z, CASE WHEN s = 0 THEN 0 ELSE
    (CAST(total AS DOUBLE) - mean * w) / (s * sqrt((cells * w - w * w) / (cells - 1))) END AS g
  FROM blocks CROSS JOIN m
),
pairs AS (
  SELECT a.x, a.y, CAST(sum(sign(b.g - a.g)) AS BIGINT) AS trend_s
  FROM scored a JOIN scored b ON a.x = b.x AND a.y = b.y AND a.z < b.z GROUP BY ALL
),
ties AS (
  SELECT x, y, sum(t * (t - 1) * (2 * t + 5)) AS ties FROM (SELECT x, y, g, count(*) AS t FROM scored GROUP BY ALL)
  GROUP BY ALL
),
hot AS (SELECT x, y, count(*) FILTER (WHERE g > 1.96) AS n_hot_days FROM scored GROUP BY ALL),
result AS (
  SELECT x, y, n_hot_days, coalesce(trend_s, 0) AS trend_s, (d * (d - 1) * (2 * d + 5) - ties) / 18 AS v
  FROM hot JOIN ties USING (x, y) LEFT JOIN pairs USING (x, y) CROSS JOIN m
)
SELECT x, y, n_hot_days, trend_s, CASE WHEN v > 0 THEN (trend_s - sign(trend_s)) / sqrt(v) END AS trend_z FROM result
"""


def hot_cell_clusters(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """The ``k`` best-ranked cells grouped into clusters of touching cells.

    ``cluster`` is the smallest rank in the cell's cluster and ``cluster_size`` the
    number of selected cells in it.
    """
    scored = hc.score_cells(trip_cube(spark, data_dir))
    top = hc.rank_top_cells(hc.top_cells(scored, k)).select("x", "y", "z", "rank")
    return clusters.touching_clusters(top.checkpoint(), "rank")


HOT_CELL_CLUSTERS_SQL = f"""
WITH RECURSIVE {TRIPS_PARSED.strip()}, {trip_cube_sql().strip()}, {project_scores_sql(N_DEFAULT).strip()},
top AS (SELECT x, y, z, row_number() OVER (ORDER BY g_score DESC NULLS LAST, x, y, z) AS rank
        FROM scored QUALIFY rank <= 500),
edges AS (SELECT a.rank AS src, b.rank AS dst FROM top a JOIN top b
          ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1),
reach(src, dst) AS (SELECT src, dst FROM edges
                    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS rank, min(dst) AS cluster FROM reach GROUP BY src)
SELECT t.x, t.y, t.z, t.rank, c.cluster, count(*) OVER (PARTITION BY c.cluster) AS cluster_size
FROM top t JOIN comp c USING (rank)
"""


def approx_distinct_cells_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct 0.01-degree pickup cells per calendar date (no clipping)."""
    cells = trip_cells(spark, data_dir).withColumn("pickup_date", F.to_date("pickup_ts"))
    est = approx.distinct_per_group(cells, ["pickup_date"], F.struct("x", "y"), rsd)
    return est.select("pickup_date", F.col("estimate").alias("est_cells"))


def approx_cell_count_quantiles(spark: SparkSession, data_dir: str,
                                levels: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of pickup counts over occupied cells: ``q, n_q``."""
    q = approx.quantiles(trip_cube(spark, data_dir), "n", levels)
    return q.select("q", F.col("value").cast("bigint").alias("n_q"))


def pickup_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """``k`` centres summarising where pickups in the study area concentrate, with their sizes."""
    trips = read_table(spark, data_dir, "taxi_trips")
    points = loaders.with_point(trips, "pickup_point").where(F.col("point_ok"))
    # Points such as (0, 0) or with swapped coordinates would take centres of their own.
    points = points.where(
        DEFAULT_GRID.cell_x(F.col("lon")).between(DEFAULT_GRID.x_min, DEFAULT_GRID.x_max)
        & DEFAULT_GRID.cell_y(F.col("lat")).between(DEFAULT_GRID.y_min, DEFAULT_GRID.y_max)
    )
    return demand.kmeans_centres(points, k)


def cell_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted pickups per 0.01-degree cell for the day after the last pickup date."""
    series = trip_cell_daily_series(spark, data_dir).withColumnRenamed("pickup_date", "day").checkpoint()
    return demand.forecast_next_day(series, ["x", "y"])
