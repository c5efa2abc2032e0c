"""Trip jobs: typed load with quarantine, validation report and current trip state.

Each job takes the Spark session and the folder holding the raw tables as Parquet
(``taxi_trips.parquet`` and friends) and returns a DataFrame.  A plain DuckDB
statement that computes the same rows sits beside each job with an exact answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.operators import versions
from geospot.plans.oracle_sql import TRIPS_PARSED
from geospot.session import job_dir
from geospot.sources import loaders
from geospot.sources.tables import read_table, table_path


def parsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row with pickup point and time parsed and judged separately."""
    return loaders.parse_taxi_trips(read_table(spark, data_dir, "taxi_trips"), reasons=False)


def valid_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows whose pickup point and pickup time are both valid."""
    return parsed_trips(spark, data_dir).where(F.col("point_ok") & F.col("time_ok"))


def load_taxi_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed trip table, every row kept, with quarantine of rows with a bad pickup.

    Writes the typed rows, then from them the quarantine (with a reason), to
    ``out_dir`` (default: a folder under ``spark.checkpoint.dir``) and returns the
    typed table read back.  Rows with a bad point or time are in both outputs: the
    typed table keeps every row with ``point_ok``/``time_ok`` flags.
    """
    out_dir = out_dir or job_dir(spark, "load_taxi_trips", table_path(data_dir, "taxi_trips"))
    parsed = loaders.parse_taxi_trips(read_table(spark, data_dir, "taxi_trips"))
    typed_cols = loaders.TRIP_COLUMNS
    (
        parsed.select(*typed_cols, "pickup_point", "pickup_time", "reason")
        .write.mode("overwrite")
        .parquet(f"{out_dir}/all")
    )
    table = spark.read.parquet(f"{out_dir}/all")
    quarantine = table.where(F.col("reason").isNotNull()).select(
        "trip_id", "loaded_at", "source_file", "pickup_point", "pickup_time", "reason"
    )
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return table.select(*typed_cols)


LOAD_TAXI_TRIPS_SQL = f"""
WITH {TRIPS_PARSED}
SELECT trip_id, loaded_at, source_file, pickup_ts, lon, lat, point_ok, time_ok FROM trips_parsed
"""


def trip_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows, rows with a bad pickup point, bad time, or both."""
    trips = parsed_trips(spark, data_dir)
    bad_point = ~F.col("point_ok")
    bad_time = ~F.col("time_ok")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad_point).alias("n_bad_point"),
        F.count_if(bad_time).alias("n_bad_time"),
        F.count_if(bad_point & bad_time).alias("n_bad_both"),
    )


TRIP_VALIDATION_REPORT_SQL = f"""
WITH {TRIPS_PARSED}
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT point_ok) AS n_bad_point,
       count(*) FILTER (WHERE NOT time_ok) AS n_bad_time,
       count(*) FILTER (WHERE NOT point_ok AND NOT time_ok) AS n_bad_both
FROM trips_parsed GROUP BY source_file
"""

TRIP_COLUMNS_KEPT = [
    "trip_id", "pickup_time", "pickup_point", "fare_amount", "total_amount", "source_file",
    "loaded_at",
]


def trip_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip_id: its latest load, exact repeats collapsed, nothing parsed."""
    trips = read_table(spark, data_dir, "taxi_trips").select(*TRIP_COLUMNS_KEPT)
    return versions.latest_by_key(trips, "trip_id", "loaded_at").select(*TRIP_COLUMNS_KEPT)


def incremental_trip_upsert(spark: SparkSession, data_dir: str,
                            target_dir: str | None = None) -> DataFrame:
    """Merge trip deliveries file by file into a table keyed by trip_id (latest load
    wins), restartably; returns the final table.  See ``versions.upsert_deliveries``."""
    target_dir = target_dir or job_dir(spark, "incremental_trip_upsert",
                                       table_path(data_dir, "taxi_trips"))
    trips = read_table(spark, data_dir, "taxi_trips")
    final = versions.upsert_deliveries(spark, trips, target_dir, "trip_id", "loaded_at",
                                       "source_file")
    return final.select(*TRIP_COLUMNS_KEPT)


TRIP_LATEST_VERSIONS_SQL = """
SELECT trip_id, pickup_time, pickup_point, fare_amount, total_amount, source_file, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM taxi_trips)
WHERE rn = 1
"""
