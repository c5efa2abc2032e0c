"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema keeps the job independent of footer inference and
fails fast when a delivery changes shape.  Only the columns a job selects are read:
Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAXI_TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("dropoff_time", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_point", T.StringType()),
        T.StructField("dropoff_point", T.StringType()),
        T.StructField("rate_code", T.IntegerType()),
        T.StructField("store_and_forward", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("extra", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RIDE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("point", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

LANDMARKS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("point", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

POSTAL_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("rectangle", T.StringType()),
    ]
)

TAXI_ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("rectangle", T.StringType()),
    ]
)

TASK_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "taxi_trips": TAXI_TRIPS_SCHEMA,
    "ride_requests": RIDE_REQUESTS_SCHEMA,
    "landmarks": LANDMARKS_SCHEMA,
    "postal_areas": POSTAL_AREAS_SCHEMA,
    "taxi_zones": TAXI_ZONES_SCHEMA,
    "task_requests": TASK_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as Parquet, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
