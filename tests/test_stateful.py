"""Restartable jobs: streams stopped and started again, and the delivery merge."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from geospot.operators.versions import latest_by_key
from geospot.plans import trips
from geospot.sources.tables import  read_table
from tests.conftest import canon


def _stage(df, folder, key, values):
    for v in values:
        df.where(F.col(key) == v).coalesce(1).write.mode("append").parquet(
            f"{folder}/delivery={v}")


def test_upsert_resumes_and_is_idempotent(spark, small_dir, tmp_path):
    target = str(tmp_path / "target")
    raw = read_table(spark, small_dir, "taxi_trips")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    from geospot.operators.versions import upsert_deliveries

    # Stop after the first delivery, then resume; then run once more.
    upsert_deliveries(spark, raw, target, "trip_id", "loaded_at", "source_file", files[:1])
    first = upsert_deliveries(spark, raw, target, "trip_id", "loaded_at", "source_file")
    again = upsert_deliveries(spark, raw, target, "trip_id", "loaded_at", "source_file")
    expected = trips.trip_latest_versions(spark, small_dir).collect()
    cols = trips.TRIP_COLUMNS_KEPT
    assert canon(first.select(*cols).collect()) == canon(expected)
    assert canon(again.select(*cols).collect()) == canon(expected)
    applied = spark.read.parquet(f"{target}/applied").collect()
    assert sorted(r["delivery"] for r in applied) == files
    # The first delivery alone, then all others together.
    assert {r["part"] for r in applied} == {1, 2}


def _deliver(spark, folder, n, rows, schema, table_schema):
    """Write made-up rows as one delivery; columns that they lack are null."""
    df = spark.createDataFrame(rows, schema)
    df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in table_schema)).coalesce(1).write.parquet(f"{folder}/delivery={n}")
