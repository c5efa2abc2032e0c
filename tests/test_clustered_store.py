"""Trips stored by place and time: the same rows as a plain filter, from few row groups."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geospot.operators.clustered import lookup_clustered, write_clustered
from geospot.operators.filters import range_query

BOX = (-74.0, 40.74, -73.97, 40.77)
FIRST, LAST = dt.date(2009, 2, 9), dt.date(2009, 2, 15)


@pytest.fixture(scope="module")
def pickups(spark):
    """Made-up pickups over 40 by 40 cells and 90 days, with a few far off the map."""
    spread = spark.range(60_000).select(
        F.col("id").alias("trip_id"),
        F.when(F.col("id") % 5_000 == 0, F.lit(1e300)).otherwise(-74.2 + F.pmod(F.xxhash64("id"), F.lit(4_000)) / 1e4).alias("lon"),
        (40.55 + F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4_000)) / 1e4).alias("lat"),
        F.expr("TIMESTAMP_NTZ '2009-01-01 00:00:00' + make_dt_interval(0, 0, pmod(xxhash64(id, 2), 129600))").alias("pickup_ts"))
    return spread


def test_lookup_returns_all_rows_and_reads_few_row_groups(spark, pickups, tmp_path):
    folder = str(tmp_path / "store")
    write_clustered(pickups, folder, row_group_bytes=16_384)
    got = lookup_clustered(spark, folder, BOX, FIRST, LAST)
    want = range_query(pickups, BOX).where(F.to_date("pickup_ts").between(F.lit(FIRST), F.lit(LAST)))
    assert sorted(r["trip_id"] for r in got.collect()) == sorted(r["trip_id"] for r in want.collect())
    assert spark.read.parquet(folder).count() == 60_000

    read = total = 0
    bounds = {"lon": (BOX[0], BOX[2]), "lat": (BOX[1], BOX[3]), "pickup_date": (FIRST, LAST)}
    for path in glob.glob(f"{folder}/*.parquet"):
        footer = pq.ParquetFile(path).metadata
        for i in range(footer.num_row_groups):
            group = footer.row_group(i)
            stats = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
            total += group.num_rows
            if all(stats[c].min <= high and stats[c].max >= low for c, (low, high) in bounds.items()):
                read += group.num_rows
    assert read < total / 10


def test_conditions_reach_the_scan(spark, pickups, tmp_path, capsys):
    write_clustered(pickups.limit(10), str(tmp_path / "store"))
    lookup_clustered(spark, str(tmp_path / "store"), BOX, FIRST, LAST).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    for column in ("lon", "lat", "pickup_date"):
        assert f"GreaterThanOrEqual({column}" in pushed and f"LessThanOrEqual({column}" in pushed


def test_empty_store(spark, pickups, tmp_path):
    write_clustered(pickups.limit(0), str(tmp_path / "store"))
    assert lookup_clustered(spark, str(tmp_path / "store"), BOX, FIRST, LAST).count() == 0
