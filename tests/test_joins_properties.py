"""Grid-keyed joins equal brute-force joins on random inputs, and their plans never
compare all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geospot.functions.geometry import EARTH_RADIUS_KM
from geospot.operators import spatial_joins


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = math.radians(lat2 - lat1), math.radians(lon2 - lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def _random_points(rng, n, span=1.0, snap=None):
    pts = []
    for i in range(n):
        x, y = rng.uniform(-span, span), rng.uniform(-span, span)
        if snap and i % 5 == 0:  # some points on exact cell lines
            x, y = round(x / snap) * snap, round(y / snap) * snap
        pts.append((i, x, y))
    pts += pts[:3]  # repeated rows
    return pts


def _random_rects(rng, n, span=1.0):
    rects = []
    for i in range(n):
        x1, y1 = rng.uniform(-span, span), rng.uniform(-span, span)
        w = rng.choice([0.0, rng.uniform(0, 0.05), rng.uniform(0, 0.5), rng.uniform(0, 3)])
        h = rng.choice([0.0, rng.uniform(0, 0.05), rng.uniform(0, 0.5)])
        rects.append((i, min(x1, x1 + w), min(y1, y1 + h), max(x1, x1 + w), max(y1, y1 + h)))
    return rects


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket", [None, 0.01, 0.3])
def test_range_join_equals_cross_join(spark, seed, bucket):
    rng = random.Random(seed)
    pts = _random_points(rng, 300, snap=0.01)
    rects = _random_rects(rng, 40)
    pdf = spark.createDataFrame(pts, "pid INT, lon DOUBLE, lat DOUBLE")
    rdf = spark.createDataFrame(rects, "rid INT, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE")
    got = sorted((r["rid"], r["pid"]) for r in
                 spatial_joins.range_join(rdf, pdf, bucket=bucket).select("rid", "pid").collect())
    expected = sorted((r[0], p[0]) for r in rects for p in pts
                      if r[1] <= p[1] <= r[3] and r[2] <= p[2] <= r[4])
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("distance", [0.0, 0.05, 0.3])
def test_distance_join_equals_cross_join(spark, seed, distance):
    rng = random.Random(seed)
    pts = _random_points(rng, 250, snap=0.05)
    left = spark.createDataFrame(pts, "a INT, lon DOUBLE, lat DOUBLE")
    right = spark.createDataFrame(pts, "b INT, lon_r DOUBLE, lat_r DOUBLE")
    got = sorted(tuple(r) for r in spatial_joins.distance_join(
        left, right, distance, right_lon="lon_r", right_lat="lat_r").select("a", "b").collect())
    expected = sorted((p[0], q[0]) for p in pts for q in pts
                      if math.sqrt((p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2) <= distance)
    assert got == expected
    assert {(b, a) for a, b in got} == set(got)  # symmetric


def test_distance_join_negative_matches_nothing(spark):
    pts = spark.createDataFrame([(0, 0.0, 0.0)], "a INT, lon DOUBLE, lat DOUBLE")
    right = pts.select(F.col("a").alias("b"), F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r"))
    assert spatial_joins.distance_join(pts, right, -1.0, right_lon="lon_r",
                                       right_lat="lat_r").count() == 0


def test_km_join_equals_cross_join_near_poles_and_antimeridian(spark):
    rng = random.Random(9)
    pts = [(i, rng.choice([rng.uniform(-180, 180), 179.99, -179.99]),
            rng.choice([rng.uniform(-89.9, 89.9), 89.95, -89.95]))
           for i in range(200)]
    pts += [(200 + i, 179.999 - 0.001 * i, 0.0) for i in range(3)] + [(210, -179.9995, 0.0)]
    left = spark.createDataFrame(pts, "a INT, lon DOUBLE, lat DOUBLE")
    right = spark.createDataFrame(pts, "b INT, lon_r DOUBLE, lat_r DOUBLE")
    km = 500.0
    got = sorted((r["a"], r["b"]) for r in spatial_joins.distance_join_km(
        left, right, km, right_lon="lon_r", right_lat="lat_r").collect())
    expected = sorted((p[0], q[0]) for p in pts for q in pts
                      if _haversine(p[1], p[2], q[1], q[2]) <= km)
    assert got == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_plans_use_equality_keys(spark):
    pts = spark.createDataFrame([(1, 0.5, 0.5)], "pid INT, lon DOUBLE, lat DOUBLE")
    rects = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)],
                                  "rid INT, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE")
    right = pts.select(F.col("pid").alias("b"), F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r"))
    plans = [
        _plan(spatial_joins.range_join(rects, pts)),
        _plan(spatial_joins.distance_join(pts, right, 0.1, right_lon="lon_r", right_lat="lat_r")),
        _plan(spatial_joins.distance_join_km(pts, right, 1.0, right_lon="lon_r", right_lat="lat_r")),
    ]
    for plan in plans:
        assert "CartesianProduct" not in plan
        assert "NestedLoopJoin" not in plan
        assert "HashJoin" in plan or "SortMergeJoin" in plan
        assert "Python" not in plan


def _with_hot_spot(pts, share=3):
    """A third of all rows at one location, as a busy taxi stand would give."""
    extra = [(10_000 + i, 0.123456, -0.654321) for i in range(len(pts) // (share - 1))]
    return pts + extra


@pytest.mark.parametrize("seed", [6, 7])
def test_salted_distance_join_equals_cross_join(spark, seed):
    rng = random.Random(seed)
    pts = _with_hot_spot(_random_points(rng, 150, snap=0.05))
    left = spark.createDataFrame(pts, "a INT, lon DOUBLE, lat DOUBLE")
    right = spark.createDataFrame(pts, "b INT, lon_r DOUBLE, lat_r DOUBLE")
    pairs = spatial_joins.distance_join(left, right, 0.2, right_lon="lon_r", right_lat="lat_r",
                                        hot_key_rows=20)
    got = sorted(tuple(r) for r in pairs.select("a", "b").collect())
    expected = sorted((p[0], q[0]) for p in pts for q in pts
                      if math.sqrt((p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2) <= 0.2)
    assert got == expected


def test_salted_range_join_equals_cross_join(spark):
    rng = random.Random(8)
    pts = _with_hot_spot(_random_points(rng, 200, snap=0.01))
    rects = _random_rects(rng, 30) + [(99, 0.1, -0.7, 0.2, -0.6), (98, 0.123456, -0.654321,
                                                                  0.123456, -0.654321)]
    pdf = spark.createDataFrame(pts, "pid INT, lon DOUBLE, lat DOUBLE")
    rdf = spark.createDataFrame(rects, "rid INT, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE")
    keys = spatial_joins.RectangleKeys(rdf, broadcast_max_keys=0)
    assert not keys.broadcast
    got = sorted((r["rid"], r["pid"]) for r in
                 keys.join(pdf, hot_key_rows=20).select("rid", "pid").collect())
    expected = sorted((r[0], p[0]) for r in rects for p in pts
                      if r[1] <= p[1] <= r[3] and r[2] <= p[2] <= r[4])
    assert got == expected
    semi = keys.join(pdf, how="left_semi", hot_key_rows=20).select("pid").distinct().count()
    assert semi == len({p for _, p in expected})


def test_global_rank_equals_single_window(spark):
    from pyspark.sql import Window

    from geospot.operators.ranking import global_rank

    rng = random.Random(12)
    rows = [(i, rng.choice([None, rng.randint(0, 50) / 7.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "id INT, score DOUBLE")
    order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in global_rank(df, order, partitions=7).collect()}
    want = {r["id"]: r["rank"] for r in
            df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_distance_joins_copy_rows_to_many_tasks_not_to_the_driver(spark, monkeypatch):
    """However few bytes the rows take, tasks follow the number of pairs, and nothing is broadcast."""
    points = spark.range(300).select("id", (F.col("id") % 30 / 100).alias("lon"), (F.col("id") % 7 / 100).alias("lat"))
    other = points.toDF("other", "other_lon", "other_lat")
    monkeypatch.setattr(spatial_joins, "PAIRS_PER_TASK", 5_000)
    for join, distance in ((spatial_joins.distance_join, 0.1), (spatial_joins.distance_join_km, 11.0)):
        pairs = join(points, other, distance, right_lon="other_lon", right_lat="other_lat")
        assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
        assert pairs.rdd.getNumPartitions() >= 10


def test_a_timed_distance_join_does_not_broadcast_its_copies(spark):
    asked = spark.range(50).selectExpr("id", "id / 100 AS lon", "0D AS lat", "id AS asked")
    picked = asked.toDF("trip", "at_lon", "at_lat", "picked")
    near = spatial_joins.distance_join(picked, asked, 0.015, lon="at_lon", lat="at_lat", right_lon="lon",
                                       right_lat="lat", ahead=("asked", "picked", 5))
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert near.count() == 50 + 49


def test_a_timed_distance_join_sends_each_row_to_few_cells(spark, monkeypatch):
    """Copies are what such a join shuffles most: two cells on each axis hold all that a row can reach."""
    rng = random.Random(23)
    picked = [(*p, rng.randrange(60)) for p in _random_points(rng, 150, snap=0.1)] + [(-1, None, 0.0, 5), (-2, 0.0, 0.0, None)]
    asked = [(*p, rng.randrange(60)) for p in _random_points(rng, 100)] + [(-3, 0.0, None, 5), (-4, 0.0, 0.0, None)]
    left = spark.createDataFrame(picked, "trip INT, at_lon DOUBLE, at_lat DOUBLE, picked BIGINT")
    right = spark.createDataFrame(asked, "id INT, lon DOUBLE, lat DOUBLE, asked BIGINT")
    salt, copies = spatial_joins.salt_hot_keys, []

    def counted(single, multi, *rest):
        copies.append(multi.count())
        return salt(single, multi, *rest)

    monkeypatch.setattr(spatial_joins, "salt_hot_keys", counted)
    near = spatial_joins.distance_join(left, right, 0.3, lon="at_lon", lat="at_lat", right_lon="lon", right_lat="lat",
                                       hot_key_rows=5, ahead=("asked", "picked", 20)).select("trip", "id")
    expected = sorted((p[0], r[0]) for p in picked for r in asked if None not in p + r and 0 <= p[3] - r[3] <= 20
                      and math.sqrt((p[1] - r[1]) ** 2 + (p[2] - r[2]) ** 2) <= 0.3)
    assert expected and sorted(map(tuple, near.collect())) == expected
    assert copies[0] <= 8 * len(asked)


def _written_bytes(pairs, folder):
    pairs.write.parquet(str(folder))
    return sum(part.stat().st_size for part in folder.glob("*.parquet"))


def test_pairs_of_dense_country_take_few_bytes_in_files(spark, tmp_path):
    """Pairs grow with the square of the density; written in runs of neighbours, they stay small."""
    rng = random.Random(21)
    rows = [(i, f"{x:.6f},{y:.6f}", x, y) for i in range(1_500) for x, y in [(rng.uniform(0, 0.15), rng.uniform(0, 0.15))]]
    left = spark.createDataFrame(rows, "a BIGINT, at STRING, lon DOUBLE, lat DOUBLE")
    right = left.toDF("b", "b_at", "lon_r", "lat_r")
    pairs = spatial_joins.distance_join(left, right, 0.1, right_lon="lon_r", right_lat="lat_r").select("a", "at", "b", "b_at")
    expected = sum(math.sqrt((p[2] - q[2]) ** 2 + (p[3] - q[3]) ** 2) <= 0.1 for p in rows for q in rows)
    size = _written_bytes(pairs, tmp_path / "pairs")
    assert spark.read.parquet(str(tmp_path / "pairs")).distinct().count() == pairs.count() == expected
    assert size < expected


@pytest.mark.parametrize("hot_key_rows", [None, 20])
def test_range_join_of_many_rectangles_equals_cross_join(spark, hot_key_rows):
    rng = random.Random(22)
    pts = _with_hot_spot(_random_points(rng, 200, snap=0.01)) + [(-1, None, 0.0), (-2, math.nan, 0.0)]
    rects = _random_rects(rng, 40) + [(99, 0.123456, -0.654321, 0.123456, -0.654321), (98, -50.0, -50.0, 50.0, 50.0)]
    pdf = spark.createDataFrame(pts, "pid INT, lon DOUBLE, lat DOUBLE")
    rdf = spark.createDataFrame(rects, "rid INT, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE")
    pairs = spatial_joins.range_join(rdf, pdf, hot_key_rows=hot_key_rows, broadcast_max_keys=0)
    assert pairs.columns == rdf.columns + pdf.columns
    expected = sorted((r[0], p[0]) for r in rects for p in pts[:-2]
                      if r[1] <= p[1] <= r[3] and r[2] <= p[2] <= r[4])
    assert sorted((r["rid"], r["pid"]) for r in pairs.collect()) == expected


def test_points_in_many_rectangles_take_few_bytes_in_files(spark, tmp_path):
    """Where rectangles lie thick over the same points, their pairs still stay small."""
    rng = random.Random(23)
    pts = [(i, f"{x:.6f},{y:.6f}", x, y) for i in range(2_000) for x, y in [(rng.uniform(0, 0.3), rng.uniform(0, 0.3))]]
    rects = [(i, f"{x:.6f},{y:.6f},{x + w:.6f},{y + w:.6f}", x, y, x + w, y + w) for i in range(1_000)
             for x, y, w in [(rng.uniform(0, 0.2), rng.uniform(0, 0.2), rng.uniform(0.05, 0.2))]]
    pdf = spark.createDataFrame(pts, "pid BIGINT, point STRING, lon DOUBLE, lat DOUBLE")
    rdf = spark.createDataFrame(rects, "rid BIGINT, rectangle STRING, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE")
    pairs = spatial_joins.range_join(rdf, pdf, broadcast_max_keys=0).select("rid", "rectangle", "pid", "point")
    size = _written_bytes(pairs, tmp_path / "pairs")
    expected = sum(r[2] <= p[2] <= r[4] and r[3] <= p[3] <= r[5] for r in rects for p in pts)
    assert spark.read.parquet(str(tmp_path / "pairs")).distinct().count() == expected
    assert size < 1.5 * expected
