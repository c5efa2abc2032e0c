"""Hand-worked cases for the exact semantics of parsing, containment, distance,
zone identity, binning, the grid and the two hot-spot scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geospot.grid import DEFAULT_GRID, Grid
from geospot.operators import filters, hotcells, spatial_joins, zones
from geospot.sources import loaders


def points_df(spark, texts):
    return loaders.with_point(spark.createDataFrame([(t,) for t in texts], "point STRING"),
                              "point")


def test_point_parsing_rules(spark):
    # Made-up point texts, valid and deliberately malformed.
    texts = [" 1 , 2 ", "1,2,3", "(1,2)", "1", "a,b", "NaN,0", "inf,1", "", None, "1,"]
    rows = points_df(spark, texts).collect()
    got = {r["point"]: (r["lon"], r["lat"], r["point_ok"]) for r in rows}
    assert got[" 1 , 2 "] == (1.0, 2.0, True)
    assert got["1,2,3"] == (1.0, 2.0, True)
    assert got["(1,2)"] == (1.0, 2.0, True)
    for bad in ["1", "a,b", "NaN,0", "inf,1", "", "1,", None]:
        assert got[bad] == (None, None, False), bad


def test_rectangle_parsing_orders_corners(spark):
    # Made-up rectangle texts, valid and deliberately malformed.
    df = loaders.with_rectangle(spark.createDataFrame(
        [("2,2,0,0",), (" 0 , 0 , 2 , 2 ",), ("1,1,1,1",), ("1,2,3",), ("NaN,0,1,1",), (None,)],
        "rectangle STRING"))
    got = {r["rectangle"]: (r["xmin"], r["ymin"], r["xmax"], r["ymax"], r["rect_ok"])
           for r in df.collect()}
    assert got["2,2,0,0"] == (0.0, 0.0, 2.0, 2.0, True)
    assert got[" 0 , 0 , 2 , 2 "] == (0.0, 0.0, 2.0, 2.0, True)
    assert got["1,1,1,1"] == (1.0, 1.0, 1.0, 1.0, True)
    for bad in ["1,2,3", "NaN,0,1,1", None]:
        assert got[bad][-1] is False


def test_rectangles_are_closed(spark):
    pts = points_df(spark, ["1,1", "0,0", "2,1", "2.000001,1"])
    inside = filters.range_query(pts, "2,2,0,0").select("point").collect()
    assert sorted(r[0] for r in inside) == ["0,0", "1,1", "2,1"]
    zero_width = filters.range_query(points_df(spark, ["1,1"]), "1,1,1,1").count()
    assert zero_width == 1


def test_distance_is_planar_and_inclusive(spark):
    pts = points_df(spark, ["3,4"])
    assert filters.distance_query(pts, "0,0", 5.0).count() == 1
    assert filters.distance_query(pts, "0,0", 4.999).count() == 0
    same = points_df(spark, ["0,0"])
    assert filters.distance_query(same, "0,0", 0.0).count() == 1
    assert filters.distance_query(same, "0,0", -1.0).count() == 0


def test_self_join_keeps_every_pair(spark):
    pts = points_df(spark, ["0,0", "0,0", "9,9"]).select("lon", "lat")
    right = pts.select(F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r"))
    pairs = spatial_joins.distance_join(pts, right, 1.0, right_lon="lon_r", right_lat="lat_r")
    assert pairs.count() == 5


def test_zone_identity_is_its_text(spark):
    zone_rows = spark.createDataFrame(
        [("0,0,2,2",), ("0,0,2,2",), ("2,2,0,0",), ("5,5,6,6",)], "rectangle STRING")
    pts = points_df(spark, ["1,1"])
    counts = {r[0]: r[1] for r in zones.zone_counts(zone_rows, pts).collect()}
    assert counts == {"0,0,2,2": 2, "2,2,0,0": 1}
    every = {r[0]: r[1] for r in zones.zone_counts_all(zone_rows, pts).collect()}
    assert every == {"0,0,2,2": 2, "2,2,0,0": 1, "5,5,6,6": 0}
    ordered = [r[0] for r in zones.zone_counts_all(zone_rows, pts).orderBy("rectangle").collect()]
    assert ordered == sorted(ordered, key=lambda s: s.encode())


def test_binning_floors_in_doubles(spark):
    df = spark.createDataFrame([(-73.985, 40.76)], "lon DOUBLE, lat DOUBLE").withColumn(
        "pickup_ts", F.lit("2009-01-15 12:30:00").cast("timestamp_ntz"))
    row = hotcells.assign_cells(df).first()
    assert (row["x"], row["y"], row["z"]) == (-7399, 4075, 15)


def test_time_steps_and_invalid_dates(spark):
    # Made-up pickup rows; some times are deliberately malformed or impossible.
    raw = spark.createDataFrame(
        [("(1,1)", "2009-01-15 12:30:00"), ("(1,1)", "2009-02-15 23:30:00"),
         ("(1,1)", "2009-02-29 01:00:00"), ("(1,1)", "2009-01-15T12:30:00.000"),
         ("(1,1)", "01/15/2009 12:30"), ("(1,1)", " 2009-01-15 13:05:00 "), ("(1,1)", None)],
        "pickup_point STRING, pickup_time STRING")
    parsed = loaders.parse_taxi_trips(raw).collect()
    ok = [r["time_ok"] for r in parsed]
    assert ok == [True, True, False, False, False, True, False]
    assert all(r["point_ok"] for r in parsed)  # a bad time never voids the point
    valid = loaders.parse_taxi_trips(raw).where("time_ok")
    by_month = hotcells.assign_cells(valid).select("z").collect()
    by_year = hotcells.assign_cells(valid, Grid(z_max=366, time_unit="day_of_year")).select(
        "z").collect()
    assert [r[0] for r in by_month] == [15, 15, 15]
    assert [r[0] for r in by_year] == [15, 46, 15]


def test_grid_is_inclusive_in_cell_indices(spark):
    df = spark.createDataFrame([(-73.695, 40.7), (-73.685, 40.7)], "lon DOUBLE, lat DOUBLE")
    cells = hotcells.assign_cells(
        df.withColumn("pickup_ts", F.lit("2009-01-02 00:00:00").cast("timestamp_ntz")))
    kept = hotcells.clip_to_grid(cells).select("x").collect()
    assert [r[0] for r in kept] == [-7370]


def _four_cells(spark):
    rows = ([(-7399, 4075, 15)] * 4 + [(-7399, 4075, 16)] * 2 + [(-7398, 4076, 17)]
            + [(-7420, 4060, 1)] * 5)
    return spark.createDataFrame(rows, "x BIGINT, y BIGINT, z BIGINT")


def test_project_score_and_order(spark):
    counts = hotcells.cell_counts(_four_cells(spark))
    m = hotcells.grid_moments(counts).first()
    assert (m["sum_n"], m["sum_sq"], m["n_cells"]) == (12, 46, 102951)
    assert m["mean"] == pytest.approx(0.000116560305, rel=1e-9)
    assert m["stddev"] == pytest.approx(0.021137665852, rel=1e-9)
    scored = {(r["x"], r["y"], r["z"]): r for r in hotcells.score_cells(counts).collect()}
    a, b, c, d = (-7399, 4075, 15), (-7399, 4075, 16), (-7398, 4076, 17), (-7420, 4060, 1)
    assert (scored[a]["n_neighbors"], scored[a]["neighbor_sum"]) == (2, 6)
    assert scored[a]["g_score"] == pytest.approx(283.842451, abs=1e-6)
    assert scored[b]["g_score"] == pytest.approx(234.155476, abs=1e-6)
    assert scored[c]["g_score"] == pytest.approx(141.915711, abs=1e-6)
    assert scored[d]["g_score"] == pytest.approx(236.539052, abs=1e-6)
    top = hotcells.top_cells(hotcells.score_cells(counts), 50).collect()
    assert [(r["x"], r["y"], r["z"]) for r in top] == [a, d, b, c]


def test_standard_score(spark):
    counts = hotcells.cell_counts(_four_cells(spark))
    scored = {(r["x"], r["y"], r["z"]): r for r in hotcells.standard_scores(counts).collect()}
    a, b, c, d = (-7399, 4075, 15), (-7399, 4075, 16), (-7398, 4076, 17), (-7420, 4060, 1)
    assert scored[d]["n_block_cells"] == 18
    assert scored[a]["g_score"] == pytest.approx(54.605870, abs=1e-6)
    assert scored[b]["g_score"] == pytest.approx(63.711625, abs=1e-6)
    assert scored[c]["g_score"] == pytest.approx(27.288607, abs=1e-6)
    assert scored[d]["g_score"] == pytest.approx(55.735296, abs=1e-6)
    four = sorted([a, b, c, d], key=lambda k: -scored[k]["g_score"])
    assert four == [b, d, a, c]
    assert any(r["n"] == 0 for r in scored.values())  # empty cells are scored too


def test_empty_grid_gives_no_hot_cells(spark):
    df = spark.createDataFrame([(0, 0, 5)], "x BIGINT, y BIGINT, z BIGINT")
    counts = hotcells.cell_counts(df)
    assert hotcells.top_cells(hotcells.score_cells(counts), 50).count() == 0
    m = hotcells.grid_moments(counts).first()
    assert (m["sum_n"], m["sum_sq"], m["mean"], m["stddev"]) == (0, 0, 0.0, 0.0)


def test_zero_deviation_gives_null_score(spark):
    one_cell = Grid(x_min=0, x_max=0, y_min=0, y_max=0, z_min=1, z_max=1)
    df = spark.createDataFrame([(0, 0, 1)] * 3, "x BIGINT, y BIGINT, z BIGINT")
    scored = hotcells.score_cells(hotcells.cell_counts(df, one_cell), one_cell).first()
    assert scored["g_score"] is None or math.isnan(scored["g_score"])


def test_block_cells_in_grid_counts_faces_edges_corners(spark):
    g = DEFAULT_GRID
    df = spark.createDataFrame(
        [(-7400, 4070, 15), (-7450, 4070, 15), (-7450, 4050, 15), (-7450, 4050, 1)],
        "x BIGINT, y BIGINT, z BIGINT")
    w = df.select(g.block_cells_in_grid(F.col("x"), F.col("y"), F.col("z"))).collect()
    assert [r[0] for r in w] == [27, 18, 12, 8]


def test_pickup_points_and_normalize_rectangles_on_invalid(spark):
    # Made-up trips and zones; some are deliberately malformed.
    trips = spark.createDataFrame(
        [("(-73.985,40.755)", "2009-01-15 13:05:00"), ("(NaN,NaN)", "2009-01-15 13:05:00"),
         ("(-73.9,40.7)", "2009-02-30 01:00:00")], "pickup_point STRING, pickup_time STRING")
    assert loaders.pickup_points(trips, "drop").count() == 1
    assert loaders.pickup_points(trips, "drop", require_time=False).count() == 2
    with pytest.raises(Exception, match="invalid trip pickup"):
        loaders.pickup_points(trips).collect()
    zones_df = spark.createDataFrame([("2,2,0,0",), ("1,2,3",)], "rectangle STRING")
    kept = loaders.normalize_rectangles(zones_df, on_invalid="drop").collect()
    assert [(r.xmin, r.ymin, r.xmax, r.ymax) for r in kept] == [(0.0, 0.0, 2.0, 2.0)]
    with pytest.raises(Exception, match="invalid rectangle"):
        loaders.normalize_rectangles(zones_df).collect()


def test_time_steps_by_unit(spark):
    df = spark.createDataFrame([("2009-02-15 23:30:00",)], "t STRING").select(
        F.col("t").cast("timestamp_ntz").alias("pickup_ts"))
    assert hotcells.assign_time_steps(df).first()["z"] == 15
    assert hotcells.assign_time_steps(df, "day_of_year").first()["z"] == 46


def test_end_to_end_operators_equal_jobs(spark, small_dir):
    from geospot.plans import hotcells as hot_jobs
    from geospot.plans import zones as zone_jobs
    from geospot.sources.tables import read_table

    trips = read_table(spark, small_dir, "taxi_trips")
    points = loaders.pickup_points(trips, "drop")
    assert [tuple(r) for r in hotcells.hot_cells(points).collect()] == [
        tuple(r) for r in hot_jobs.hot_cell_analysis(spark, small_dir).collect()]
    assert [tuple(r) for r in hotcells.hot_cells_standard(points).collect()] == [
        tuple(r) for r in hot_jobs.hot_cells_standard(spark, small_dir).collect()]
    zone_rows = read_table(spark, small_dir, "taxi_zones")
    any_time = loaders.pickup_points(trips, "drop", require_time=False)
    assert [tuple(r) for r in zones.hot_zones(any_time, zone_rows).collect()] == [
        tuple(r) for r in zone_jobs.hot_zone_analysis(spark, small_dir).collect()]
    assert [tuple(r) for r in zones.hot_zones_all(any_time, zone_rows).collect()] == [
        tuple(r) for r in zone_jobs.hot_zones_all(spark, small_dir).collect()]


def test_count_matches(spark):
    a = spark.range(3)
    b = spark.range(0)
    got = {r["query"]: r["n_rows"] for r in filters.count_matches({"a": a, "b": b}).collect()}
    assert got == {"a": 3, "b": 0}


def test_hot_cell_plans_have_no_pairwise_or_python_steps(spark, small_dir):
    from geospot.plans import hotcells as hot_jobs

    for job in (hot_jobs.hot_cell_analysis, hot_jobs.hot_cells_standard, hot_jobs.cell_neighbors):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan
        assert "NestedLoopJoin" not in plan
        assert "Python" not in plan
