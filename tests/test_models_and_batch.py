"""Approximate, clustering and forecasting jobs against exact or brute-force answers,
and the task batch against the individual jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geospot.operators import clusters
from geospot.plans import batch, hotcells, landmarks, zones


def test_approx_queries_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    est = {r[0]: r[1] for r in hotcells.approx_distinct_cells_per_day(spark, data_dir).collect()}
    exact = {r[0]: r[1] for r in hotcells.trip_cells(spark, data_dir).groupBy(
        F.to_date("pickup_ts")).agg(F.countDistinct("x", "y")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    pairs = landmarks.approx_distance_join_count(spark, data_dir).first()[0]
    assert pairs == pytest.approx(landmarks.distance_join(spark, data_dir).count(), rel=0.02)

    counts = sorted(r[0] for r in hotcells.cell_counts(spark, data_dir).select("n").collect())
    m = len(counts)
    for row in hotcells.approx_cell_count_quantiles(spark, data_dir).collect():
        positions = [i for i, v in enumerate(counts) if v == row["n_q"]]
        assert any(abs(p - row["q"] * m) <= 0.01 * m + 1 for p in positions)

    approx_zones = {r[0]: r[1] for r in
                    zones.approx_hot_zone_counts(spark, data_dir, seed=7).collect()}
    exact_zones = {r[0]: r[1] for r in zones.hot_zone_analysis(spark, data_dir).collect()}
    assert set(approx_zones) <= set(exact_zones)
    for text, n in exact_zones.items():
        if n >= 1000:
            assert abs(approx_zones[text] - n) <= 0.02 * n
        elif text in approx_zones:
            assert abs(approx_zones[text] - n) <= 20 + 0.02 * n


def _components(cells):
    parent = list(range(len(cells)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(cells):
        for j, b in enumerate(cells):
            if all(abs(a[k] - b[k]) <= 1 for k in range(3)):
                parent[find(i)] = find(j)
    return [find(i) for i in range(len(cells))]


def test_touching_clusters_match_union_find(spark):
    rng = random.Random(5)
    cells = list({(rng.randint(0, 12), rng.randint(0, 12), rng.randint(0, 3)) for _ in range(120)})
    rows = [(x, y, z, i + 1) for i, (x, y, z) in enumerate(cells)]
    df = spark.createDataFrame(rows, "x BIGINT, y BIGINT, z BIGINT, rank BIGINT")
    got = {(r["x"], r["y"], r["z"]): (r["cluster"], r["cluster_size"])
           for r in clusters.touching_clusters(df).collect()}
    roots = _components(cells)
    for i, c in enumerate(cells):
        members = [j for j in range(len(cells)) if roots[j] == roots[i]]
        assert got[c] == (min(members) + 1, len(members))


def test_task_batch_counts_equal_individual_jobs(spark, small_dir, tmp_path):
    report = {r["task_id"]: r for r in batch.spatial_task_batch(
        spark, small_dir, report_prefix=str(tmp_path / "output")).collect()}
    tasks = {r["task_id"]: r for r in
             spark.read.parquet(f"{small_dir}/task_requests.parquet").collect()}
    assert report.keys() == tasks.keys()
    for tid, t in tasks.items():
        r = report[tid]
        assert r["query"] == t["task_name"].strip().lower()
        assert (r["n_rows"] is None) == (r["status"] == "rejected")
    by_name = {r["query"]: r for r in report.values() if r["status"] == "ok"}
    if "hotcellanalysis" in by_name:
        assert by_name["hotcellanalysis"]["n_rows"] == hotcells.hot_cell_analysis(
            spark, small_dir).count()
    if "hotzoneanalysis" in by_name:
        assert by_name["hotzoneanalysis"]["n_rows"] == zones.hot_zone_analysis(
            spark, small_dir).count()
    for tid, t in tasks.items():
        args = list(t["args"])
        if t["task_name"].strip().lower() == "rangejoinquery" and args == ["landmarks", "postal_areas"]:
            assert report[tid]["n_rows"] == landmarks.range_join(spark, small_dir).count()
        if t["task_name"].strip().lower() == "distancejoinquery" and args == ["landmarks", "landmarks", "0.1"]:
            assert report[tid]["n_rows"] == landmarks.distance_join(spark, small_dir).count()
    assert any(r["status"] == "rejected" for r in report.values())


def test_task_rows_add_up_to_the_reported_counts(spark, small_dir, tmp_path):
    counts = {r["task_id"]: r["n_rows"] for r in batch.spatial_task_batch(spark, small_dir).collect()
              if r["status"] == "ok" and r["query"] in ("hotzoneanalysis", "hotcellanalysis")}
    found = {}
    for row in batch.hot_spot_task_rows(spark, small_dir, f"{tmp_path}/rows").collect():
        found.setdefault(row["task_id"], []).append(row)
    assert {task: len(rows) for task, rows in found.items()} == {task: n for task, n in counts.items() if n}
    for task, rows in found.items():
        rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        texts = [r["rectangle"].encode() for r in rows if r["rectangle"] is not None]
        assert texts == sorted(texts) and (not texts or all(r["x"] is None for r in rows))
        assert spark.read.csv(f"{tmp_path}/rows{task}").count() == len(rows)
