"""Nearest neighbours, squares of equal demand and hot-spot trends against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from geospot.grid import Grid
from geospot.operators.nearest import nearest_join
from geospot.operators.squares import demand_squares
from geospot.operators.trends import hot_spot_trends, trend_counts


def nearest(points, targets, k):
    out = []
    for name, lon, lat in points:
        by_distance = sorted((math.sqrt((lon - x) * (lon - x) + (lat - y) * (lat - y)), t) for t, x, y in targets)
        out += [(name, lon, lat, rank, t, dist) for rank, (dist, t) in enumerate(by_distance[:k], 1)]
    return sorted(out)


def scattered(seed, n, towns=4):
    """Points around a few towns and some anywhere."""
    r = random.Random(seed)
    centres = [(r.uniform(-100, -70), r.uniform(30, 45)) for _ in range(towns)]
    return [(r.uniform(-120, -70), r.uniform(25, 48)) if k % 5 == 0 else
            tuple(c + r.gauss(0, 0.02) for c in centres[k % towns]) for k in range(n)]


@pytest.mark.parametrize("k, capacity, hot", [(3, 40, 20), (3, 1, None), (700, 40, None)])
def test_nearest_neighbours_equal_comparing_all(spark, k, capacity, hot):
    spots = scattered(1, 500) + [(-74.0, 40.7)] * 60 + [(0.0, 0.0), (-75.5, 40.5), (-75.5, 41.5), (-76.0, 41.0)]
    targets = [(t, x, y) for t, (x, y) in enumerate(spots)]
    # Far from every target, with both coordinates swapped, at equal distances, on borders of squares, all at one place.
    odd = [(0.0, 0.0), (40.7, -74.0), (-75.5, 41.0), (170.0, -80.0), (-74.0, 40.75), (-1e4, 3.0)]
    points = [(f"p{n}", x, y) for n, (x, y) in enumerate(scattered(2, 60) + odd + [(-74.0, 40.7)] * 30)]
    got = nearest_join(spark.createDataFrame(points, "name string, lon double, lat double"),
                       spark.createDataFrame(targets, "t bigint, lon double, lat double"), k, "t", capacity, hot)
    assert got.columns == ["name", "lon", "lat", "rank", "t", "dist"]
    assert sorted(map(tuple, got.collect())) == nearest(points, targets, k)


@pytest.mark.parametrize("points, targets", [([], [(1, 0.0, 0.0)]), ([("a", 0.0, 0.0)], []), ([], [])])
def test_nearest_neighbours_without_rows(spark, points, targets):
    got = nearest_join(spark.createDataFrame(points, "name string, lon double, lat double"),
                       spark.createDataFrame(targets, "t bigint, lon double, lat double"), 3, "t")
    assert got.count() == 0


def quartered(points, x, y, side, limit, least):
    """Squares split one by one."""
    inside = [(a, b) for a, b in points if x <= a < x + side and y <= b < y + side]
    if len(inside) <= limit or side <= least:
        return [(x, y, x + side, y + side, len(inside))]
    half = side / 2
    return [s for dx in (0, half) for dy in (0, half) for s in quartered(inside, x + dx, y + dy, half, limit, least)]


@pytest.mark.parametrize("parts, depth, n", [(10, 6, 400), (100, 12, 900), (3, 2, 50), (100, 12, 1), (100, 12, 0)])
def test_demand_squares_equal_splitting_one_by_one(spark, parts, depth, n):
    r = random.Random(n)
    points = [(r.gauss(-74, 0.1), r.gauss(40.7, 0.1)) for _ in range(n)] + [(-74.25, 40.5)] * (n // 5)
    points += [(-74.5, 40.25), (-73.5, 40.3), (-74.5, 41.25), (3.0, 4.0)] if n else [(3.0, 4.0)]
    got = demand_squares(spark.createDataFrame(points, "lon double, lat double"), -74.5, 40.25, 1.0, parts, depth).collect()
    total = sum(-74.5 <= a < -73.5 and 40.25 <= b < 41.25 for a, b in points)
    assert sorted(map(tuple, got)) == sorted(quartered(points, -74.5, 40.25, 1.0, total / parts, 2 ** -depth))
    assert sum(row["n"] for row in got) == total
    assert sum((row["xmax"] - row["xmin"]) ** 2 for row in got) == 1.0


def test_trend_counts_equal_comparing_all_pairs():
    r = np.random.default_rng(0)
    for _ in range(200):
        n_days = int(r.integers(1, 12))
        days = np.flatnonzero(r.random(n_days) < 0.5) + 1
        scores = r.integers(-1, 4, len(days)).astype(float)
        full = np.full(n_days, -1.0)
        full[days - 1] = scores
        rises = sum(int(np.sign(full[j] - full[i])) for i in range(n_days) for j in range(i + 1, n_days))
        ties = sum(t * (t - 1) * (2 * t + 5) for t in Counter(full.tolist()).values())
        assert trend_counts(days, scores, n_days, -1.0) == (rises, n_days * (n_days - 1) * (2 * n_days + 5) - ties)


@pytest.mark.parametrize("n_days", [1, 2, 3, 9])
def test_hot_spot_trends_equal_scoring_every_cell(spark, n_days):
    grid = Grid(x_min=0, x_max=5, y_min=0, y_max=4, z_min=1, z_max=n_days)
    r = np.random.default_rng(n_days)
    cube = np.where(r.random((6, 5, n_days)) < 0.2, r.integers(1, 9, (6, 5, n_days)), 0)
    cube[2, 2, -1] = 30
    rows = [(int(x), int(y), int(z) + 1, int(cube[x, y, z])) for x, y, z in np.argwhere(cube)]
    mean, spread, n = cube.mean(), math.sqrt((cube ** 2).mean() - cube.mean() ** 2), cube.size

    def score(x, y, z):
        block = cube[max(x - 1, 0):x + 2, max(y - 1, 0):y + 2, max(z - 1, 0):z + 2]
        return float((block.sum() - mean * block.size) / (spread * math.sqrt((n * block.size - block.size ** 2) / (n - 1))))

    expected = {}
    for x, y in {(x, y) for x, y, _, _ in rows}:
        g = [round(score(x, y, z), 9) for z in range(n_days)]
        s = sum((b > a) - (b < a) for i, a in enumerate(g) for b in g[i + 1:])
        v = (n_days * (n_days - 1) * (2 * n_days + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(g).values())) / 18
        expected[x, y] = (sum(a > 1.96 for a in g), s, round((s - (s > 0) + (s < 0)) / math.sqrt(v), 9) if v else None)
    got = hot_spot_trends(spark.createDataFrame(rows, "x bigint, y bigint, z bigint, n bigint"), grid).collect()
    assert {(row["x"], row["y"]): (row["n_hot_days"], row["trend_s"], row["trend_z"] and round(row["trend_z"], 9))
            for row in got} == expected
