"""Significant cells, their outlines and dense groups of points against brute force."""

from __future__ import annotations

import math
import random

import pytest

from geospot.operators.significance import cluster_outlines, significant_cells
from geospot.operators.stands import dense_groups


def groups(nodes, near):
    """Connected groups by walking from node to node."""
    left, out = set(nodes), []
    while left:
        stack, group = [left.pop()], set()
        while stack:
            node = stack.pop()
            group.add(node)
            more = {other for other in left if near(node, other)}
            left -= more
            stack += more
        out.append(group)
    return out


@pytest.mark.parametrize("scores", [
    [4.0, 4.0, 3.5, 3.0, 2.9, 2.9, 2.5, 1.7, 1.0, -1.0, None], [1.0, 0.5], [], [40.0, 39.0, 3.0], [3.3] * 5 + [3.29] * 20])
def test_significant_cells_follow_the_step_up_rule(spark, scores):
    n_cells = 100
    rows = [(k, s) for k, s in enumerate(scores)]
    # Cells without a row have scores below 0, so they come after all others.
    tails = sorted([math.erfc(s / math.sqrt(2)) / 2 for s in scores if s is not None] + [0.7] * (n_cells - len(scores)))
    passed = [p for k, p in enumerate(tails, 1) if p <= 0.05 * k / n_cells]
    expected = {k for k, s in rows if s is not None and passed and math.erfc(s / math.sqrt(2)) / 2 <= passed[-1]}
    got = significant_cells(spark.createDataFrame(rows, "id int, g_score double"), n_cells)
    assert {row["id"] for row in got.collect()} == expected


def inside(point, corners):
    """Is the point to the left of every edge, or on it?"""
    return all((bx - ax) * (point[1] - ay) >= (by - ay) * (point[0] - ax)
               for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]))


def test_outlines_are_the_smallest_convex_shapes_around_touching_cells(spark):
    r = random.Random(4)
    cells = {(r.randrange(-12, 12), r.randrange(12), z) for z in (1, 2, 3) for _ in range(45)} | {(50, 50, 1), (50, 50, 2)}
    got = {}
    for row in sorted(cluster_outlines(spark.createDataFrame(list(cells), "x bigint, y bigint, z bigint")).collect()):
        got.setdefault((row["z"], row["first_x"], row["first_y"]), []).append((row["corner_x"], row["corner_y"]))
    touching = groups(cells, lambda a, b: a[2] == b[2] and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1)
    assert set(got) == {(z, x, y) for x, y, z in map(min, touching)}
    for group in touching:
        x, y, z = min(group)
        corners, ground = got[z, x, y], {(a + i, b + j) for a, b, _ in group for i in (0, 1) for j in (0, 1)}
        assert corners[0] == min(corners) and set(corners) <= ground
        assert all(inside(point, corners) for point in ground)
        # Each corner is needed: no other point of the ground makes up for it.
        for corner in corners:
            others = [c for c in corners if c != corner]
            assert len(others) < 3 or not inside(corner, others)


@pytest.mark.parametrize("reach, parts", [(10, 40), (3, 60), (1, 250)])
def test_dense_groups_equal_comparing_all_squares(spark, reach, parts):
    r = random.Random(reach)
    towns = [(-740_000 + 60 * k, 407_000 + 13 * k) for k in range(5)]
    points = [((x + r.gauss(0, 6) + 0.5) / 10_000, (y + r.gauss(0, 3) + 0.5) / 10_000) for x, y in towns for _ in range(150)]
    points += [(-74 + r.random() / 10, 40.7 + r.random() / 10) for _ in range(200)] + [(-73.9, 40.8)] * 300
    counts = {}
    for lon, lat in points:
        square = math.floor(lon / 0.0001), math.floor(lat / 0.0001)
        counts[square] = counts.get(square, 0) + 1

    def near(a, b):
        return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= reach ** 2

    weight = {a: sum(n for b, n in counts.items() if near(a, b)) for a in counts}
    busy = {a for a in counts if weight[a] >= len(points) / parts}
    expected = sorted((*min(group, key=lambda a: (-weight[a], a)), len(group),
                       sum(n for b, n in counts.items() if any(near(a, b) for a in group)))
                      for group in groups(busy, near))
    got = dense_groups(spark.createDataFrame(points, "lon double, lat double"), 0.0001, reach, parts)
    assert len(expected) > 1 and sorted(map(tuple, got.collect())) == expected
