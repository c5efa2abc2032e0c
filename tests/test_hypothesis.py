"""Laws that hold for any input, checked on generated data."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geospot.grid import DEFAULT_GRID
from geospot.operators import filters, hotcells, spatial_joins

coord = st.floats(min_value=-3, max_value=3, allow_nan=False, allow_infinity=False)
points_st = st.lists(st.tuples(coord, coord), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(pts=points_st, a=st.tuples(coord, coord), b=st.tuples(coord, coord))
def test_corner_order_is_irrelevant(spark, pts, a, b):
    df = spark.createDataFrame(pts, "lon DOUBLE, lat DOUBLE")
    orders = [(a[0], a[1], b[0], b[1]), (b[0], b[1], a[0], a[1]),
              (a[0], b[1], b[0], a[1]), (b[0], a[1], a[0], b[1])]
    counts = set()
    for x1, y1, x2, y2 in orders:
        counts.add(filters.range_query(df, f"{x1!r},{y1!r},{x2!r},{y2!r}").count())
    assert len(counts) == 1
    lo_x, hi_x, lo_y, hi_y = min(a[0], b[0]), max(a[0], b[0]), min(a[1], b[1]), max(a[1], b[1])
    assert counts.pop() == sum(lo_x <= x <= hi_x and lo_y <= y <= hi_y for x, y in pts)


@SETTINGS
@given(cells=st.lists(st.tuples(st.integers(-7452, -7368), st.integers(4048, 4092),
                                st.integers(0, 32)), min_size=1, max_size=60))
def test_cell_counts_sum_to_clipped_rows(spark, cells):
    df = spark.createDataFrame(cells, "x BIGINT, y BIGINT, z BIGINT")
    total = hotcells.cell_counts(df).agg(F.sum("n")).first()[0] or 0
    assert total == hotcells.clip_to_grid(df).count()
    g = DEFAULT_GRID
    assert total == sum(g.x_min <= x <= g.x_max and g.y_min <= y <= g.y_max
                        and g.z_min <= z <= g.z_max for x, y, z in cells)


@SETTINGS
@given(pts=points_st, d=st.floats(min_value=0, max_value=2))
def test_self_distance_join_is_symmetric(spark, pts, d):
    rows = [(i, x, y) for i, (x, y) in enumerate(pts)]
    left = spark.createDataFrame(rows, "a INT, lon DOUBLE, lat DOUBLE")
    right = spark.createDataFrame(rows, "b INT, lon_r DOUBLE, lat_r DOUBLE")
    pairs = {tuple(r) for r in spatial_joins.distance_join(
        left, right, d, right_lon="lon_r", right_lat="lat_r").select("a", "b").collect()}
    assert {(b, a) for a, b in pairs} == pairs
    assert all((i, i) in pairs for i in range(len(rows)))
