"""Space-time hot-cell analysis over a grid of (lon, lat, day) cells.

The pipeline:

1. ``assign_cells`` bins points into ``x, y, z``; ``clip_to_grid`` keeps in-grid cells.
2. ``cell_counts`` builds the sparse cube: one row per occupied cell with its count
   ``n``.  Its size is bounded by the grid, not by the data, and the aggregation is
   combined map-side, so even a cell holding a third of all trips costs one row per
   map task in the shuffle.
3. ``grid_moments`` gives the mean and population standard deviation over *all*
   cells, empty ones counted as zero.
4. ``neighborhood_sums`` needs no self-join: each occupied cell sends its count to
   the 27 cells of its 3 x 3 x 3 block, and one aggregation on the receiving cell
   gives the number of occupied neighbours and their summed count.
5. ``score_cells`` applies the project's score; ``standard_scores`` the published
   Gi*.  The moments enter as a scalar subquery, so there is no cross join and no
   driver round trip.
6. ``rank_cells`` and ``hot_cells`` order by score, ties by ``x, y, z``, null last.

The cube, moment, neighbourhood and score functions take ``group_cols`` (for
example a month) to run independent analyses side by side in the same jobs.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geospot.functions.scores import project_g_score, standard_g_score
from geospot.grid import DEFAULT_GRID, Grid
from geospot.operators.ranking import global_rank

CELL = ["x", "y", "z"]

# The 27 offsets of a 3 x 3 x 3 block, the cell itself included.
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


# The same offsets as one SQL array literal: one expression to parse instead of
# hundreds of column objects to build.
_OFFSETS_SQL = "array(" + ", ".join(
    f"named_struct('dx', {dx}L, 'dy', {dy}L, 'dz', {dz}L)" for dx, dy, dz in _OFFSETS
) + ")"


def block_offsets() -> Column:
    """Generator of the 27 ``(dx, dy, dz)`` offsets of a 3 x 3 x 3 block."""
    return F.explode(F.expr(_OFFSETS_SQL))


def assign_cells(
    points: DataFrame,
    grid: Grid = DEFAULT_GRID,
    *,
    lon: str = "lon",
    lat: str = "lat",
    ts: str = "pickup_ts",
) -> DataFrame:
    """Add the cell ``x, y, z`` of each point and ``in_grid``; other columns are kept."""
    cells = points.withColumns(
        {
            "x": grid.cell_x(F.col(lon)),
            "y": grid.cell_y(F.col(lat)),
            "z": grid.cell_z(F.col(ts)),
        }
    )
    return cells.withColumn("in_grid", grid.contains_cell(F.col("x"), F.col("y"), F.col("z")))


def assign_time_steps(
    points: DataFrame, unit: str = "day_of_month", *, ts: str = "pickup_ts"
) -> DataFrame:
    """Add the time step ``z`` of each point: day of month (default) or day of year."""
    return points.withColumn("z", Grid(time_unit=unit).cell_z(F.col(ts)))


def clip_to_grid(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Rows whose cell lies inside the grid's inclusive bounds."""
    return cells.where(grid.contains_cell(F.col("x"), F.col("y"), F.col("z")))


def cell_counts(
    cells: DataFrame, grid: Grid = DEFAULT_GRID, group_cols: Sequence[str] = ()
) -> DataFrame:
    """The sparse cube: ``group_cols, x, y, z, n`` for every occupied in-grid cell."""
    return (
        clip_to_grid(cells, grid)
        .groupBy(*group_cols, *CELL)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def grid_moments(
    counts: DataFrame, grid: Grid = DEFAULT_GRID, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``sum_n, sum_sq, n_cells, mean, stddev`` over all grid cells, empty ones as zero.

    Without ``group_cols`` this is always exactly one row (zeros when the cube is
    empty).  With them, one row per group present in the cube.
    """
    n_cells = F.lit(grid.n_cells).cast("bigint")
    agg = (counts.groupBy(*group_cols) if group_cols else counts).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sum_n"),
        F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).cast("bigint").alias("sum_sq"),
    )
    mean = F.col("sum_n") / n_cells
    return agg.withColumns({"n_cells": n_cells, "mean": mean}).withColumn(
        "stddev", F.sqrt(F.col("sum_sq") / F.col("n_cells") - F.col("mean") * F.col("mean"))
    ).select(*group_cols, "sum_n", "sum_sq", "n_cells", "mean", "stddev")


def _block_contributions(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Each occupied cell's count sent to the 27 cells of its block."""
    return counts.select(*group_cols, *CELL, "n", block_offsets().alias("o")).select(
        *group_cols,
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
        "n",
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("is_self"),
    )


def neighborhood_sums(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``x, y, z, n, n_neighbors, neighbor_sum`` for every occupied cell.

    ``n_neighbors`` counts occupied cells in the 3 x 3 x 3 block (the cell included)
    and ``neighbor_sum`` adds their counts.
    """
    return (
        _block_contributions(counts, group_cols)
        .groupBy(*group_cols, *CELL)
        .agg(
            F.max(F.when(F.col("is_self"), F.col("n"))).alias("n"),
            F.count(F.lit(1)).alias("n_neighbors"),
            F.sum("n").alias("neighbor_sum"),
        )
        .where(F.col("n").isNotNull())
    )


def block_sums(
    counts: DataFrame, grid: Grid = DEFAULT_GRID, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``x, y, z, n, n_block_cells, block_sum`` for every in-grid cell near an occupied one.

    ``n`` is 0 for empty cells, ``n_block_cells`` is the number of block cells inside
    the grid (27, 18, 12 or 8 on a large grid) and ``block_sum`` the block's count.
    """
    sums = (
        _block_contributions(counts, group_cols)
        .where(grid.contains_cell(F.col("x"), F.col("y"), F.col("z")))
        .groupBy(*group_cols, *CELL)
        .agg(
            F.coalesce(F.max(F.when(F.col("is_self"), F.col("n"))), F.lit(0)).alias("n"),
            F.sum("n").alias("block_sum"),
        )
    )
    return sums.withColumn(
        "n_block_cells", grid.block_cells_in_grid(F.col("x"), F.col("y"), F.col("z"))
    ).select(*group_cols, *CELL, "n", "n_block_cells", "block_sum")


def cell_neighbors(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Ordered pairs of occupied cells at most one step apart on every axis.

    Columns ``x, y, z`` (the cell), ``nx, ny, nz`` (the neighbour) and ``n`` (the
    neighbour's count); each cell pairs with itself.  No join: every occupied cell
    sends itself to the 27 cells of its block, one aggregation per receiving cell
    gathers the senders (never more than 27), and occupied receivers emit one row
    per sender.
    """
    sent = counts.select(*group_cols, *CELL, "n", block_offsets().alias("o")).select(
        *group_cols,
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
        F.struct(F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"),
                 "n").alias("sender"),
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("is_self"),
    )
    received = sent.groupBy(*group_cols, *CELL).agg(
        F.max(F.col("is_self").cast("int")).alias("occupied"),
        F.collect_list("sender").alias("senders"),
    )
    return (
        received.where(F.col("occupied") == 1)
        .select(*group_cols, *CELL, F.explode("senders").alias("s"))
        .select(*group_cols, *CELL, "s.nx", "s.ny", "s.nz", "s.n")
    )


def _with_moments(
    df: DataFrame, moments: DataFrame, group_cols: Sequence[str], grid: Grid
) -> tuple[DataFrame, Column, Column, Column]:
    if not group_cols:
        # Two scalar subqueries over the same aggregate, each referenced once: the
        # optimizer merges them into one, which reuses the cube's shuffle.
        mean = moments.select("mean").scalar()
        stddev = moments.select("stddev").scalar()
        return df, mean, stddev, F.lit(grid.n_cells).cast("bigint")
    # One row per group (for example per month): bounded by the calendar, not the data.
    joined = df.join(
        F.broadcast(moments.select(*group_cols, "mean", "stddev", "n_cells")),
        list(group_cols),
        "inner",
    )
    return joined, F.col("mean"), F.col("stddev"), F.col("n_cells")


def score_cells(
    counts: DataFrame, grid: Grid = DEFAULT_GRID, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Occupied cells with ``n, n_neighbors, neighbor_sum`` and the project's ``g_score``."""
    moments = grid_moments(counts, grid, group_cols)
    sums = neighborhood_sums(counts, group_cols)
    df, mean, stddev, n_cells = _with_moments(sums, moments, group_cols, grid)
    return df.withColumn(
        "g_score",
        project_g_score(mean, stddev, F.col("n_neighbors"), F.col("neighbor_sum"), n_cells),
    ).select(*group_cols, *CELL, "n", "n_neighbors", "neighbor_sum", "g_score")


def standard_scores(
    counts: DataFrame, grid: Grid = DEFAULT_GRID, group_cols: Sequence[str] = ()
) -> DataFrame:
    """In-grid cells near an occupied cell with the published Gi* ``g_score``."""
    sums = block_sums(counts, grid, group_cols)
    # Every occupied cell is among the block-sum rows with its own count, and the
    # other rows count 0, so the moments come from the same rows and share their
    # shuffle with the scores instead of scanning the input a second time.
    moments = grid_moments(sums.select(*group_cols, "n"), grid, group_cols)
    df, mean, stddev, n_cells = _with_moments(sums, moments, group_cols, grid)
    return df.withColumn(
        "g_score",
        standard_g_score(mean, stddev, F.col("n_block_cells"), F.col("block_sum"), n_cells),
    ).select(*group_cols, *CELL, "n", "n_block_cells", "block_sum", "g_score")


def score_order() -> list[Column]:
    """Hottest first; ties by ``x, y, z`` ascending; null scores last."""
    return [F.col("g_score").desc_nulls_last(), F.col("x").asc(), F.col("y").asc(),
            F.col("z").asc()]


def top_cells(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scored cells in rank order (a distributed top-k, no global sort)."""
    return scored.orderBy(*score_order()).limit(k)


def rank_cells(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every scored cell with a consecutive ``rank`` from 1 in score order.

    ``global_rank`` spreads the ranking over range partitions, so no task holds every
    cell.  With ``group_cols`` each group is ranked on its own.
    """
    if not group_cols:
        return global_rank(scored, score_order())
    w = Window.partitionBy(*group_cols).orderBy(*score_order())
    return scored.withColumn("rank", F.row_number().over(w).cast("bigint"))


def rank_top_cells(top: DataFrame) -> DataFrame:
    """Ranks for an already-limited top list (at most ``k`` rows, one window)."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*score_order())).cast("bigint"))


def top_cells_per_group(scored: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` best cells of each group with ``rank``; the limit is pushed into the window."""
    w = Window.partitionBy(*group_cols).orderBy(*score_order())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def hot_cells(points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 50,
              ts: str = "pickup_ts") -> DataFrame:
    """End to end: the ``k`` hottest cells of valid points (``lon, lat`` and a time),
    by the project's score, hottest first, as ``x, y, z``."""
    counts = cell_counts(assign_cells(points, grid, ts=ts), grid)
    return top_cells(score_cells(counts, grid), k).select(*CELL)


def hot_cells_standard(points: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 50,
                       ts: str = "pickup_ts") -> DataFrame:
    """The ``k`` hottest in-grid cells by the published Gi*, with ``g_score``."""
    counts = cell_counts(assign_cells(points, grid, ts=ts), grid)
    return top_cells(standard_scores(counts, grid), k).select(*CELL, "g_score")
