"""The space-time grid used by hot-cell analysis.

A cell is ``(x, y, z)`` with ``x = floor(lon / step)`` and ``y = floor(lat / step)``
computed in doubles, and ``z`` a time step (day of month by default, or day of year).
Bounds are inclusive cell indices.  The default grid covers New York City at 0.01
degrees and one month of days: x in [-7450, -7370], y in [4050, 4090], z in [1, 31],
so it holds 81 x 41 x 31 = 102,951 cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_UNITS = ("day_of_month", "day_of_year")


@dataclass(frozen=True)
class Grid:
    """Cell size in degrees, inclusive integer cell bounds and the time unit."""

    step: float = 0.01
    x_min: int = -7450
    x_max: int = -7370
    y_min: int = 4050
    y_max: int = 4090
    z_min: int = 1
    z_max: int = 31
    time_unit: str = "day_of_month"

    def __post_init__(self) -> None:
        if not self.step > 0:
            raise ValueError(f"grid step must be positive, got {self.step}")
        if self.x_min > self.x_max or self.y_min > self.y_max or self.z_min > self.z_max:
            raise ValueError("grid bounds must satisfy min <= max on every axis")
        if self.time_unit not in TIME_UNITS:
            raise ValueError(f"time_unit must be one of {TIME_UNITS}, got {self.time_unit!r}")

    @property
    def n_cells(self) -> int:
        """Number of cells, empty ones included."""
        return (
            (self.x_max - self.x_min + 1)
            * (self.y_max - self.y_min + 1)
            * (self.z_max - self.z_min + 1)
        )

    def cell_x(self, lon: Column) -> Column:
        return F.floor(lon / F.lit(self.step))

    def cell_y(self, lat: Column) -> Column:
        return F.floor(lat / F.lit(self.step))

    def cell_z(self, ts: Column) -> Column:
        unit = F.dayofmonth(ts) if self.time_unit == "day_of_month" else F.dayofyear(ts)
        return unit.cast("bigint")

    def contains_cell(self, x: Column, y: Column, z: Column) -> Column:
        """True when the cell index lies inside the inclusive bounds."""
        return (
            x.between(self.x_min, self.x_max)
            & y.between(self.y_min, self.y_max)
            & z.between(self.z_min, self.z_max)
        )

    def block_cells_in_grid(self, x: Column, y: Column, z: Column) -> Column:
        """Number of cells of the 3 x 3 x 3 block around (x, y, z) that lie in the grid."""

        def span(c: Column, lo: int, hi: int) -> Column:
            return (F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1).cast("bigint")

        return span(x, self.x_min, self.x_max) * span(y, self.y_min, self.y_max) * span(
            z, self.z_min, self.z_max
        )


DEFAULT_GRID = Grid()

# Day-of-year variant of the default grid: z in [1, 366], 1,215,486 cells.
DAY_OF_YEAR_GRID = Grid(z_max=366, time_unit="day_of_year")

# Half-size cells over the same area: 161 x 81 x 31 = 404,271 cells.
FINE_GRID = Grid(step=0.005, x_min=-14900, x_max=-14740, y_min=8100, y_max=8180)
