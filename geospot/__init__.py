"""geospot: spatial queries and space-time hot-spot analysis of point tables on Spark.

Operators are plain functions from DataFrames to DataFrames built from Spark's own
expressions (``geospot.operators``); readers and writers live in ``geospot.sources``,
column expressions and SQL functions in ``geospot.functions``, end-to-end jobs over a
folder of raw tables in ``geospot.plans`` and streaming jobs in ``geospot.streaming``.
"""

from geospot.grid import DAY_OF_YEAR_GRID, DEFAULT_GRID, FINE_GRID, Grid

__all__ = ["DAY_OF_YEAR_GRID", "DEFAULT_GRID", "FINE_GRID", "Grid"]
