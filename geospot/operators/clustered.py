"""Trips stored along a curve through place and time, for lookups that read little.

Rows are sorted by a Z-order code of their 0.01-degree cell and day, so rows that lie
near each other in all three land in the same files and row groups.  The smallest and
largest values that Parquet keeps for each row group and page then let a scan pass over
everything outside the area and period asked for.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.operators.filters import range_query

BITS = 16
#: Row groups small enough to pass over most of a store, and pages within them.
ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 2_000


def curve_code(lon: Column, lat: Column, day: Column) -> Column:
    """The bits of cell x, cell y and day in turns, the highest first.

    Values beyond the globe or the years 1970 to 2149 share the code of the border: the
    code decides only where a row is stored.
    """
    places = [F.floor(F.greatest(F.lit(-180.0), F.least(F.lit(180.0), lon)) * 100) + 18_000,
              F.floor(F.greatest(F.lit(-90.0), F.least(F.lit(90.0), lat)) * 100) + 9_000,
              F.greatest(F.lit(0), F.least(F.lit((1 << BITS) - 1), F.unix_date(day))).cast("bigint")]
    bits = (F.shiftleft(F.shiftright(place, bit).bitwiseAND(F.lit(1).cast("bigint")), 3 * bit + axis)
            for axis, place in enumerate(places) for bit in range(BITS))
    return reduce(Column.bitwiseOR, bits)


def write_clustered(pickups: DataFrame, folder: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store rows with ``trip_id, lon, lat, pickup_ts`` in a new ``folder``, along the curve.

    A place and day that hold very many trips are spread over several tasks by ``trip_id``.
    """
    day = F.to_date("pickup_ts")
    coded = pickups.withColumn("pickup_date", day).withColumn(
        "_code", curve_code(F.col("lon"), F.col("lat"), F.col("pickup_date")))
    (
        coded.repartitionByRange("_code", "trip_id").sortWithinPartitions("_code").drop("_code")
        .write.option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", PAGE_ROWS)
        .parquet(folder)
    )


def lookup_clustered(spark: SparkSession, folder: str, rectangle: str, first: dt.date, last: dt.date) -> DataFrame:
    """Stored rows inside or on the rectangle with a pickup from ``first`` to ``last``, both included.

    All conditions are on plain columns, so they reach the Parquet scan.
    """
    stored = spark.read.parquet(folder).where(F.col("pickup_date").between(F.lit(first), F.lit(last)))
    return range_query(stored, rectangle)
