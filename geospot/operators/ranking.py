"""Consecutive ranks over a whole table without collecting it into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single task.
``global_rank`` instead range-partitions the rows by the sort key, sorts each
partition, numbers rows inside each partition and adds the number of rows in all
earlier partitions.  Only one count per partition crosses the network to build those
offsets, and it is broadcast back (one row per partition).  The numbered rows are
checkpointed first: the offsets and the result must see the same partitions, and a range
shuffle that is planned twice may draw different borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row index inside a partition, from monotonically_increasing_id's layout:
# the partition id sits in the upper 31 bits, the row number in the lower 33.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = 1, 2, 3, ... in ``order`` (ties must already be broken)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint()
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + within + 1)
        .drop("_part", "_mid", "_offset")
    )
