"""Consecutive numbers within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geospot.llm.store import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 on within ``group`` by ``order``, and the group's ``total``.

    Rows are dealt out by ranges of group and order, so a large group fills several tasks.
    Each task numbers its own part of a group; the sizes of the parts before it are added.
    ``group`` must not be null.  Rows that are equal in ``order`` are numbered in any order.
    """
    parts = stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")),
        "numbered")
    whole = Window.partitionBy(group)
    runs = parts.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first")).select(
        group, "_part", "_first", F.sum("_n").over(whole).alias("total"),
        (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before"))
    return parts.join(runs, [group, "_part"]).select(
        *rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "total")
