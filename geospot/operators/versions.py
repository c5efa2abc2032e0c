"""Current state of keyed records that are re-sent over time.

``latest_by_key`` keeps, for every key, the row with the greatest version column.
It is an aggregation (``max_by`` over a struct of the row), not a window: partial
aggregation collapses repeats map-side before the shuffle, and no key's rows are
ever held together in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [T.StructField("delivery", T.StringType()), T.StructField("part", T.LongType())]
)


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (rows with a tie are
    expected to be identical copies)."""
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*others), F.col(version)).alias("_row")
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_deliveries(
    spark: SparkSession,
    source: DataFrame,
    target_dir: str,
    key: str,
    version: str,
    delivery_col: str,
    deliveries: list[str] | None = None,
) -> DataFrame:
    """Merge the new deliveries of ``source`` into a keyed target, restartably.

    Deliveries are the values of ``delivery_col``.  All that are not applied yet are read in
    one pass, and only their own latest row for each key is written, as
    ``<target_dir>/parts/<n>``: the cost is what they hold, not what the target has grown
    to.  Only after that part is complete are its deliveries appended, all at once, to the
    applied log ``<target_dir>/applied``.  A restart reads the log, skips applied deliveries
    and overwrites an unlogged part, so nothing is lost or applied twice.

    Returns the target: the latest row of each key over all applied parts, merged when
    it is read.
    """
    log_dir = f"{target_dir}/applied"
    try:
        # One row per applied delivery: a short list, read to the driver.
        applied = {r["delivery"]: r["part"]
                   for r in spark.read.schema(_LOG_SCHEMA).parquet(log_dir).collect()}
    except AnalysisException:  # no log yet: nothing applied
        applied = {}
    if deliveries is None:
        deliveries = [r[0] for r in source.select(delivery_col).distinct()
                      .orderBy(delivery_col).collect()]
    new = sorted(set(deliveries) - set(applied))
    if new:
        part = max(applied.values(), default=0) + 1
        latest = latest_by_key(source.where(F.col(delivery_col).isin(new)), key, version)
        latest.write.mode("overwrite").parquet(f"{target_dir}/parts/{part}")
        spark.createDataFrame([(name, part) for name in new], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_dir)
        applied.update(dict.fromkeys(new, part))
    if not applied:
        return source.limit(0)
    parts = spark.read.schema(source.schema).parquet(*(f"{target_dir}/parts/{part}" for part in sorted(set(applied.values()))))
    return latest_by_key(parts, key, version)
