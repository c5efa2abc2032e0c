"""Headerless text files in the original exchange formats.

* Points: one ``x,y`` per line (tab-separated file, so the whole point is one field).
* Rectangles: one ``x1,y1,x2,y2`` per line.
* Trips: ``;``-separated lines; field 1 is the pickup time, field 5 the ``(x,y)`` pickup.

Readers parse once at the scan into typed columns and keep the original text.  With
``on_invalid="error"`` (the default) a bad row fails the job with a message naming the
text; with ``"drop"`` bad rows are left out, with ``"keep"`` they stay.  The error is raised by the executors
(``raise_error``) when the row is read, so no extra pass over the data is made.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.sources import loaders

ON_INVALID = ("error", "drop", "keep")


def _check(on_invalid: str) -> None:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")


#: Values that hold the separator, quotes or line breaks are quoted, quotes doubled.
_QUOTED = {"header": False, "escape": '"'}


def _with_open_quote(lines: DataFrame) -> DataFrame:
    """Lines with an odd number of quotes.  Most have none, which is quick to see; only the others are counted."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return lines.where(F.col("value").contains('"')).where(quotes % 2 == 1)


def _read_records(spark: SparkSession, path: str, sep: str, schema: str) -> DataFrame:
    """Records of one text file or a folder of them, with the columns that folder names give.

    A file can only be read by many tasks if every line is a record.  A line with an odd
    number of quotes tells that a quoted value goes on in the next one, so a first pass looks
    for such lines, and just the files that have them are read in one piece each.
    """
    lines = spark.read.text(path)
    found = _with_open_quote(lines).select("_metadata.file_path").distinct().collect()
    options = {"schema": schema, "sep": sep, **_QUOTED}
    if not found:
        return spark.read.csv(path, **options)
    # Spark writes the start of a path with one slash here and with several there.
    broken = {re.sub(r":/+", ":/", row[0]) for row in found}
    files: dict[bool, list[str]] = {True: [], False: []}
    for name in lines.inputFiles():
        files[re.sub(r":/+", ":/", name) in broken].append(unquote(name))
    if not files[False]:
        return spark.read.csv(path, multiLine=True, **options)
    # Names of sub-folders are columns only below a given base.
    reader = spark.read.option("basePath", path) if len(lines.columns) > 1 else spark.read
    return reader.csv(files[True], multiLine=True, **options).unionByName(
        reader.csv(files[False], multiLine=False, **options))


def _apply(df: DataFrame, ok: Column, message: Column, on_invalid: str) -> DataFrame:
    if on_invalid == "keep":
        return df
    if on_invalid == "drop":
        return df.where(ok)
    guard = F.when(~ok, F.raise_error(message)).otherwise(F.lit(True))
    return df.where(guard)


def read_points(spark: SparkSession, path: str, on_invalid: str = "error") -> DataFrame:
    """``point, lon, lat`` from a headerless file with one point per line."""
    _check(on_invalid)
    raw = _read_records(spark, path, "\t", "point STRING")
    parsed = loaders.with_point(raw, "point")
    msg = F.concat(F.lit("invalid point: "), F.coalesce(F.col("point"), F.lit("null")))
    return _apply(parsed, F.col("point_ok"), msg, on_invalid).select("point", "lon", "lat")


def read_rectangles(spark: SparkSession, path: str, on_invalid: str = "error") -> DataFrame:
    """``rectangle, xmin, ymin, xmax, ymax`` from a headerless file, one per line."""
    _check(on_invalid)
    raw = _read_records(spark, path, "\t", "rectangle STRING")
    parsed = loaders.with_rectangle(raw)
    msg = F.concat(F.lit("invalid rectangle: "), F.coalesce(F.col("rectangle"), F.lit("null")))
    return _apply(parsed, F.col("rect_ok"), msg, on_invalid).select(
        "rectangle", "xmin", "ymin", "xmax", "ymax"
    )


def read_trips(
    spark: SparkSession,
    path: str,
    on_invalid: str = "error",
    require_time: bool = True,
) -> DataFrame:
    """``pickup_time, pickup_point, pickup_ts, lon, lat`` from ``;``-separated trips.

    Columns that the folder names give (``source_file=...``) follow.  With ``on_invalid``
    "keep" every record stays, with nulls for what is invalid.
    Fields other than the time (``_c1``) and the point (``_c5``) are ignored.  When
    ``require_time`` is false a bad time does not make the row invalid (hot-zone
    counting never reads the time).
    """
    _check(on_invalid)
    # A declared schema: the first line of a file may be short.
    raw = _read_records(spark, path, ";", ", ".join(f"_c{i} STRING" for i in range(6)))
    folders = raw.columns[6:]
    trips = raw.select(F.col("_c1").alias("pickup_time"), F.col("_c5").alias("pickup_point"), *folders)
    parsed = loaders.parse_taxi_trips(trips, reasons=False)
    ok = F.col("point_ok") & (F.col("time_ok") if require_time else F.lit(True))
    msg = F.concat(
        F.lit("invalid trip: "),
        F.coalesce(F.col("pickup_time"), F.lit("null")),
        F.lit(";"),
        F.coalesce(F.col("pickup_point"), F.lit("null")),
    )
    return _apply(parsed, ok, msg, on_invalid).select(
        "pickup_time", "pickup_point", "pickup_ts", "lon", "lat", *folders
    )


def write_rows(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
    drop: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with headerless CSV.

    With ``order_by`` the rows go to one file in that order (the sort runs in one
    task, so use it for reports, not bulk data).  Fields holding commas, such as
    rectangle text, are quoted; blanks around values are kept.
    """
    out = df
    if order_by:
        out = out.repartition(1).sortWithinPartitions(*order_by)
    if drop:
        out = out.drop(*drop)
    # Spark's CSV writer trims blanks around values by default; texts such as padded
    # rectangles must be written as they are.
    out.write.mode("overwrite").csv(
        path, header=False, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def write_count_reports(spark: SparkSession, counts: DataFrame, prefix: str,
                        parallelism: int = 8) -> None:
    """One report per row of ``counts`` (``task_id, query, n_rows``).

    Report ``i`` goes to ``<prefix><i>`` as a headerless file of one column and two
    lines: the query name, then the count.  Earlier reports are overwritten.  Rows
    with a null count (rejected requests) write ``null`` as the count.  ``counts``
    is a short report (one row per request); its files are written concurrently.
    """
    lines = counts.select(
        "task_id",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("line"), F.col("query").alias("value")),
                F.struct(
                    F.lit(1).alias("line"),
                    F.coalesce(F.col("n_rows").cast("string"), F.lit("null")).alias("value"),
                ),
            )
        ).alias("l"),
    ).select("task_id", "l.line", "l.value")
    def write_one(task) -> None:
        write_rows(
            lines.where(F.col("task_id") == task).select("value", "line"),
            f"{prefix}{task}",
            order_by=["line"],
            drop=["line"],
        )

    tasks = [row["task_id"] for row in counts.select("task_id").collect()]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write_one, tasks))


def write_report(df: DataFrame, path: str, schema: str, order_by: Sequence[str | Column],
                 drop: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as one ordered headerless CSV file and return the file's rows.

    The returned DataFrame reads the written file with ``schema``, so callers get
    exactly what was delivered, in file order, without computing the result twice.
    """
    write_rows(df, path, order_by=order_by, drop=drop)
    return df.sparkSession.read.csv(
        path, schema=schema, multiLine=True, **_QUOTED,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
