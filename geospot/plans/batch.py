"""Run a batch of spatial query requests and report each result's row count.

A request names one of six queries (any case, blanks around the name ignored) and
its arguments: table names, then rectangle or centre text and a distance.  Each
request is checked on the driver (known name, exact argument count, tables present,
literals that parse); a bad request is reported as ``rejected`` and does not stop the
others.  Accepted requests run as ordinary distributed jobs, several at a time.

The batch itself is a short command list (one row per request), so it is read to the
driver; the data each request touches never is.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geospot.operators import filters, hotcells, spatial_joins, zones
from geospot.operators.ranking import global_rank
from geospot.session import job_dir
from geospot.sources import loaders
from geospot.sources.csv_io import write_count_reports, write_rows
from geospot.sources.tables import read_table, table_path

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# Query name -> number of arguments.
ARITY = {
    "rangequery": 2,
    "rangejoinquery": 2,
    "distancequery": 3,
    "distancejoinquery": 3,
    "hotzoneanalysis": 2,
    "hotcellanalysis": 1,
}


class Rejected(ValueError):
    """A request that cannot run: unknown name, wrong arity, missing table, bad literal."""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    try:
        df = read_table(spark, data_dir, name)
        df.schema  # resolves the path now, so a missing table is rejected here
        return df
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise Rejected(f"table {name!r} is missing") from exc


def _points(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = _table(spark, data_dir, name)
    col = "pickup_point" if "pickup_point" in df.columns else "point"
    if col not in df.columns:
        raise Rejected(f"table {name!r} has no point column")
    return loaders.with_point(df.select(col), col).where(F.col("point_ok"))


def _rectangles(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = _table(spark, data_dir, name)
    if "rectangle" not in df.columns:
        raise Rejected(f"table {name!r} has no rectangle column")
    return zones.valid_rectangles(df.select("rectangle"))


def _literal(parse: Callable, text: str):
    try:
        return parse(text)
    except ValueError as exc:
        raise Rejected(str(exc)) from exc


def build_request(spark: SparkSession, data_dir: str, query: str, args: list[str]) -> DataFrame:
    """The result rows of one request; raises ``Rejected`` when it cannot run."""
    if query not in ARITY:
        raise Rejected(f"unknown query {query!r}")
    if len(args) != ARITY[query]:
        raise Rejected(f"{query} takes {ARITY[query]} arguments, got {len(args)}")
    if query == "rangequery":
        rect = _literal(filters.parse_rectangle_text, args[1])
        return filters.range_query(_points(spark, data_dir, args[0]), rect)
    if query == "rangejoinquery":
        points = _points(spark, data_dir, args[0]).select("lon", "lat")
        rects = _rectangles(spark, data_dir, args[1]).select("xmin", "ymin", "xmax", "ymax")
        return spatial_joins.range_join(rects, points)
    if query == "distancequery":
        center = _literal(filters.parse_point_text, args[1])
        d = _literal(filters.parse_number, args[2])
        return filters.distance_query(_points(spark, data_dir, args[0]), center, d)
    if query == "distancejoinquery":
        d = _literal(filters.parse_number, args[2])
        left = _points(spark, data_dir, args[0]).select("lon", "lat")
        right = _points(spark, data_dir, args[1]).select(
            F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r")
        )
        return spatial_joins.distance_join(left, right, d, right_lon="lon_r", right_lat="lat_r")
    if query == "hotzoneanalysis":
        trips = _points(spark, data_dir, args[0])
        zone_rows = _table(spark, data_dir, args[1])
        if "rectangle" not in zone_rows.columns:
            raise Rejected(f"table {args[1]!r} has no rectangle column")
        return zones.zone_counts(zone_rows.select("rectangle"), trips)
    # hotcellanalysis
    raw = _table(spark, data_dir, args[0])
    if not {"pickup_point", "pickup_time"} <= set(raw.columns):
        raise Rejected(f"table {args[0]!r} has no pickup point and time")
    pickups = loaders.parse_taxi_trips(raw.select("pickup_point", "pickup_time"), reasons=False)
    cells = hotcells.assign_cells(pickups.where(F.col("point_ok") & F.col("time_ok")))
    scored = hotcells.score_cells(hotcells.cell_counts(cells))
    return hotcells.top_cells(scored, 50)


def count_request(spark: SparkSession, data_dir: str, query: str, args: list[str]) -> int:
    """Row count of one request's result.

    Join results are counted without producing their rows: points collapse to
    weighted distinct locations and only weight products are summed, so a location
    holding a third of all rows costs one row, not a third squared of pairs.
    """
    if query == "rangejoinquery" and len(args) == 2:
        points = _points(spark, data_dir, args[0]).select("lon", "lat")
        rects = _rectangles(spark, data_dir, args[1]).select("xmin", "ymin", "xmax", "ymax")
        counts = zones.count_points_in(rects.withColumn("_one", F.lit(1)), points, ["_one"])
        return int(counts.agg(F.coalesce(F.sum("n_points"), F.lit(0))).first()[0])
    if query == "distancejoinquery" and len(args) == 3:
        d = _literal(filters.parse_number, args[2])
        left = spatial_joins.weighted_points(_points(spark, data_dir, args[0]).select("lon", "lat"))
        right = spatial_joins.weighted_points(_points(spark, data_dir, args[1]).select("lon", "lat"))
        pairs = spatial_joins.distance_join(
            left.withColumnRenamed("w", "wl"),
            right.select(F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r"),
                         F.col("w").alias("wr")),
            d, right_lon="lon_r", right_lat="lat_r",
        )
        total = pairs.agg(F.coalesce(F.sum(F.col("wl") * F.col("wr")), F.lit(0))).first()[0]
        return int(total)
    return build_request(spark, data_dir, query, args).count()


def _run_one(spark: SparkSession, data_dir: str, task_id: int, name: str, args: list[str]):
    query = (name or "").strip().lower()
    try:
        args = list(args or [])
        if query not in ARITY:
            raise Rejected(f"unknown query {query!r}")
        if len(args) != ARITY[query]:
            raise Rejected(f"{query} takes {ARITY[query]} arguments, got {len(args)}")
        return (task_id, query, count_request(spark, data_dir, query, args), "ok")
    except Rejected:
        return (task_id, query, None, "rejected")


def spatial_task_batch(
    spark: SparkSession,
    data_dir: str,
    report_prefix: str | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """``task_id, query, n_rows, status`` for every request of ``task_requests``.

    Also writes one count report per request to ``<report_prefix><task_id>`` (default
    under ``spark.checkpoint.dir``): the query name, then the count, overwriting
    earlier reports.
    """
    requests = read_table(spark, data_dir, "task_requests").orderBy("task_id").collect()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(
            pool.map(
                lambda r: _run_one(spark, data_dir, r["task_id"], r["task_name"], r["args"]),
                requests,
            )
        )
    report = spark.createDataFrame(results, RESULT_SCHEMA)
    prefix = report_prefix or (
        job_dir(spark, "spatial_task_batch", table_path(data_dir, "task_requests")) + "/output"
    )
    write_count_reports(spark, report, prefix)
    return report


def hot_spot_task_rows(spark: SparkSession, data_dir: str, out_prefix: str | None = None) -> DataFrame:
    """The result rows of every hot-zone and hot-cell request of ``task_requests``.

    Returns ``task_id``, ``position`` (from 1 in the result's own order), ``rectangle`` and
    ``n_points`` of a zone, ``x, y, z`` of a cell.  Each request's rows are also written to
    ``<out_prefix><task_id>`` (default under ``spark.checkpoint.dir``) as headerless CSV,
    overwriting earlier ones.  Requests that cannot run yield no rows.
    """
    prefix = out_prefix or (
        job_dir(spark, "hot_spot_task_rows", table_path(data_dir, "task_requests")) + "/rows")
    columns = {"rectangle": "string", "n_points": "bigint", "x": "bigint", "y": "bigint", "z": "bigint"}
    rows = spark.createDataFrame([], ", ".join(
        ["task_id bigint", "position int", *(f"{name} {kind}" for name, kind in columns.items())]))
    for request in read_table(spark, data_dir, "task_requests").orderBy("task_id").collect():
        query = (request["task_name"] or "").strip().lower()
        if query not in ("hotzoneanalysis", "hotcellanalysis"):
            continue
        try:
            found = build_request(spark, data_dir, query, list(request["args"] or []))
        except Rejected:
            continue
        if query == "hotzoneanalysis":
            shown, ranked = ["rectangle", "n_points"], global_rank(found, [F.col("rectangle")])
        else:
            shown, ranked = ["x", "y", "z"], hotcells.rank_top_cells(found).checkpoint()
        write_rows(ranked.select(*shown, "rank"), f"{prefix}{request['task_id']}", order_by=["rank"], drop=["rank"])
        rows = rows.union(ranked.select(
            F.lit(request["task_id"]).cast("bigint"), F.col("rank").cast("int"),
            *(F.col(name) if name in shown else F.lit(None).cast(kind) for name, kind in columns.items())))
    return rows
