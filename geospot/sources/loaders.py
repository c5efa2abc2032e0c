"""Typed loads of the raw tables, with a quarantine for rows that cannot be parsed.

Each loader returns one DataFrame holding every input row once, tagged with a
``reason`` that is null for good rows.  ``split_valid`` turns it into the typed table
and the quarantine; ``write_split`` writes both in a single pass over the input,
partitioned by status, so a 100 TB load is scanned once, not once per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geospot.functions.geometry import is_finite, number_fields, point_reason, rectangle_reason
from geospot.functions.timeparse import parse_pickup_time, time_reason

LANDMARK_COLUMNS = ["point_id", "name", "category", "point", "lon", "lat"]
RIDE_REQUEST_COLUMNS = [
    "request_id", "customer_id", "requested_at", "received_at", "lon", "lat", "channel",
]
TRIP_COLUMNS = [
    "trip_id", "loaded_at", "source_file", "pickup_ts", "lon", "lat", "point_ok", "time_ok",
]
AREA_COLUMNS = ["area_id", "area_code", "rectangle", "xmin", "ymin", "xmax", "ymax"]


def parse_once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` computed exactly once per row.

    Parsing text is the costly part of every job.  Catalyst pushes filters below
    projections by substituting the projected expressions, and filters get no
    common-subexpression elimination, so a predicate on a parsed column would parse
    the text again for every reference.  Producing the parsed values from a
    one-element ``inline`` generator stops that: predicates stay above it and read
    the values as plain columns.  The generator runs in generated code.
    """
    row = F.struct(*[expr.alias(name) for name, expr in fields.items()])
    return df.select("*", F.inline(F.array(row)))


def _point_parts(text_col: str, prefix: str) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Generator fields, derived columns and the validity test of one point column."""
    raw_lon, raw_lat = f"_{prefix}{text_col}_lon", f"_{prefix}{text_col}_lat"
    lon, lat = number_fields(F.col(text_col), 2, strip_parens=True)
    ok = is_finite(F.col(raw_lon)) & is_finite(F.col(raw_lat))
    derived = {
        f"{prefix}lon": F.when(ok, F.col(raw_lon)),
        f"{prefix}lat": F.when(ok, F.col(raw_lat)),
        f"{prefix}point_ok": ok,
    }
    return {raw_lon: lon, raw_lat: lat}, derived, ok


def _finish(parsed: DataFrame, original: list[str], derived: dict[str, Column]) -> DataFrame:
    """Original columns (replaced where re-derived) followed by the new ones, in one step."""
    kept = [F.col(c) if c not in derived else derived[c].alias(c) for c in original]
    added = [expr.alias(name) for name, expr in derived.items() if name not in original]
    return parsed.select(*kept, *added)


def with_point(df: DataFrame, text_col: str, prefix: str = "") -> DataFrame:
    """Add ``lon``, ``lat`` and ``point_ok`` parsed from ``text_col``."""
    fields, derived, _ = _point_parts(text_col, prefix)
    return _finish(parse_once(df, fields), df.columns, derived)


def with_rectangle(df: DataFrame, text_col: str = "rectangle",
                   extra: dict[str, Column] | None = None) -> DataFrame:
    """Add ordered bounds ``xmin, ymin, xmax, ymax`` and ``rect_ok`` parsed from text."""
    names = [f"_{text_col}_{c}" for c in ("x1", "y1", "x2", "y2")]
    parsed = parse_once(df, dict(zip(names, number_fields(F.col(text_col), 4, False))))
    x1, y1, x2, y2 = (F.col(n) for n in names)
    ok = is_finite(x1) & is_finite(y1) & is_finite(x2) & is_finite(y2)
    derived = {
        "xmin": F.when(ok, F.least(x1, x2)),
        "ymin": F.when(ok, F.least(y1, y2)),
        "xmax": F.when(ok, F.greatest(x1, x2)),
        "ymax": F.when(ok, F.greatest(y1, y2)),
        "rect_ok": ok,
    }
    for name, make in (extra or {}).items():
        derived[name] = make(ok) if callable(make) else make
    return _finish(parsed, df.columns, derived)


def parse_landmarks(raw: DataFrame, reasons: bool = True) -> DataFrame:
    """Every landmark row with parsed ``lon, lat`` and a ``reason`` (null when valid)."""
    fields, derived, ok = _point_parts("point", "")
    if reasons:
        derived["reason"] = F.when(~ok, point_reason("point"))
    return _finish(parse_once(raw, fields), raw.columns, derived)


def parse_ride_requests(raw: DataFrame, reasons: bool = True) -> DataFrame:
    """Every request with parsed location, channel lower-cased and trimmed, and a reason."""
    fields, derived, ok = _point_parts("point", "")
    derived["channel"] = F.lower(F.trim("channel"))
    if reasons:
        derived["reason"] = F.when(~ok, point_reason("point"))
    return _finish(parse_once(raw, fields), raw.columns, derived)


def parse_taxi_trips(raw: DataFrame, reasons: bool = True) -> DataFrame:
    """Every trip with pickup time and location parsed once, judged separately.

    A bad time never voids the point and a bad point never voids the time: hot-zone
    jobs read only the point, hot-cell jobs need both.  ``reasons=False`` leaves out
    the ``reason`` column, which only quarantines need.
    """
    fields, derived, point_ok = _point_parts("pickup_point", "")
    fields["_pickup_ts"] = parse_pickup_time(F.col("pickup_time"))
    time_ok = F.col("_pickup_ts").isNotNull()
    derived.update({"pickup_ts": F.col("_pickup_ts"), "time_ok": time_ok})
    if reasons:
        reason = F.concat_ws(
            "; ",
            F.when(~point_ok, point_reason("pickup_point")),
            F.when(~time_ok, time_reason("pickup_time")),
        )
        derived["reason"] = F.when(~(point_ok & time_ok), reason)
    return _finish(parse_once(raw, fields), raw.columns, derived)


def parse_postal_areas(raw: DataFrame, reasons: bool = True) -> DataFrame:
    """Every postal area with ordered bounds and a reason (null when valid)."""
    if not reasons:
        return with_rectangle(raw)
    return with_rectangle(
        raw, extra={"reason": lambda ok: F.when(~ok, rectangle_reason("rectangle"))}
    )


def split_valid(parsed: DataFrame, columns: list[str], id_col: str) -> tuple[DataFrame, DataFrame]:
    """The typed table (rows without a reason) and the quarantine (rows with one)."""
    good = parsed.where(F.col("reason").isNull()).select(*columns)
    bad = parsed.where(F.col("reason").isNotNull())
    return good, bad


def write_split(
    spark: SparkSession,
    parsed: DataFrame,
    columns: list[str],
    quarantine_columns: list[str],
    out_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Write typed rows and quarantined rows in one pass, then read both back.

    The output is one Parquet table partitioned by ``status`` (``valid`` or
    ``quarantined``); each returned DataFrame reads only its own partition.
    Overwrites ``out_dir``.
    """
    keep = list(dict.fromkeys(columns + quarantine_columns + ["reason"]))
    tagged = parsed.select(*keep).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    # Read back with the written schema so an empty load still has its columns.
    table = spark.read.schema(tagged.schema).parquet(out_dir)
    good = table.where(F.col("status") == "valid").select(*columns)
    bad = table.where(F.col("status") == "quarantined").select(*quarantine_columns, "reason")
    return good, bad


ON_INVALID = ("error", "drop")


def _guard(df: DataFrame, ok: Column, message: Column, on_invalid: str) -> DataFrame:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, got {on_invalid!r}")
    if on_invalid == "drop":
        return df.where(ok)
    return df.where(F.when(~ok, F.raise_error(message)).otherwise(F.lit(True)))


def pickup_points(trips: DataFrame, on_invalid: str = "error",
                  require_time: bool = True) -> DataFrame:
    """Raw trips as typed pickups: ``pickup_ts, lon, lat`` added, parentheses stripped.

    With ``on_invalid="error"`` a row with a bad point (or, when ``require_time``, a
    bad time) fails the job, naming the text; with ``"drop"`` it is left out.  Each
    field is judged on its own, so ``require_time=False`` keeps rows whose only fault
    is the time.
    """
    parsed = parse_taxi_trips(trips, reasons=False)
    ok = F.col("point_ok") & (F.col("time_ok") if require_time else F.lit(True))
    message = F.concat(
        F.lit("invalid trip pickup: "),
        F.coalesce(F.col("pickup_time"), F.lit("null")), F.lit(" "),
        F.coalesce(F.col("pickup_point"), F.lit("null")),
    )
    return _guard(parsed, ok, message, on_invalid).drop("point_ok", "time_ok")


def normalize_rectangles(df: DataFrame, col: str = "rectangle",
                         on_invalid: str = "error") -> DataFrame:
    """A zone table with ordered bounds ``xmin, ymin, xmax, ymax``, whatever corners it
    holds; invalid rectangles fail the job (``"error"``) or are left out (``"drop"``)."""
    parsed = with_rectangle(df, col)
    message = F.concat(F.lit("invalid rectangle: "), F.coalesce(F.col(col), F.lit("null")))
    return _guard(parsed, F.col("rect_ok"), message, on_invalid).drop("rect_ok")
