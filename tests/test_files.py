"""Readers and writers of the headerless text formats, checked by exact round trips."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from geospot.sources import csv_io


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")


def _read_single_csv(folder):
    files = [f for f in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    with open(files[0], newline="") as f:
        return list(csv.reader(f))


def test_points_round_trip_and_invalid_rows(spark, tmp_path):
    # Made-up point lines; the extra ones below are deliberately malformed.
    good = ["-73.985000,40.755000", " 1 , 2 ", "1,2,3"]
    _write_lines(str(tmp_path / "pts"), good)
    rows = csv_io.read_points(spark, str(tmp_path / "pts")).collect()
    assert [(r["lon"], r["lat"]) for r in rows] == [(-73.985, 40.755), (1.0, 2.0), (1.0, 2.0)]
    _write_lines(str(tmp_path / "bad"), good + ["1", "a,b", "NaN,0"])
    assert csv_io.read_points(spark, str(tmp_path / "bad"), on_invalid="drop").count() == 3
    with pytest.raises(Exception, match="invalid point"):
        csv_io.read_points(spark, str(tmp_path / "bad")).collect()
    with pytest.raises(ValueError):
        csv_io.read_points(spark, str(tmp_path / "bad"), on_invalid="ignore")


def test_rectangles_and_trips(spark, tmp_path):
    _write_lines(str(tmp_path / "r"), ["2,2,0,0", "-73.8,40.6,-73.7,40.7"])
    r = csv_io.read_rectangles(spark, str(tmp_path / "r")).collect()
    assert (r[0]["xmin"], r[0]["ymax"]) == (0.0, 2.0)
    # A made-up trip line: only the time (field 1) and the pickup (field 5) are read.
    _write_lines(str(tmp_path / "t"), [
        "v;2009-01-15 13:05:00;;;;(-73.985000,40.755000);extra",
        "v;2009-02-30 01:00:00;;;;(-73.985000,40.755000);extra",
    ])
    assert csv_io.read_trips(spark, str(tmp_path / "t"), on_invalid="drop").count() == 1
    assert csv_io.read_trips(spark, str(tmp_path / "t"), require_time=False).count() == 2


def test_sorted_single_file_with_quoted_rectangles(spark, tmp_path):
    df = spark.createDataFrame(
        [("-73.83,40.62,-73.74,40.66", 20), ("-73.79,40.62,-73.70,40.66", 3)],
        "rectangle STRING, n_points BIGINT")
    out = str(tmp_path / "zones")
    csv_io.write_rows(df, out, order_by=["rectangle"])
    csv_io.write_rows(df, out, order_by=["rectangle"])  # overwrites
    assert _read_single_csv(out) == [["-73.79,40.62,-73.70,40.66", "3"],
                                     ["-73.83,40.62,-73.74,40.66", "20"]]
    raw = open(glob.glob(os.path.join(out, "part-*.csv"))[0]).read()
    assert raw.startswith('"-73.79')


def test_count_reports_hold_name_then_count(spark, tmp_path):
    counts = spark.createDataFrame([(0, "rangequery", 4), (3, "knnquery", None)],
                                   "task_id BIGINT, query STRING, n_rows BIGINT")
    prefix = str(tmp_path / "output")
    csv_io.write_count_reports(spark, counts, prefix)
    assert _read_single_csv(prefix + "0") == [["rangequery"], ["4"]]
    assert _read_single_csv(prefix + "3") == [["knnquery"], ["null"]]


def test_hot_zone_and_hot_cell_reports_are_written_in_order(spark, small_dir, tmp_path):
    from geospot.plans import hotcells, zones

    out = str(tmp_path / "zones")
    returned = [tuple(r) for r in zones.hot_zone_analysis(spark, small_dir, out_dir=out).collect()]
    written = _read_single_csv(out)
    assert [(t, int(n)) for t, n in written] == returned
    texts = [t for t, _ in written]
    assert texts == sorted(texts, key=lambda t: t.encode())
    raw = open(glob.glob(os.path.join(out, "part-*.csv"))[0]).read()
    assert raw.startswith('"')  # rectangle text holds commas, so it is quoted

    out = str(tmp_path / "cells")
    cells = [tuple(r) for r in hotcells.hot_cell_analysis(spark, small_dir, out_dir=out).collect()]
    assert [tuple(int(v) for v in row) for row in _read_single_csv(out)] == cells
    assert len(cells) == 50
