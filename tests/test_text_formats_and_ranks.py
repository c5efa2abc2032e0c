"""Text files with awkward records, and ranks over many partitions."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from geospot.operators.ranking import global_rank
from geospot.operators.spatial_joins import distance_join, salt_hot_keys
from geospot.sources.csv_io import _with_open_quote, read_rectangles, read_trips, write_report


def test_ranks_are_consecutive_with_extra_columns(spark):
    rows = spark.range(300_000).select(
        F.xxhash64("id").alias("score"), "id", F.repeat(F.lit("x"), 20).alias("note"), F.rand(1).alias("other"))
    ranked = global_rank(rows.repartition(7), [F.col("score").desc()], partitions=8)
    found = ranked.orderBy(F.desc("score")).select("rank").toPandas()["rank"]
    assert (found.to_numpy() == range(1, 300_001)).all()


def test_trips_may_begin_with_a_short_record(spark, scratch):
    folder = os.path.join(scratch, "short-first")
    os.makedirs(folder)
    with open(os.path.join(folder, "trips.csv"), "w") as out:
        out.write('CMT;2009-01-05 10:00:00\nVTS;2009-01-05 11:00:00;;1;2.5;(-73.9,40.7);"a;""b""\n";1;;;9\n')
    found = read_trips(spark, folder, on_invalid="keep").collect()
    assert [(r["pickup_ts"].hour, r["lon"], r["lat"]) for r in found] == [(10, None, None), (11, -73.9, 40.7)]
    assert read_trips(spark, folder, on_invalid="drop").count() == 1


def test_a_line_break_in_a_zone_text_survives_the_report(spark, scratch):
    rows = [("0,0,1,1,first\nsecond", 3), ('0,0,2,2,"quoted"', 4), (" 0 , 0 , 3 , 3 ", 5)]
    path = os.path.join(scratch, "zone-report")
    report = write_report(spark.createDataFrame(rows, "rectangle string, n bigint"), path,
                          "rectangle string, n bigint", ["n"])
    assert [tuple(r) for r in report.collect()] == rows
    only = os.path.join(scratch, "zone-texts")
    spark.createDataFrame(rows, "rectangle string, n bigint").select("rectangle").write.options(
        escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(only, sep="\t")
    assert {r["rectangle"] for r in read_rectangles(spark, only).collect()} == {text for text, _ in rows}


def test_only_files_with_line_breaks_in_values_are_read_whole(spark, scratch):
    """A large plain file is split among tasks; a small one has a value with a line break."""
    folder = os.path.join(scratch, "mixed")
    for name in ("plain", "broken"):
        os.makedirs(os.path.join(folder, f"source={name} 1%"))
    with open(os.path.join(folder, "source=plain 1%", "trips.csv"), "w") as out:
        out.writelines(f"CMT;2009-01-05 10:00:00;;;;(-73.9,{k % 90})\n" for k in range(40_000))
    with open(os.path.join(folder, "source=broken 1%", "trips.csv"), "w") as out:
        out.write('"C\nMT";2009-01-05 11:00:00;;;;"(-73.9,40.7)"\nVTS;2009-01-05 12:00:00;;;;(1,2)\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = read_trips(spark, folder)
        assert found.rdd.getNumPartitions() > 8
        counts = found.groupBy("source", F.hour("pickup_ts").alias("hour")).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {tuple(row) for row in counts} == {("plain 1%", 10, 40_000), ("broken 1%", 11, 1), ("broken 1%", 12, 1)}


def test_only_lines_with_quotes_are_searched_for_open_ones(spark, scratch):
    """Every line of a delivery is looked at, so lines without a quote must cost little."""
    path = f"{scratch}/open-quotes.txt"
    texts = ['', ' ', ';;', 'a;b', '"a;b"', 'a;"b', 'b";c', '"', '""', '"""', 'é;"é', 'é;é']
    with open(path, "wb") as file:  # the last line, made up for this test, is not valid UTF-8
        file.write("\n".join(texts).encode() + b'\ncaf\xe9;x\n')
    found = _with_open_quote(spark.read.text(path))
    assert sorted(row[0] for row in found.collect()) == sorted(text for text in texts if text.count('"') % 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("Contains(") < plan.find("translate(")


def test_every_pair_of_a_crowded_cell_is_found_by_many_tasks(spark):
    """Six of ten points lie in one cell; no salt of it holds most of the points."""
    points = spark.range(4_000).select(
        "id", F.when(F.col("id") % 10 < 6, 0.05).otherwise(F.col("id") / 10).alias("lon"),
        (F.col("id") % 7 / 1000).alias("lat"))
    other = points.toDF("other", "other_lon", "other_lat").where("other % 20 = 0")
    pairs = distance_join(points, other, 0.1, right_lon="other_lon", right_lat="other_lat", hot_key_rows=500)
    rows = [(r["id"], r["lon"], r["lat"]) for r in points.collect()]
    expected = sum(math.dist(a[1:], b[1:]) <= 0.1 for b in rows if b[0] % 20 == 0 for a in rows)
    assert pairs.count() == pairs.distinct().count() == expected
    left, _, keys = salt_hot_keys(points.select("id", F.floor(F.col("lon") / 0.1).alias("x")),
                                  points.select(F.floor(F.col("lon") / 0.1).alias("x")).distinct(), ["x"], 500)
    assert left.groupBy(*keys).count().agg(F.max("count")).first()[0] < 200


def test_every_hot_key_is_split(spark):
    single = spark.range(20_000).select((F.when(F.col("id") < 12_000, 0).otherwise(F.col("id") % 20 + 1)).alias("k"), "id")
    multi = spark.range(21).select(F.col("id").cast("int").alias("k"), F.lit("x").alias("y"))
    left, right, keys = salt_hot_keys(single.withColumn("k", F.col("k").cast("int")), multi, ["k"], 100)
    assert left.join(right, keys).count() == 20_000
    assert left.groupBy(*keys).count().agg(F.max("count")).first()[0] < 1_000
