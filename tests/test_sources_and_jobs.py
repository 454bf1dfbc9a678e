"""Readers and writers round trips, and the warehouse, room and rich-list jobs on small
hand-built tables. All names, reviews and passengers below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import richlist, rooms
from tidewater.sources import files, jdbc

TRICKY = [
    ("1", 'say "hi", ok', "  lead and trail  ", "Ünïcödé ✓", "multi\nline"),
    ("2", "", None, "a,b", "back\\slash"),
    (None, "x", "y", "z", ""),
]
TRICKY_SCHEMA = "a string, b string, c string, d string, e string"


def test_csv_round_trip_keeps_quotes_spaces_newlines(spark, tmp):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    files.write_csv(df, f"{tmp}/t")
    back = files.read_csv_typed(spark, f"{tmp}/t", TRICKY_SCHEMA, multiline=True)
    # CSV cannot tell empty text from NULL; every other value survives

    def fold(rows):
        return sorted((tuple(v if v != "" else None for v in r) for r in rows), key=repr)
    assert fold(back.collect()) == fold(df.collect())


@pytest.mark.parametrize("fmt,codec", [("parquet", "zstd"), ("orc", "zlib"), ("json", "gzip")])
def test_convert_format_is_lossless(spark, tmp, fmt, codec):
    df = spark.createDataFrame(TRICKY, TRICKY_SCHEMA)
    files.convert_format(df, f"{tmp}/{fmt}", fmt, codec)
    back = files.read_format(spark, f"{tmp}/{fmt}", fmt, df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_read_csv_typed_pads_short_lines(spark, tmp):
    path = f"{tmp}/short.csv"
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,x,2\n3,y\n")
    rows = files.read_csv_typed(spark, path, "a int, b string, c int").orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(1, "x", 2), (3, "y", None)]


def test_numeric_series_with_stray_spaces(spark, tmp):
    path = f"{tmp}/series.txt"
    with open(path, "w") as fh:
        fh.write("7,  1.5 ,2,-3e-05\n 8\n9 ,0.1\n")
    got = sorted(tuple(r) for r in files.read_numeric_series(spark, path).collect())
    assert got == [(7, 0, 1.5), (7, 1, 2.0), (7, 2, -3e-05), (9, 0, 0.1)]


def test_json_array_export_and_records_per_file(spark, tmp):
    df = spark.createDataFrame([(2, "b", None), (1, "a", 3.5)], "id int, name string, x double")
    text = files.json_array_text(df, [(F.col("id"), False)]).first()[0]
    assert text == '[{"id":1,"name":"a","x":3.5},{"id":2,"name":"b","x":null}]'
    empty = files.json_array_text(df.where("false"), [(F.col("id"), False)]).first()[0]
    assert empty == "[]"
    os.makedirs(f"{tmp}/in")
    for name, body in [("a.json", text), ("empty.json", "[]"), ("zero.json", "")]:
        with open(f"{tmp}/in/{name}", "w") as fh:
            fh.write(body)
    counts = {os.path.basename(r["file"]): r["records"]
              for r in files.records_per_file(spark, f"{tmp}/in", "*.json", "id long").collect()}
    assert counts == {"a.json": 2, "empty.json": 0, "zero.json": 0}


def test_partitioned_write_bounds_files(spark, tmp):
    rows = [(i, dt.date(2024, 1, 1 + i % 3)) for i in range(100)]
    df = spark.createDataFrame(rows, "id int, day date")
    files.write_partitioned(df, f"{tmp}/p", "day", 7)
    back = spark.read.parquet(f"{tmp}/p")
    assert sorted(tuple(r) for r in back.select("id", "day").collect()) == sorted(rows)
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(F.count(F.lit(1)).alias("n"),
                                                                 F.count_distinct("day").alias("d"))
    assert per_file.agg(F.max("n"), F.max("d")).first() == (7, 1)


def test_merged_schema_and_partition_read(spark, tmp):
    spark.createDataFrame([(1,)], "a int").write.mode("append").parquet(f"{tmp}/g")
    spark.createDataFrame([(2, "x")], "a int, b string").write.mode("append").parquet(f"{tmp}/g")
    got = sorted(tuple(r) for r in files.read_merged_schema(spark, f"{tmp}/g", ["a", "b"]).collect())
    assert got == [(1, None), (2, "x")]
    spark.createDataFrame([(1, "N1"), (2, "N2")], "a int, k string").write.partitionBy("k").parquet(f"{tmp}/pp")
    part = files.read_partition(spark, f"{tmp}/pp", "k", "N2")
    assert [tuple(r) for r in part.collect()] == [(2, "N2")]
    assert "PartitionFilters: [isnotnull(k" in part._jdf.queryExecution().executedPlan().toString()


# ------------------------------------------------------------------ airline


# ------------------------------------------------------------------ rooms

def small_rooms(spark):
    room_rows = [(1, "Room #10"), (2, "Room #2"), (3, "Room #2"), (4, "Lounge"), (5, "Room #7")]
    students = [(10, "S", dt.date(2000, 2, 29), "F", 1), (11, "S", dt.date(2001, 1, 31), "M", 1),
                (12, "S", dt.date(1990, 6, 30), "F", 2), (13, "S", dt.date(1995, 7, 1), "M", 3),
                (14, "S", dt.date(2004, 1, 1), "F", None), (15, "S", dt.date(2003, 3, 3), "F", 99)]
    return (spark.createDataFrame(room_rows, "id long, name string"),
            spark.createDataFrame(students, "id long, name string, birthday date, gender string, room_id long"))


def test_room_reports(spark):
    r, s = small_rooms(spark)
    assert [tuple(x) for x in rooms.occupancy(r, s).collect()] == [
        ("Room #2", 2), ("Room #7", 0), ("Room #10", 2), ("Lounge", 0)]
    assert [x[0] for x in rooms.mixed_gender(r, s).collect()] == ["Room #2", "Room #10"]
    young = [tuple(x) for x in rooms.youngest(r, s, dt.date(2024, 6, 30)).collect()]
    assert young == [("Room #10", 24), ("Room #2", 29), ("Room #2", 34)]
    ages = {x["room_id"]: x["age_range"] for x in rooms.age_range(r, s, dt.date(2024, 6, 30)).collect()}
    years = {x["room_id"]: x["age_range"] for x in rooms.birth_year_range(r, s).collect()}
    assert ages[1] == 1 and years[1] == 1
    # same birth year, one completed year apart at the reference date
    pair = s.sparkSession.createDataFrame([(20, "S", dt.date(1990, 6, 30), "F", 4), (21, "S", dt.date(1990, 7, 1), "M", 4)],
                                          s.schema)
    assert rooms.age_range(r, pair, dt.date(2024, 6, 30)).first()["age_range"] == 1
    assert rooms.birth_year_range(r, pair).first()["age_range"] == 0


def test_rich_list(spark, tmp):
    people = [(1, "Ann", "$61.50 Billion", None, 30, "United States of America"),
              (2, "Bo", "$60.99 Billion", None, 40, "France"), (3, "Cy", "$-70.00 Billion", None, 50, "France"),
              (4, "Di", "$99 Billion", None, None, "France"), (5, "Ed", "$100 Billion", None, 20, "Atlantis"),
              (6, "Fay", "$1 Billion", None, 33, "NATION_5")]
    files.write_csv(spark.createDataFrame(people, richlist.PEOPLE_SCHEMA), f"{tmp}/people")
    files.write_csv(spark.createDataFrame([("United States", "1", "2"), ("France", "3", None)], richlist.COUNTRIES_SCHEMA),
                    f"{tmp}/countries")
    spark.createDataFrame(people, richlist.PEOPLE_SCHEMA).write.partitionBy("nationality").parquet(f"{tmp}/pq")
    out = richlist.rich_list(spark, f"{tmp}/people", f"{tmp}/countries", f"{tmp}/pq", "NATION_5", f"{tmp}/out")
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "Ann", "61", None, 30, "United States"), (6, "Fay", "$1 Billion", None, 33, "NATION_5")]
