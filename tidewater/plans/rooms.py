"""Dormitory rooms and their students: occupancy, age and gender reports, JSON export,
and a validated load from JSON array files.

Inputs are two tables: ``rooms(id, name)`` with names like ``'Room #12'`` and
``students(id, name, birthday, gender, room_id)``. Students are aggregated per room id
before they meet the rooms table, so the join sees one row per room.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import completed_years, scaled_fractional_age
from tidewater.functions.numeric import div_round_half_away
from tidewater.functions.text import leading_int
from tidewater.operators import quality
from tidewater.sources import files, tables

ROOMS_JSON_SCHEMA = "id int, name string"
STUDENTS_JSON_SCHEMA = "id int, name string, birthday date, sex string, room int"
STUDENT_COLUMNS = ["id", "name", "birthday", "gender", "room_id"]


def _natural(df: DataFrame, label: str = "room_name") -> DataFrame:
    return df.orderBy(leading_int(F.col(label)).asc_nulls_last(), F.col(label).asc_nulls_last())


def occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per room name (rooms sharing a name are merged), empty rooms with 0,
    in natural number order (``#2`` before ``#10``, names without a number last)."""
    per_room = (students.where(F.col("room_id").isNotNull())
                .groupBy("room_id").agg(F.count(F.lit(1)).alias("n")))
    joined = rooms.join(per_room, rooms["id"] == per_room["room_id"], "left")
    out = joined.groupBy(F.col("name").alias("room_name")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("students_count"))
    return _natural(out)


def _per_room(rooms: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach room names to per-room-id statistics (rooms with students only)."""
    return stats.join(rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name")), "room_id")


def youngest(rooms: DataFrame, students: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the lowest mean fractional age at ``as_of``, the mean
    rounded to whole years (halves away from zero) before ranking.

    Fractional age is ``years + months / 12 + days / 365`` of the calendar age; it is
    summed exactly as an integer scaled by 4380 and divided once per room.
    """
    ages = students.select("room_id", scaled_fractional_age("birthday", F.lit(as_of)).alias("a"))
    stats = (ages.where(F.col("room_id").isNotNull()).groupBy("room_id")
             .agg(F.sum("a").alias("total"), F.count("a").alias("n")))
    ranked = _per_room(rooms, stats).withColumn(
        "average_age", F.when(F.col("n") > 0, div_round_half_away(F.col("total"), F.col("n") * 4380)))
    return (ranked.orderBy(F.col("average_age").asc_nulls_last(), F.col("room_id"))
            .limit(k).select("room_name", F.col("average_age").cast("long")))


def _widest(rooms: DataFrame, students: DataFrame, value, k: int) -> DataFrame:
    stats = (students.where(F.col("room_id").isNotNull()).select("room_id", value.alias("v"))
             .groupBy("room_id").agg((F.max("v") - F.min("v")).cast("int").alias("age_range")))
    return (_per_room(rooms, stats)
            .orderBy(F.col("age_range").desc_nulls_last(), F.col("room_id"))
            .limit(k).select(F.col("room_id").cast("long"), "room_name", "age_range"))


def birth_year_range(rooms: DataFrame, students: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the widest spread of student birth years."""
    return _widest(rooms, students, F.year("birthday"), k)


def age_range(rooms: DataFrame, students: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """The ``k`` rooms with the widest spread of completed ages at ``as_of``; it can
    differ by one from the birth-year spread."""
    return _widest(rooms, students, completed_years("birthday", F.lit(as_of)), k)


def mixed_gender(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Room names whose students (over all rooms of that name) have at least two
    distinct non-null genders, in natural number order."""
    genders = students.where(F.col("gender").isNotNull()).select("room_id", "gender").distinct()
    named = genders.join(rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name")), "room_id")
    out = (named.groupBy("room_name").agg(F.count_distinct("gender").alias("g"))
           .where(F.col("g") >= 2).select("room_name"))
    return _natural(out)


def reports(rooms: DataFrame, students: DataFrame, as_of: dt.date) -> dict[str, tuple[DataFrame, list]]:
    """The four exported reports, each with its listing order as ``(value, descending)``
    keys (NULLs last)."""
    label_num = leading_int(F.col("room_name"))
    return {
        "room_occupancy": (occupancy(rooms, students), [(label_num, False), (F.col("room_name"), False)]),
        "rooms_youngest": (youngest(rooms, students, as_of), [(F.col("average_age"), False), (F.col("room_name"), False)]),
        "rooms_age_range": (age_range(rooms, students, as_of), [(F.col("age_range"), True), (F.col("room_id"), False)]),
        "rooms_mixed_gender": (mixed_gender(rooms, students), [(label_num, False), (F.col("room_name"), False)]),
    }


REPORT_NAMES = ("room_occupancy", "rooms_youngest", "rooms_age_range", "rooms_mixed_gender")


def export_reports_json(rooms: DataFrame, students: DataFrame, as_of: dt.date, out_dir: str) -> DataFrame:
    """Write each report as one ordered JSON array on one line in its own folder
    (``<out_dir>/<report>``), overwriting, and return ``(report, json)`` read back."""
    spark = rooms.sparkSession
    for name, (df, order) in reports(rooms, students, as_of).items():
        files.write_text_file(files.json_array_text(df, order), "json", f"{out_dir}/{name}")
    out = None
    for name in REPORT_NAMES:
        part = spark.read.text(f"{out_dir}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("json"))
        out = part if out is None else out.unionByName(part)
    return out


def load_from_json(spark: SparkSession, rooms_path: str, students_path: str, warehouse: str) -> DataFrame:
    """Load ``rooms.json`` (array of ``{id, name}``) and ``students.json`` (array of
    ``{id, name, birthday, sex, room}``) into the ``rooms`` and ``students`` tables.

    ``sex`` is renamed ``gender`` and ``room`` ``room_id``. Every rule is checked before
    anything is written: unique non-null ids, non-null names of at most 255 characters,
    non-null birthday and gender (at most 10 characters), and ``room_id`` NULL or an
    existing room. A value of the wrong type or any violation fails the load, with the number
    of violations of each rule and one of them; otherwise
    rooms are written before students. Returns the stored students.
    """
    rooms = files.read_json_array(spark, rooms_path, ROOMS_JSON_SCHEMA, strict=True)
    students = files.read_json_array(spark, students_path, STUDENTS_JSON_SCHEMA,
                                     {"sex": "gender", "room": "room_id"}, strict=True)
    rules = [
        (rooms, quality.Rules("rooms", "id", primary_key="id", not_null=["name"], max_length={"name": 255})),
        (students, quality.Rules("students", "id", primary_key="id", not_null=["name", "birthday", "gender"],
                                 max_length={"name": 255, "gender": 10},
                                 foreign_keys={"room_id": (rooms, "id")})),
    ]
    found = None
    for df, r in rules:
        v = quality.violations(df, r)
        found = v if found is None else found.unionByName(v)
    broken = found.groupBy("table_name", "column_name", "rule").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "bad_value")).alias("first")).collect()
    if broken:
        listed = "; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.n} (row {r['first'].row_key}, "
                           f"value {r['first'].bad_value})" for r in broken)
        raise ValueError(f"rooms/students load rejected, nothing written: {listed}")
    rooms_path_out, students_path_out = f"{warehouse}/rooms", f"{warehouse}/students"
    tables.ensure_table(spark, rooms_path_out, ROOMS_JSON_SCHEMA)
    tables.ensure_table(spark, students_path_out, "id int, name string, birthday date, gender string, room_id int")
    tables.append(rooms, rooms_path_out)
    tables.append(students.select(*STUDENT_COLUMNS), students_path_out)
    return tables.read(spark, students_path_out).select(*STUDENT_COLUMNS)


def input_file_check(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Records per JSON array file in ``folder`` (files matching ``glob``); fails when
    there is no such file. ``ok`` is false for a file holding no records (``[]`` or
    nothing at all)."""
    per_file = files.records_per_file(spark, folder, glob, "id long")
    if per_file.limit(1).count() == 0:
        raise FileNotFoundError(f"no JSON file in {folder}")
    return per_file.withColumn("ok", F.col("records") > 0)
