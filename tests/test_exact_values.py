"""Values at the edge of what a rule accepts, and failures that name their cause."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions.numeric import div_round_half_away, strict_int
from tidewater.operators.merge import audit_row
from tidewater.plans import rooms


def test_a_line_break_is_not_part_of_an_integer(spark):
    df = spark.createDataFrame([("12\n",), (" 12",), ("-3",)], "v string")
    value, ok = strict_int("v")
    assert [tuple(r) for r in df.select(value, ok).collect()] == [(None, False), (12, True), (-3, True)]


def test_large_quotients_round_exactly(spark):
    hour = 3_600_000_000
    just_below = 50_000_000 * hour + hour // 2 - 1
    df = spark.createDataFrame([(just_below,), (just_below + 1,), (-just_below - 1,)], "n long")
    found = [r[0] for r in df.select(div_round_half_away("n", F.lit(hour))).collect()]
    assert found == [50_000_000, 50_000_001, -50_000_001]


def test_audit_time_is_the_given_one_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = dt.datetime(2024, 1, 2, 6, 0)
        assert audit_row(spark, "load", spark.range(3), at).first()["timestamp"] == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("room", ["abc", 7])
def test_a_room_that_is_no_room_stops_the_load(spark, tmp, room):
    person = {"id": 1, "name": "A", "birthday": "2004-01-01", "sex": "F", "room": room}
    for name, rows in (("rooms", [{"id": 1, "name": "Room #1"}]), ("students", [person])):
        with open(f"{tmp}/{name}.json", "w") as file:
            json.dump(rows, file)
    with pytest.raises(Exception, match="(?i)rejected|malformed"):
        rooms.load_from_json(spark, f"{tmp}/rooms.json", f"{tmp}/students.json", f"{tmp}/out")
    assert not glob.glob(f"{tmp}/out/*")
