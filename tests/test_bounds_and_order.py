"""Rank bounds of approximate quantiles, lexicographic vector order, and the polling
ingest loop. Reviews below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
from tidewater.plans import events, reviews, rooms
from tidewater.session import read_table
from tidewater.streaming import ingest


def test_approx_quantiles_stay_within_rank_bound(spark, sf001):
    ev = read_table(spark, sf001, "events")
    got = events.quantiles_approx(ev).first()
    values = np.sort(np.array([r[0] for r in ev.select("value").where("value IS NOT NULL").collect()]))
    n = len(values)
    for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p99", 0.99)]:
        v = got[name]
        ranks = np.nonzero(values == v)[0] + 1          # 1-based ranks the value holds
        assert len(ranks) > 0, name                     # an input value
        target = math.ceil(p * n)
        assert np.min(np.abs(ranks - target)) <= 0.01 * n, name


def test_room_reports_export_ordered_arrays(spark, tmp):
    # rooms and students made up for the test
    rooms_df = spark.createDataFrame([(1, "Room #10"), (2, "Room #2"), (3, "Hall")], "id long, name string")
    students = spark.createDataFrame([(5, "S", dt.date(2000, 1, 1), "F", 1), (6, "S", dt.date(1990, 5, 5), "M", 2),
                                      (7, "S", dt.date(1991, 5, 5), "M", 2)],
                                     "id long, name string, birthday date, gender string, room_id long")
    out = {r["report"]: json.loads(r["json"]) for r in
           rooms.export_reports_json(rooms_df, students, dt.date(2024, 6, 30), f"{tmp}/reports").collect()}
    assert out["room_occupancy"] == [{"room_name": "Room #2", "students_count": 2},
                                     {"room_name": "Room #10", "students_count": 1},
                                     {"room_name": "Hall", "students_count": 0}]
    assert [r["room_name"] for r in out["rooms_youngest"]] == ["Room #10", "Room #2"]
    assert out["rooms_age_range"][0] == {"room_id": 2, "room_name": "Room #2", "age_range": 1}
    assert out["rooms_mixed_gender"] == []
    assert len(os.listdir(f"{tmp}/reports/room_occupancy")) >= 1


def test_polling_ingest_logs_empty_files(spark, tmp):
    landing = f"{tmp}/landing"
    rows = [(f"r{i}", "u", None, "ok", 4, 0, None, dt.datetime(2024, 2, 1, 8, i), None, None, None) for i in range(3)]
    spark.createDataFrame(rows, reviews.REVIEW_SCHEMA).coalesce(1).write.options(
        **ingest.LANDING_CSV_OPTIONS).csv(f"{landing}/w1")
    os.makedirs(f"{landing}/w0")
    open(f"{landing}/w0/empty.csv", "w").close()
    query = ingest.ingest_and_route(spark, f"{landing}/*", f"{tmp}/out", f"{tmp}/ckpt", f"{tmp}/log",
                                    available_now=False, max_polls=2)
    assert not query.isActive
    assert spark.read.parquet(f"{tmp}/out").count() == 3
    assert [r["file"].rsplit("/", 1)[-1] for r in spark.read.parquet(f"{tmp}/log").collect()] == ["empty.csv"]
