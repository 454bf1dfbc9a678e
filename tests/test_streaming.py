"""File-triggered review streams: exactly-once ingest across restarts, empty-file
routing, the document load and the per-day rating. Every review below is made up for
the test."""

from __future__ import annotations

import datetime as dt
import os

from tidewater.plans import reviews
from tidewater.sources.files import normalize_uri
from tidewater.streaming import ingest


def review(i, day, content, score):
    return (f"r{i}", "user", None, content, score, 0, None, dt.datetime(2024, 1, day, 12, 0, i), None, None, "1.0")


WAVE_1 = [review(1, 5, "Great app 👍", 5), review(2, 5, None, 3), review(3, 6, 'said "fine",\nthen left', None)]
WAVE_2 = [review(4, 6, "Ça va", 4), review(5, 1, "late one", 1), review(1, 5, "Great app 👍", 5)]


def land(spark, rows, folder):
    df = spark.createDataFrame(rows, reviews.REVIEW_SCHEMA)
    df.coalesce(1).write.options(**ingest.LANDING_CSV_OPTIONS).csv(folder)


def test_ingest_restart_routing_and_documents(spark, tmp):
    landing = f"{tmp}/landing"
    land(spark, WAVE_1, f"{landing}/w1")
    os.makedirs(f"{landing}/w0")
    open(f"{landing}/w0/empty.csv", "w").close()
    with open(f"{landing}/w0/header_only.csv", "w") as fh:
        fh.write(",".join(reviews.REVIEW_COLUMNS) + "\n")

    out, ckpt = f"{tmp}/cleaned", f"{tmp}/ckpt"
    ingest.start_ingest(spark, f"{landing}/*", out, ckpt, available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == 3
    # a restart with no new file adds nothing
    ingest.start_ingest(spark, f"{landing}/*", out, ckpt, available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == 3
    land(spark, WAVE_2, f"{landing}/w2")
    ingest.start_ingest(spark, f"{landing}/*", out, ckpt, available_now=True).awaitTermination()

    batch = reviews.clean(spark.createDataFrame(WAVE_1 + WAVE_2, reviews.REVIEW_SCHEMA))
    streamed = spark.read.parquet(out).select(*reviews.REVIEW_COLUMNS)
    assert reviews.reconcile(batch, streamed).first()["equal"]
    assert {r["content"] for r in streamed.collect()} >= {"", "said fine,\nthen left", "Ça va"}

    routes = {r["file"].rsplit("/", 1)[-1]: (r["bytes"], r["route"])
              for r in ingest.route_files(spark, f"{landing}/*").collect()}
    assert routes["empty.csv"] == (0, "empty") and routes["header_only.csv"][1] == "clean"
    logged = ingest.log_empty_files(spark, f"{landing}/*", f"{tmp}/log")
    ingest.log_empty_files(spark, f"{landing}/*", f"{tmp}/log")
    assert logged.count() == 1
    now = dt.datetime.now(dt.timezone.utc)
    assert ingest.route_files(spark, f"{landing}/*", now + dt.timedelta(hours=1)).count() == 0
    assert ingest.route_files(spark, f"{landing}/*", now - dt.timedelta(hours=1)).count() == len(routes)

    docs, dckpt = f"{tmp}/docs", f"{tmp}/dckpt"
    for _ in range(2):
        ingest.start_document_load(spark, out, docs, dckpt, available_now=True).awaitTermination()
    loaded = ingest.read_documents(spark, docs)
    r = reviews.reconcile(batch, loaded).first()
    assert (r["left_rows"], r["right_rows"], r["equal"]) == (6, 6, True)


def test_daily_rating_stream_counts_late_reviews(spark, tmp):
    landing, out, ckpt = f"{tmp}/landing", f"{tmp}/daily", f"{tmp}/ckpt"
    land(spark, WAVE_1, f"{landing}/w1")
    ingest.start_daily_rating(spark, f"{landing}/*", out, ckpt, available_now=True).awaitTermination()
    land(spark, WAVE_2, f"{landing}/w2")
    ingest.start_daily_rating(spark, f"{landing}/*", out, ckpt, available_now=True).awaitTermination()
    got = {r["date"].day: r["average_rating"] for r in ingest.read_daily_rating(spark, out).collect()}
    batch = reviews.daily_rating(reviews.clean(spark.createDataFrame(WAVE_1 + WAVE_2, reviews.REVIEW_SCHEMA)))
    assert got == {r["date"].day: r["average_rating"] for r in batch.collect()}
    assert got[1] == 1.0 and got[6] == 4.0


def test_normalize_uri(spark):
    df = spark.createDataFrame([("file:///tmp/a b.json",), ("file:/tmp/a b.json",), ("hdfs://nn:8020/x",)], "u string")
    assert [r[0] for r in df.select(normalize_uri(df["u"])).collect()] == [
        "file:/tmp/a b.json", "file:/tmp/a b.json", "hdfs://nn:8020/x"]
