"""File-triggered review ingestion on Structured Streaming.

* ``start_ingest`` - polls a landing folder for review CSV files, cleans each new file
  once and appends the cleaned rows to a Parquet folder. The file sink and the
  checkpoint make it exactly-once: a restart processes only files not yet committed.
* ``route_files`` / ``log_empty_files`` - zero-byte files are logged as empty; every
  other file goes to cleaning (a zero-byte or header-only file yields no rows).
  ``ingest_and_route`` runs the ingest stream and logs new empty files on every poll.
* ``start_document_load`` - a second stream over the cleaned folder that writes each
  new cleaned row once as a JSON document.
* ``start_daily_rating`` - per-day score sums and counts kept in streaming state and
  published per micro-batch, so late reviews still land in their own day.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.dates import day_bucket
from tidewater.plans.reviews import REVIEW_COLUMNS, REVIEW_SCHEMA, clean
from tidewater.sources import tables
from tidewater.sources.files import CSV_OPTIONS, JSON_OPTIONS, normalize_uri

# landing files mark NULL as \N so that empty text survives the CSV round trip
LANDING_CSV_OPTIONS = {**CSV_OPTIONS, "nullValue": "\\N", "multiLine": "true"}
POLL_EVERY = "10 seconds"
#: Polls look this far behind the one before, for clocks that differ and files still being written.
POLL_OVERLAP = timedelta(minutes=10)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=POLL_EVERY)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder as a stream of review rows (header CSV, quoted multi-line
    text); each file is read whole by one task."""
    return spark.readStream.schema(REVIEW_SCHEMA).options(**LANDING_CSV_OPTIONS).csv(landing)


def start_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Clean every new landing file once into ``out_dir`` (Parquet)."""
    cleaned = clean(read_landing(spark, landing))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _trigger(writer, available_now).start()


def route_files(spark: SparkSession, landing: str, since: datetime | None = None) -> DataFrame:
    """``(file, bytes, route)`` for every file in the landing folder, or those changed
    after ``since`` (with time zone): ``'empty'`` for a zero-byte file, ``'clean'`` otherwise. The listing comes from the file index;
    sizes come from the file metadata of a byte-free ``binaryFile`` scan, which has no
    row for an empty file."""
    reader = spark.read.format("binaryFile")
    if since is not None:
        reader = reader.options(modifiedAfter=since.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S"), timeZone="UTC")
    listing = reader.load(landing)
    names = spark.createDataFrame([(f,) for f in listing.inputFiles()], "file string").select(
        normalize_uri(F.col("file")).alias("file"))
    sizes = listing.select(normalize_uri(F.col("path")).alias("file"), F.col("length").alias("bytes"))
    return (names.join(sizes, "file", "left")
            .select("file", F.coalesce(F.col("bytes"), F.lit(0)).cast("long").alias("bytes"))
            .withColumn("route", F.when(F.col("bytes") == 0, F.lit("empty")).otherwise(F.lit("clean"))))


def log_empty_files(spark: SparkSession, landing: str, log_dir: str, since: datetime | None = None) -> DataFrame:
    """Append newly seen zero-byte files, of those changed after ``since``, to the log at
    ``log_dir`` and return the log."""
    tables.ensure_table(spark, log_dir, "file string, bytes long, route string")
    empty = route_files(spark, landing, since).where(F.col("route") == "empty")
    new = empty.join(tables.read(spark, log_dir).select("file"), "file", "left_anti")
    tables.append(new, log_dir)
    return tables.read(spark, log_dir)


def ingest_and_route(spark: SparkSession, landing: str, out_dir: str, checkpoint: str, log_dir: str,
                     available_now: bool = False, max_polls: int | None = None) -> StreamingQuery:
    """Run the ingest stream and, every poll interval while it runs, log newly landed
    zero-byte files. With ``available_now`` the stream processes what has landed and
    stops; otherwise it keeps polling until stopped (or for ``max_polls`` polls)."""
    query = start_ingest(spark, landing, out_dir, checkpoint, available_now)
    polls, since = 0, None
    seconds = int(POLL_EVERY.split()[0])
    while True:
        finished = query.awaitTermination(seconds)
        started = datetime.now(timezone.utc)
        log_empty_files(spark, landing, log_dir, since)
        since = started - POLL_OVERLAP
        polls += 1
        if finished or (max_polls is not None and polls >= max_polls):
            break
    if query.isActive:
        query.stop()
    return query


def start_document_load(spark: SparkSession, cleaned_dir: str, docs_dir: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Load each new cleaned row once into the document store (JSON Lines at
    ``docs_dir``), NULLs written as ``null``. A trigger with nothing new loads nothing."""
    rows = spark.readStream.schema(REVIEW_SCHEMA).parquet(cleaned_dir).select(*REVIEW_COLUMNS)
    writer = (rows.writeStream.format("json").outputMode("append").options(**JSON_OPTIONS)
              .option("checkpointLocation", checkpoint).option("path", docs_dir))
    return _trigger(writer, available_now).start()


def read_documents(spark: SparkSession, docs_dir: str) -> DataFrame:
    """The loaded documents as rows (only files the sink committed)."""
    return spark.read.schema(REVIEW_SCHEMA).options(**JSON_OPTIONS).json(docs_dir).select(*REVIEW_COLUMNS)


def start_daily_rating(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Keep per-day score sums and counts up to date as files arrive.

    No watermark: a review arriving months late still updates its own day; the state
    holds one row per calendar day, so it stays small. Each micro-batch rewrites the
    complete per-day table (one row per day) at ``out_dir``; a replayed batch writes the
    same table again.
    """
    cleaned = clean(read_landing(spark, landing))
    per_day = (cleaned.groupBy(day_bucket(F.col("created_at")).alias("date"))
               .agg(F.sum("score").alias("score_sum"), F.count("score").alias("score_n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (per_day.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_daily_rating(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published per-day totals as ``(date, average_rating)``."""
    totals = spark.read.parquet(out_dir)
    return totals.select("date", F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n"))
                         .alias("average_rating")).orderBy("date")
