"""App-store reviews: cleaning, frequent and short texts, daily ratings, a partitioned
write, schema-merged reads and a load reconciliation.

Cleaning fills every missing text with ``'-'`` and then strips ``content`` to letters,
digits, underscore, whitespace and ``,.!?`` (so missing content ends as ``''``). The
cleaned rows are handed on as typed Parquet, which keeps empty text and timestamps
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import day_bucket
from tidewater.functions.text import clean_text, codepoint_length, fill_missing
from tidewater.operators.relational import multiset_difference
from tidewater.session import read_table, scratch_path
from tidewater.sources import files

REVIEW_COLUMNS = ["review_id", "user_name", "user_image", "content", "score", "thumbs_up_count",
                  "review_created_version", "created_at", "reply_content", "replied_at", "app_version"]
REVIEW_SCHEMA = (
    "review_id string, user_name string, user_image string, content string, score int, thumbs_up_count int, "
    "review_created_version string, created_at timestamp_ntz, reply_content string, replied_at timestamp_ntz, "
    "app_version string")
# columns that older review exports lack
LATER_COLUMNS = ["reply_content", "replied_at", "app_version"]


def clean(reviews: DataFrame) -> DataFrame:
    """Fill missing texts with ``'-'``, then clean ``content``. Row-wise, so it runs the
    same on a batch and on a stream; cleaning twice equals cleaning once."""
    filled = fill_missing(reviews.select(*REVIEW_COLUMNS), "-")
    return filled.withColumn("content", clean_text(F.col("content")))


def clean_and_store(reviews: DataFrame, out_path: str) -> DataFrame:
    """Clean, write the cleaned rows to ``out_path`` for the document load, and return
    them ordered by review time."""
    clean(reviews).write.mode("overwrite").parquet(out_path)
    return reviews.sparkSession.read.parquet(out_path).orderBy(F.col("created_at").asc_nulls_last())


CLEAN_CONTENT_SQL = (r"regexp_replace(COALESCE(content, '-'), "
                     r"'[^\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85},.!?]', '', 'g')")
REVIEWS_CLEAN_SQL = f"""
SELECT COALESCE(review_id, '-') AS review_id, COALESCE(user_name, '-') AS user_name,
       COALESCE(user_image, '-') AS user_image, {CLEAN_CONTENT_SQL} AS content, score, thumbs_up_count,
       COALESCE(review_created_version, '-') AS review_created_version, created_at,
       COALESCE(reply_content, '-') AS reply_content, replied_at, COALESCE(app_version, '-') AS app_version
FROM app_reviews
"""


def top_comments(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent cleaned texts (exact match) and their counts."""
    return (cleaned.groupBy("content").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("content").asc_nulls_last()).limit(k))


REVIEWS_TOP_COMMENTS_SQL = f"""
SELECT content, COUNT(*) AS count FROM (SELECT {CLEAN_CONTENT_SQL} AS content FROM app_reviews)
GROUP BY content ORDER BY count DESC, content LIMIT 5
"""


def short(cleaned: DataFrame, below: int = 5) -> DataFrame:
    """Reviews whose cleaned text has fewer than ``below`` code points."""
    n = codepoint_length(F.col("content"))
    return cleaned.where(n < below).select(F.col("review_id").alias("id"), "content",
                                           n.cast("int").alias("content_length"))


REVIEWS_SHORT_SQL = f"""
SELECT COALESCE(review_id, '-') AS id, c AS content, CAST(length(c) AS INTEGER) AS content_length
FROM (SELECT review_id, {CLEAN_CONTENT_SQL} AS c FROM app_reviews) WHERE length(c) < 5
"""


def word_ratings(cleaned: DataFrame) -> DataFrame:
    """For every word in the reviews, how many use it and their mean score.

    A word is a run of letters, digits and underscores, in lower case. It counts once per
    review; reviews delivered twice count twice. Common words are added up before they are
    shuffled.
    """
    words = F.transform(F.regexp_extract_all("content", F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1)), F.lower)
    return (cleaned.select(F.explode(F.array_distinct(words)).alias("word"), "score").groupBy("word")
            .agg(F.count("*").alias("reviews"), F.avg("score").alias("mean_score")))


REVIEWS_WORD_RATINGS_SQL = rf"""
SELECT word, COUNT(*) AS reviews, AVG(score) AS mean_score FROM (
  SELECT score, UNNEST(list_distinct(list_transform(
    regexp_extract_all({CLEAN_CONTENT_SQL}, '[\p{{L}}\p{{N}}_]+'), lambda w: lower(w)))) AS word FROM app_reviews)
GROUP BY word
"""


def daily_rating(cleaned: DataFrame) -> DataFrame:
    """Mean non-null score per calendar day, the day as a midnight timestamp."""
    return (cleaned.groupBy(day_bucket(F.col("created_at")).alias("date"))
            .agg(F.avg("score").alias("average_rating")).orderBy("date"))


REVIEWS_DAILY_RATING_SQL = """
SELECT CAST(CAST(created_at AS DATE) AS TIMESTAMP) AS date, AVG(score) AS average_rating
FROM app_reviews GROUP BY 1
"""


def partitioned_write(cleaned: DataFrame, path: str, max_rows: int) -> DataFrame:
    """Write as a table partitioned by ``review_day`` (one folder per day) with at most
    ``max_rows`` rows per file, and read it back."""
    with_day = cleaned.withColumn("review_day", F.to_date("created_at"))
    files.write_partitioned(with_day, path, "review_day", max_rows)
    return cleaned.sparkSession.read.parquet(path).select(*REVIEW_COLUMNS, "review_day")


REVIEWS_PARTITIONED_WRITE_SQL = REVIEWS_CLEAN_SQL.replace(
    "AS app_version\nFROM", "AS app_version, CAST(created_at AS DATE) AS review_day\nFROM")


def reply_latency(cleaned: DataFrame) -> DataFrame:
    """Developer replies per month of review and score: replied reviews, mean and
    maximum hours from review to reply. Reviews without a reply time are left out."""
    hours = F.timestamp_diff("SECOND", F.col("created_at"), F.col("replied_at")) / 3600.0
    return (cleaned.where(F.col("replied_at").isNotNull())
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), "score")
            .agg(F.count(F.lit(1)).alias("replies"), F.round(F.avg(hours), 2).alias("avg_hours"),
                 F.round(F.max(hours), 2).alias("max_hours")))


REVIEWS_REPLY_LATENCY_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, score, COUNT(*) AS replies,
       ROUND(AVG(date_diff('second', created_at, replied_at) / 3600.0), 2) AS avg_hours,
       ROUND(MAX(date_diff('second', created_at, replied_at) / 3600.0), 2) AS max_hours
FROM app_reviews WHERE replied_at IS NOT NULL GROUP BY month, score
"""


def read_grown_schema(spark: SparkSession, path: str) -> DataFrame:
    """Review files written over time, older ones without the reply and app-version
    columns, as one table with the full column set."""
    return files.read_merged_schema(spark, path, REVIEW_COLUMNS)


def reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare cleaned rows with the rows loaded into the document store, as multisets
    over all columns."""
    return multiset_difference(left.select(*REVIEW_COLUMNS), right.select(*REVIEW_COLUMNS))


# ------------------------------------------------------------------ entry points

def _cleaned(spark, tables_dir):
    return clean(read_table(spark, tables_dir, "app_reviews"))


def run_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_and_store(read_table(spark, tables_dir, "app_reviews"), scratch_path(spark, "reviews-clean"))


def run_top_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_comments(_cleaned(spark, tables_dir))


def run_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short(_cleaned(spark, tables_dir))


def run_daily_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rating(_cleaned(spark, tables_dir))


def run_reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reply_latency(_cleaned(spark, tables_dir))


def run_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partitioned_write(_cleaned(spark, tables_dir), scratch_path(spark, "reviews-by-day"), max_rows=10_000)


def run_word_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_ratings(_cleaned(spark, tables_dir))
