"""Data-job salary answers: grouped statistics, ranking, best rows per level, a CSV
round trip and a CSV load with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import recode
from tidewater.operators.relational import number_rows, rows_at_group_max, top_row_per_group
from tidewater.session import read_table, scratch_path
from tidewater.sources import files

SALARIES_SCHEMA = (
    "id bigint, work_year int, experience_level string, employment_type string, job_title string, "
    "salary bigint, salary_currency string, salary_in_usd bigint, employee_residence string, "
    "remote_ratio int, company_location string, company_size string")

# experience levels that get a label; other levels get NULL
LEVEL_LABELS = [("MI", "middle"), ("SE", "senior")]


def ranking(df: DataFrame) -> DataFrame:
    """Mean, minimum and maximum USD salary per job title (NULL title is a group),
    numbered 1..n by descending mean, NULL means last. The numbering sorts the
    per-title table (one row per title) across partitions."""
    per_title = df.groupBy("job_title").agg(
        F.avg("salary_in_usd").alias("avg_salary"),
        F.min("salary_in_usd").alias("min_salary"),
        F.max("salary_in_usd").alias("max_salary"))
    numbered = number_rows(per_title, [F.col("avg_salary").desc_nulls_last(), F.col("job_title").asc_nulls_last()])
    return numbered.select(F.col("row_id").cast("int"), "job_title", "avg_salary", "min_salary", "max_salary")


SALARY_RANKING_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY AVG(salary_in_usd) DESC NULLS LAST, job_title NULLS LAST) AS INTEGER) AS row_id,
       job_title, AVG(salary_in_usd) AS avg_salary, MIN(salary_in_usd) AS min_salary, MAX(salary_in_usd) AS max_salary
FROM salaries GROUP BY job_title
"""


def top_row_per_level(df: DataFrame) -> DataFrame:
    """One whole row per experience level (NULL is a level): the highest USD salary,
    the largest id among equal salaries; any row when all salaries are NULL."""
    return top_row_per_group(df, "experience_level", [F.col("salary_in_usd")], tiebreak=["id"]).select(*df.columns)


SALARY_TOP_ROW_PER_LEVEL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY experience_level ORDER BY salary_in_usd DESC NULLS LAST, id DESC) AS rn
  FROM salaries) WHERE rn = 1
"""


def best_per_level(df: DataFrame) -> DataFrame:
    """Everyone whose USD salary equals their level's maximum (ties kept)."""
    best = rows_at_group_max(df.where(F.col("experience_level").isNotNull()), "experience_level",
                             "salary_in_usd", "biggest_salary")
    return best.select("id", "experience_level", "biggest_salary", "employee_residence")


SALARY_BEST_PER_LEVEL_SQL = """
SELECT s.id, s.experience_level, m.biggest_salary, s.employee_residence
FROM salaries s JOIN (SELECT experience_level, MAX(salary_in_usd) AS biggest_salary FROM salaries
                      WHERE experience_level IS NOT NULL GROUP BY experience_level) m
  ON s.experience_level = m.experience_level AND s.salary_in_usd = m.biggest_salary
"""


def best_rejoined(df: DataFrame, csv_dir: str) -> DataFrame:
    """One top earner per level labelled (``MI`` middle, ``SE`` senior, else NULL),
    written to CSV with a header and read back with inferred types, then rejoined to
    the salary table on (salary, residence): ``matches`` per level and the largest matched
    salary over all levels."""
    spark = df.sparkSession
    one = (best_per_level(df).groupBy("experience_level")
           .agg(F.min_by(F.struct("biggest_salary", "employee_residence"), F.col("id")).alias("b"))
           .select("experience_level", "b.biggest_salary", "b.employee_residence",
                   recode(F.col("experience_level"), LEVEL_LABELS).alias("experience_category")))
    files.write_csv(one, csv_dir)
    back = files.read_csv_inferred(spark, csv_dir)
    back = back.select("experience_level", F.col("biggest_salary").cast("bigint"), "employee_residence",
                       F.col("experience_category").cast("string"))
    answers = df.select(F.col("salary_in_usd").alias("__s"), F.col("employee_residence").alias("__r"))
    matched = back.join(answers, (back["biggest_salary"] == answers["__s"]) & (back["employee_residence"] == answers["__r"]),
                        "left")
    per_level = matched.groupBy("experience_level", "biggest_salary", "experience_category").agg(
        F.count("__s").alias("matches"), F.max("__s").alias("__m"))
    # one row per level: the overall maximum is a window over that small table
    return per_level.select("experience_level", "biggest_salary", "experience_category", "matches",
                            F.max("__m").over(Window.partitionBy()).alias("max_salary"))


SALARY_BEST_REJOINED_SQL = """
WITH best AS (""" + SALARY_BEST_PER_LEVEL_SQL + """),
one AS (SELECT experience_level, arg_min(biggest_salary, id) AS biggest_salary,
               arg_min(employee_residence, id) AS employee_residence FROM best GROUP BY experience_level),
m AS (
  SELECT o.experience_level, o.biggest_salary,
         CASE o.experience_level WHEN 'MI' THEN 'middle' WHEN 'SE' THEN 'senior' END AS experience_category,
         COUNT(s.id) AS matches, MAX(s.salary_in_usd) AS mx
  FROM one o LEFT JOIN salaries s ON s.salary_in_usd = o.biggest_salary AND s.employee_residence = o.employee_residence
  GROUP BY o.experience_level, o.biggest_salary)
SELECT experience_level, biggest_salary, experience_category, matches, MAX(mx) OVER () AS max_salary FROM m
"""


def remote_premium(df: DataFrame) -> DataFrame:
    """Per experience level: mean USD salary on site (remote ratio 0), hybrid (50) and
    fully remote (100), and the remote premium (remote minus on-site mean). One pass
    of conditional aggregates; NULL where a level has no such answers."""
    usd, ratio = F.col("salary_in_usd"), F.col("remote_ratio")
    return (df.where(F.col("experience_level").isNotNull()).groupBy("experience_level")
            .agg(F.avg(F.when(ratio == 0, usd)).alias("onsite_avg"),
                 F.avg(F.when(ratio == 50, usd)).alias("hybrid_avg"),
                 F.avg(F.when(ratio == 100, usd)).alias("remote_avg"))
            .withColumn("remote_premium", F.col("remote_avg") - F.col("onsite_avg")))


SALARY_REMOTE_PREMIUM_SQL = """
SELECT experience_level, AVG(salary_in_usd) FILTER (WHERE remote_ratio = 0) AS onsite_avg,
       AVG(salary_in_usd) FILTER (WHERE remote_ratio = 50) AS hybrid_avg,
       AVG(salary_in_usd) FILTER (WHERE remote_ratio = 100) AS remote_avg,
       AVG(salary_in_usd) FILTER (WHERE remote_ratio = 100) - AVG(salary_in_usd) FILTER (WHERE remote_ratio = 0) AS remote_premium
FROM salaries WHERE experience_level IS NOT NULL GROUP BY experience_level
"""


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the salary CSV with the twelve columns declared in table order (no type
    inference); short lines are padded with NULL."""
    return files.read_csv_typed(spark, path, SALARIES_SCHEMA)


# ------------------------------------------------------------------ entry points

def _salaries(spark, tables_dir):
    return read_table(spark, tables_dir, "salaries")


def run_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking(_salaries(spark, tables_dir))


def run_top_row_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_row_per_level(_salaries(spark, tables_dir))


def run_best_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_per_level(_salaries(spark, tables_dir))


def run_best_rejoined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_rejoined(_salaries(spark, tables_dir), scratch_path(spark, "salary-labels"))


def run_remote_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remote_premium(_salaries(spark, tables_dir))
