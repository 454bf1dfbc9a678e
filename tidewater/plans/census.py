"""Adult census records: shares, grouped statistics, age bands and group filters.

Text is compared exactly as stored (``' Male'``, ``'male'`` and ``'>50K.'`` match
nothing). Shares and means are rounded to 2 places, halves to even. Every statistic is
one aggregation pass; group filters aggregate and then semi-join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tidewater.functions.numeric import band, round_half_even
from tidewater.operators.logistic import fit_logistic, probability
from tidewater.operators.relational import filter_groups, largest_flag
from tidewater.operators.stats import describe_aggs, share
from tidewater.session import read_table
from tidewater.sources import files

HIGH = ">50K"
LOW = "<=50K"
# degrees counted as higher education
HIGHER_DEGREES = ["Bachelors", "Prof-school", "Assoc-acdm", "Assoc-voc", "Masters", "Doctorate"]
# marital statuses counted as married
MARRIED = ["Married-civ-spouse", "Married-spouse-absent", "Married-AF-spouse"]
# age bands: [16, 35] young, (35, 70] adult, (70, 100] retiree, anything else 'else'
AGE_EDGES = [16, 35, 70, 100]
AGE_LABELS = ["young", "adult", "retiree"]

CENSUS_SCHEMA = (
    "row_id bigint, age int, workclass string, fnlwgt bigint, education string, education_num int, "
    "marital_status string, occupation string, relationship string, race string, sex string, "
    "capital_gain bigint, capital_loss bigint, hours_per_week int, native_country string, salary string")


def sex_counts(df: DataFrame) -> DataFrame:
    return df.where(F.col("sex").isNotNull()).groupBy("sex").agg(F.count(F.lit(1)).alias("n"))


SEX_COUNTS_SQL = "SELECT sex, COUNT(*) AS n FROM census WHERE sex IS NOT NULL GROUP BY sex"


def mean_male_age(df: DataFrame) -> DataFrame:
    """Mean age of rows with sex exactly 'Male', truncated towards zero."""
    return df.agg(F.avg(F.when(F.col("sex") == "Male", F.col("age"))).cast("int").alias("age"))


MEAN_MALE_AGE_SQL = "SELECT CAST(TRUNC(AVG(age)) AS INTEGER) AS age FROM census WHERE sex = 'Male'"


def country_share(df: DataFrame, country: str = "United-States") -> DataFrame:
    """Percentage of rows from ``country`` among rows with a recorded country."""
    nc = F.col("native_country")
    return df.agg(round_half_even(share(nc == country, nc.isNotNull()), 2).alias("pct"))


COUNTRY_SHARE_SQL = """
SELECT ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE native_country = 'United-States')
       / NULLIF(COUNT(native_country), 0), 2) AS pct FROM census
"""


def age_by_income(df: DataFrame) -> DataFrame:
    """Mean and sample deviation of age for '>50K' and '<=50K', one scan, two rows."""
    def stats(label):
        a = F.when(F.col("salary") == label, F.col("age"))
        return F.struct(F.lit(label).alias("salary"),
                        round_half_even(F.avg(a), 2).alias("mean_age"),
                        round_half_even(F.stddev_samp(a), 2).alias("std_age"))
    return df.agg(F.array(stats(HIGH), stats(LOW)).alias("s")).select(F.inline("s"))


AGE_BY_INCOME_SQL = """
SELECT s.salary, ROUND_EVEN(AVG(c.age), 2) AS mean_age, ROUND_EVEN(STDDEV_SAMP(c.age), 2) AS std_age
FROM (VALUES ('>50K'), ('<=50K')) s(salary) LEFT JOIN census c ON c.salary = s.salary GROUP BY s.salary
"""


def educated_earners(df: DataFrame) -> DataFrame:
    high = df.where(F.col("salary") == HIGH)
    return high.agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("education").isin(HIGHER_DEGREES)).alias("educated")).select(
        "total", "educated",
        round_half_even(F.when(F.col("total") > 0, 100.0 * F.col("educated") / F.col("total")), 2).alias("pct"))


EDUCATED_EARNERS_SQL = """
SELECT COUNT(*) AS total,
       COUNT(*) FILTER (WHERE education IN ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate')) AS educated,
       ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE education IN ('Bachelors', 'Prof-school', 'Assoc-acdm', 'Assoc-voc', 'Masters', 'Doctorate'))
             / NULLIF(COUNT(*), 0), 2) AS pct
FROM census WHERE salary = '>50K'
"""


def age_profile(df: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of age per (race, sex)."""
    return (df.where(F.col("race").isNotNull() & F.col("sex").isNotNull())
            .groupBy("race", "sex").agg(*describe_aggs("age")))


AGE_PROFILE_SQL = """
SELECT race, sex, COUNT(age) AS count, AVG(age) AS mean, STDDEV_SAMP(age) AS std, CAST(MIN(age) AS DOUBLE) AS min,
       QUANTILE_CONT(age, 0.25) AS p25, QUANTILE_CONT(age, 0.5) AS p50, QUANTILE_CONT(age, 0.75) AS p75,
       CAST(MAX(age) AS DOUBLE) AS max
FROM census WHERE race IS NOT NULL AND sex IS NOT NULL GROUP BY race, sex
"""


def marital_split(df: DataFrame) -> DataFrame:
    """Among men earning over 50K, the married and single percentages."""
    men = df.where((F.col("sex") == "Male") & (F.col("salary") == HIGH))
    agg = men.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("marital_status").isin(MARRIED)).alias("m"))

    def pct(num):
        return round_half_even(F.when(F.col("total") > 0, 100.0 * num / F.col("total")), 2)

    return agg.select("total", pct(F.col("m")).alias("married_pct"),
                      pct(F.col("total") - F.col("m")).alias("single_pct"))


MARITAL_SPLIT_SQL = """
SELECT COUNT(*) AS total,
  ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE marital_status IN ('Married-civ-spouse', 'Married-spouse-absent', 'Married-AF-spouse')) / NULLIF(COUNT(*), 0), 2) AS married_pct,
  ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE marital_status IS NULL OR marital_status NOT IN ('Married-civ-spouse', 'Married-spouse-absent', 'Married-AF-spouse')) / NULLIF(COUNT(*), 0), 2) AS single_pct
FROM census WHERE sex = 'Male' AND salary = '>50K'
"""


def max_hours(df: DataFrame) -> DataFrame:
    """The largest weekly hours, how many work them and their high-earner share.
    Counted per hours value first (a small table), then the top value is picked."""
    per_hours = (df.where(F.col("hours_per_week").isNotNull()).groupBy("hours_per_week")
                 .agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("salary") == HIGH).alias("hi")))
    best = per_hours.agg(F.max_by(F.struct("hours_per_week", "people", "hi"), F.col("hours_per_week")).alias("b"))
    return best.select(F.col("b.hours_per_week").alias("max_hours"), F.col("b.people").alias("people"),
                       round_half_even(100.0 * F.col("b.hi") / F.col("b.people"), 2).alias("high_pct"))


MAX_HOURS_SQL = """
SELECT MAX(hours_per_week) AS max_hours, COUNT(*) FILTER (WHERE hours_per_week = m) AS people,
       ROUND_EVEN(100.0 * COUNT(*) FILTER (WHERE hours_per_week = m AND salary = '>50K')
                  / NULLIF(COUNT(*) FILTER (WHERE hours_per_week = m), 0), 2) AS high_pct
FROM census, (SELECT MAX(hours_per_week) AS m FROM census) t
"""


def hours_by_country(df: DataFrame) -> DataFrame:
    return (df.where(F.col("native_country").isNotNull() & F.col("salary").isNotNull())
            .groupBy(F.col("native_country").alias("country"), "salary")
            .agg(round_half_even(F.avg("hours_per_week"), 2).alias("avg_hours")))


HOURS_BY_COUNTRY_SQL = """
SELECT native_country AS country, salary, ROUND_EVEN(AVG(hours_per_week), 2) AS avg_hours
FROM census WHERE native_country IS NOT NULL AND salary IS NOT NULL GROUP BY native_country, salary
"""


def earners_by_band(df: DataFrame) -> DataFrame:
    """High earners per age band and the band with the most (first name on a tie)."""
    counts = (df.where(F.col("salary") == HIGH)
              .groupBy(band(F.col("age"), AGE_EDGES, AGE_LABELS, "else").alias("age_group"))
              .agg(F.count(F.lit(1)).alias("n")))
    return largest_flag(counts, "age_group", "n")


EARNERS_BY_BAND_SQL = """
WITH c AS (
  SELECT CASE WHEN age BETWEEN 16 AND 35 THEN 'young' WHEN age > 35 AND age <= 70 THEN 'adult'
              WHEN age > 70 AND age <= 100 THEN 'retiree' ELSE 'else' END AS age_group, COUNT(*) AS n
  FROM census WHERE salary = '>50K' GROUP BY age_group)
SELECT age_group, n, age_group = (SELECT age_group FROM c ORDER BY n DESC, age_group LIMIT 1) AS is_top FROM c
"""


def _occupation_passes():
    return F.coalesce((F.avg("age") <= 40) & (F.min("hours_per_week") > 5), F.lit(False))


def occupations(df: DataFrame) -> DataFrame:
    """People per occupation and whether the group passes the age and hours test."""
    return (df.where(F.col("occupation").isNotNull()).groupBy("occupation")
            .agg(F.count(F.lit(1)).alias("n"), _occupation_passes().alias("kept")))


OCCUPATIONS_SQL = """
SELECT occupation, COUNT(*) AS n, COALESCE(AVG(age) <= 40 AND MIN(hours_per_week) > 5, FALSE) AS kept
FROM census WHERE occupation IS NOT NULL GROUP BY occupation
"""


def kept_occupation_rows(df: DataFrame) -> DataFrame:
    """The original rows of every occupation that passes the test."""
    return filter_groups(df.where(F.col("occupation").isNotNull()), "occupation", _occupation_passes())


KEPT_OCCUPATION_ROWS_SQL = """
SELECT * FROM census WHERE occupation IN (
  SELECT occupation FROM census WHERE occupation IS NOT NULL GROUP BY occupation
  HAVING COALESCE(AVG(age) <= 40 AND MIN(hours_per_week) > 5, FALSE))
"""


def head_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order (smallest ``row_id``): a top-k, not a sort."""
    return df.orderBy("row_id").limit(n)


HEAD_ROWS_SQL = "SELECT * FROM census ORDER BY row_id LIMIT 5"


#: Inputs of the income model; the last two are 0 or 1.
MODEL_INPUTS = ["age", "education_num", "hours_per_week", "married", "male"]


def income_model(df: DataFrame) -> DataFrame:
    """Each person's chance of earning over 50K, also where the salary is unknown.

    A logistic regression on age, years of education, weekly hours, marriage and sex, fitted
    on all people whose salary class is stored exactly as ``>50K`` or ``<=50K``. The chance is
    null for people without age, education or hours.
    """
    people = df.withColumns({
        "married": F.coalesce(F.col("marital_status").isin(MARRIED), F.lit(False)).cast("int"),
        "male": F.coalesce(F.col("sex") == "Male", F.lit(False)).cast("int"),
        "high": F.when(F.col("salary") == HIGH, 1).when(F.col("salary") == LOW, 0)})
    fit = fit_logistic(people, MODEL_INPUTS, "high")
    return people.select("row_id", probability(MODEL_INPUTS, fit).alias("probability"))


def capital_by_education(df: DataFrame) -> DataFrame:
    """Mean capital gain and loss per education level and salary class, both as stored."""
    return (df.where(F.col("education").isNotNull() & F.col("salary").isNotNull()).groupBy("education", "salary")
            .agg(F.avg("capital_gain").alias("mean_gain"), F.avg("capital_loss").alias("mean_loss")))


CAPITAL_BY_EDUCATION_SQL = """
SELECT education, salary, AVG(capital_gain) AS mean_gain, AVG(capital_loss) AS mean_loss
FROM census WHERE education IS NOT NULL AND salary IS NOT NULL GROUP BY education, salary
"""


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the census CSV (header line) with inferred types; inferred integer columns
    are then widened to the census table's column widths (int or bigint)."""
    df = files.read_csv_inferred(spark, path)
    wanted = {f.name: f.dataType for f in spark.createDataFrame([], CENSUS_SCHEMA).schema.fields}
    cols = []
    for f in df.schema.fields:
        target = wanted.get(f.name)
        if isinstance(f.dataType, IntegerType) and isinstance(target, LongType):
            cols.append(F.col(f.name).cast("bigint"))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# ------------------------------------------------------------------ entry points

def _run(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_table(spark, tables_dir, "census"))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read the census table and run ``{fn.__name__}``."
    return run


run_sex_counts = _run(sex_counts)
run_mean_male_age = _run(mean_male_age)
run_country_share = _run(country_share)
run_age_by_income = _run(age_by_income)
run_educated_earners = _run(educated_earners)
run_age_profile = _run(age_profile)
run_marital_split = _run(marital_split)
run_max_hours = _run(max_hours)
run_hours_by_country = _run(hours_by_country)
run_earners_by_band = _run(earners_by_band)
run_occupations = _run(occupations)
run_kept_occupation_rows = _run(kept_occupation_rows)
run_head_rows = _run(head_rows)
run_income_model = _run(income_model)
run_capital_by_education = _run(capital_by_education)
