"""Rich list cleaning: parse worth, keep worth above a threshold, recode nationality
aliases, keep known countries and ages, append one stored partition, write CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import recode
from tidewater.functions.text import extract_int
from tidewater.sources import files

PEOPLE_SCHEMA = "rank int, name string, net_worth string, bday string, age int, nationality string"
COUNTRIES_SCHEMA = "country string, num_billionares string, billionaire_per_million string"
PEOPLE_COLUMNS = ["rank", "name", "net_worth", "bday", "age", "nationality"]
# nationality spellings and the country names they stand for
NATIONALITY_ALIASES = [
    ("United States of America", "United States"),
    ("French", "France"),
    ("England", "United Kingdom"),
]


def clean_people(people: DataFrame, countries: DataFrame, min_worth: int = 60) -> DataFrame:
    """People whose ``net_worth`` starts with ``$`` and digits with that whole number
    above ``min_worth`` (``'$25.9 Billion'`` is 25); ``net_worth`` becomes the
    number's text, aliases become country names, and only known countries and known
    ages stay."""
    worth = extract_int(F.col("net_worth"), r"^\$([0-9]+)", 1, "decimal(38,0)")
    parsed = people.withColumn("__w", worth).where(F.col("__w") > min_worth)
    recoded = parsed.select(
        "rank", "name", F.col("__w").cast("string").alias("net_worth"), "bday", "age",
        recode(F.col("nationality"), NATIONALITY_ALIASES, keep_others=True).alias("nationality"))
    known = countries.select(F.col("country").alias("nationality")).where(F.col("nationality").isNotNull()).distinct()
    return recoded.where(F.col("age").isNotNull()).join(known, "nationality", "left_semi").select(*PEOPLE_COLUMNS)


def rich_list(spark: SparkSession, people_csv: str, countries_csv: str, people_parquet: str,
              partition_value: str, out_csv: str, min_worth: int = 60) -> DataFrame:
    """The cleaned CSV people plus every person of one stored partition (read with
    partition pruning, unchanged), written as header CSV (overwriting) and read back.
    Both parts are cast to text worth before the union, which is by position."""
    people = files.read_csv_typed(spark, people_csv, PEOPLE_SCHEMA)
    countries = files.read_csv_typed(spark, countries_csv, COUNTRIES_SCHEMA)
    part1 = clean_people(people, countries, min_worth)
    part2 = files.read_partition(spark, people_parquet, "nationality", partition_value).select(
        F.col("rank").cast("int"), "name", F.col("net_worth").cast("string"), "bday",
        F.col("age").cast("int"), F.col("nationality").cast("string"))
    files.write_csv(part1.union(part2), out_csv)
    return files.read_csv_typed(spark, out_csv, PEOPLE_SCHEMA)
