"""Census and salary reports over a few rows whose results were worked out by hand: ties,
NULLs and texts that nearly match. All people are made up for the test."""

from __future__ import annotations

from tidewater.plans import census, salaries

PEOPLE = "age int, sex string, native_country string, education string, salary string"


def people(spark):
    return spark.createDataFrame([
        (40, "Male", "United-States", "Masters", ">50K"),
        (51, "Male", "United-States", "HS-grad", ">50K"),
        (20, "male", "?", "Masters", "<=50K"),
        (90, None, None, "Doctorate", ">50K."),
        (None, "Male", "united-states", "masters", ">50K"),
        (33, "Female", "Cuba", None, None),
    ], PEOPLE)


def test_census_reports(spark):
    df = people(spark)
    assert {tuple(r) for r in census.sex_counts(df).collect()} == {("Male", 3), ("male", 1), ("Female", 1)}
    assert census.mean_male_age(df).first()["age"] == 45  # 45.5, cut
    assert census.country_share(df).first()["pct"] == 40.0  # 2 of the 5 recorded
    ages = {r["salary"]: (r["mean_age"], r["std_age"]) for r in census.age_by_income(df).collect()}
    assert ages == {">50K": (45.5, 7.78), "<=50K": (20.0, None)}
    assert tuple(census.educated_earners(df).first()) == (3, 1, 33.33)


def test_salary_reports(spark):
    df = spark.createDataFrame([
        (1, "SE", "Analyst", 100, "US"),
        (2, "SE", "Analyst", 200, "GB"),
        (3, "SE", "Engineer", 200, "US"),
        (4, "se", "Engineer", 100, None),
        (5, None, None, 900, "US"),
        (6, "EN", "Intern", None, "US"),
    ], "id long, experience_level string, job_title string, salary_in_usd long, employee_residence string")
    assert [tuple(r) for r in salaries.ranking(df).orderBy("row_id").collect()] == [
        (1, None, 900.0, 900, 900), (2, "Analyst", 150.0, 100, 200), (3, "Engineer", 150.0, 100, 200),
        (4, "Intern", None, None, None)]
    assert {tuple(r) for r in salaries.best_per_level(df).collect()} == {
        (2, "SE", 200, "GB"), (3, "SE", 200, "US"), (4, "se", 100, None)}
    assert {r["id"] for r in salaries.top_row_per_level(df).collect()} == {3, 4, 5, 6}
