"""Jobs over rentals, passengers, people and reviews against the same work written out as
plain loops, on random rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import logistic, sets
from tidewater.plans import census, rentals, reviews

START = dt.datetime(2024, 1, 1)


def test_peak_copies_out_equals_counting_every_moment(spark):
    rng = random.Random(4)
    copies = [(c, rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 2])) for c in range(30)]
    hour = lambda h: START + dt.timedelta(hours=h)
    rows = []
    for _ in range(500):
        begin = rng.randint(0, 60)
        rows.append((rng.choice([0, 0, 0, *range(32)]), hour(begin), rng.choice([None, *[hour(begin + rng.randint(-2, 9))] * 12])))
    got = rentals.peak_copies_out(spark.createDataFrame(copies, "inventory_id long, film_id long, store_id int"),
                                  spark.createDataFrame(rows, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"))
    expected = set()
    for title in {c[1:] for c in copies}:
        own = {c[0] for c in copies if c[1:] == title}
        out = [(sum(any(i == c and a <= hour(h) and (b is None or hour(h) < b) for i, a, b in rows) for c in own), -h) for h in range(61)]
        most, first = max(out)
        expected.add((*title, len(own), most, hour(-first) if most else None))
    assert {tuple(r) for r in got.collect()} == expected


def test_a_return_and_a_rental_at_the_same_moment(spark):
    day = lambda d: START + dt.timedelta(days=d)
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 8, 1)], "inventory_id long, film_id long, store_id int")
    rows = [(1, day(0), day(2)), (2, day(2), day(3)), (1, day(3), None), (3, day(5), day(5))]
    rental = spark.createDataFrame(rows, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    assert sorted(map(tuple, rentals.peak_copies_out(inventory, rental).collect())) == [(7, 1, 2, 1, day(0)), (8, 1, 1, 0, None)]


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(9)
    rows = {(g, m) for g in range(40) for m in rng.sample(range(60), rng.randint(1, 6))}
    rows |= {(g, m) for m in (100, 101, 102) for g in range(45) if rng.random() < 0.7}  # members of most groups
    df = spark.createDataFrame([*rows, *list(rows)[:20], (1, None), (None, 1)], "film long, renter long")
    members = defaultdict(set)
    for g, m in rows:
        members[g].add(m)
    for busy, most_busy in ((1000, 8), (10, 8), (10, 2)):
        got = defaultdict(list)
        for r in sets.most_similar_groups(df, "film", "renter", 5, busy, most_busy).orderBy("film", "rank").collect():
            shared = members[r.film] & members[r.other]
            assert r.film != r.other and (r.shared, r.similarity) == (len(shared), len(shared) / len(members[r.film] | members[r.other]))
            got[r.film].append((r["rank"], r.similarity, r.other))
        for g, own in members.items():
            best = sorted((len(own & o) / len(own | o) for k, o in members.items() if k != g and own & o), reverse=True)[:5]
            assert [(rank, s) for rank, s, _ in got[g]] == list(enumerate(best, 1))
            assert len({other for _, _, other in got[g]}) == len(best)


def test_meetings_of_groups_are_dealt_over_more_tasks(spark):
    df = spark.createDataFrame([(g, m) for m in range(30) for g in range(m, m + 9)], "film long, renter long")
    similar = lambda **o: sorted((r.film, r["rank"], r.other, r.shared, r.similarity) for r in sets.most_similar_groups(df, "film", "renter", **o).collect())
    assert similar(meetings=40) == similar() and len(similar()) == 38 * 5


def test_two_groups_meet_once_for_each_shared_member(spark):
    # group 0 shares a member with each other group, which no two of the others do, and groups 1 and 2 share two more
    pairs = [(0, m) for m in range(1, 61)] + [(g, g) for g in range(1, 61)] + [(1, 100), (2, 100), (1, 101), (2, 101)]
    one = spark.createDataFrame(pairs, "a long, m long").selectExpr("*", "1L AS size", "0 AS mask")
    met = sets._meetings(one, 15).withColumn("at", F.spark_partition_id())
    assert met.rdd.getNumPartitions() == 15
    rows = met.collect()
    assert sorted((r.a, r.b) for r in rows) == sorted([(0, g) for g in range(1, 61)] + [(1, 2)] * 2)
    assert len({r["at"] for r in rows if r.a == 0}) == 5 and len({r["at"] for r in rows if r.a == 1}) == 1


def test_similar_groups_with_gaps_and_repeats(spark):
    rows = [(1, 7), (1, 7), (2, 7), (2, 8), (None, 7), (3, None), (None, None), (4, 9)]
    df = spark.createDataFrame(rows, "film long, renter long")
    assert sorted(map(tuple, sets.most_similar_groups(df, "film", "renter").collect())) == [(1, 2, 1, 0.5, 1), (2, 1, 1, 0.5, 1)]
    assert sets.most_similar_groups(df.limit(0), "film", "renter").isEmpty()


def test_also_rented_finds_shared_renters(spark):
    inventory = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 30)], "inventory_id long, film_id long")
    rental = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (1, 2), (4, 3), (99, 3)], "inventory_id long, customer_id long")
    assert sorted(map(tuple, rentals.also_rented(rental, inventory).collect())) == [(10, 1, 20, 1, 0.5), (20, 1, 10, 1, 0.5)]


def test_payments_are_matched_with_their_renter(spark):
    rental = spark.createDataFrame([(1, 5), (2, 6), (3, 7)], "rental_id long, customer_id long")
    paid = [(1, 5, "2.50"), (1, 8, "1.00"), (1, 5, "-0.50"), (2, 6, "0.00"), (None, 5, "3.00"), (None, 9, "4.00"), (77, 5, "5.00")]
    payment = spark.createDataFrame(paid, "rental_id long, customer_id long, amount string").selectExpr(
        "rental_id", "customer_id", "CAST(amount AS DECIMAL(5, 2)) AS amount")
    got = {r.rental_id: (r.known, r.payments, float(r.paid), r.other_payer) for r in rentals.payment_reconciliation(rental, payment).collect()}
    assert got == {1: (True, 3, 3.0, 1), 2: (True, 1, 0.0, 0), 3: (True, 0, 0.0, 0), None: (False, 2, 7.0, None), 77: (False, 1, 5.0, None)}


def test_cohorts_add_up(spark, sf001):
    rows = rentals.run_cohort_retention(spark, sf001).collect()
    renters = spark.read.parquet(f"{sf001}/rental.parquet").select("customer_id").distinct().count()
    assert sum(r.cohort_size for r in rows if r.months_after == 0) == renters
    assert all(r.renters == r.cohort_size for r in rows if r.months_after == 0)
    assert all(0 < r.renters <= r.cohort_size for r in rows)


def newton(x, y):
    """The exact fit, all rows at once."""
    x, fit = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ fit))
        fit = fit + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return fit


def test_logistic_fit_equals_the_exact_one(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(17, 90, 3000), rng.normal(1000, 3, 3000).round(), rng.integers(0, 2, 3000)]).astype(float)
    y = (rng.random(3000) < 1 / (1 + np.exp(-(0.08 * x[:, 0] - 0.3 * (x[:, 1] - 1000) + x[:, 2] - 4)))).astype(int)
    rows = [(*map(float, a), int(b)) for a, b in zip(x, y)] + [(50.0, None, 1.0, 1), (50.0, 1000.0, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y int")
    assert np.allclose(logistic.fit_logistic(df, ["a", "b", "c"], "y"), newton(x, y), rtol=1e-6)
    twice = logistic.fit_logistic(df.dropna().selectExpr("a", "a AS b", "1 AS c", "y"), ["a", "b", "c"], "y")
    assert np.isclose(twice[1] + twice[2], newton(x[:, :1], y)[1])
    assert logistic.fit_logistic(df.limit(0), ["a"], "y") is None
    apart = logistic.fit_logistic(df.selectExpr("a", "IF(a > 50, 1, 0) AS y"), ["a"], "y")
    assert all(np.isfinite(apart)) and apart[1] > 0


def test_income_model_keeps_group_means(spark, sf001):
    df = spark.read.parquet(f"{sf001}/census.parquet")
    found = census.income_model(df).toPandas().set_index("row_id")["probability"]
    people = df.toPandas().set_index("row_id")
    assert len(found) == len(people) and ((found > 0) & (found < 1) | found.isna()).all()
    numeric = people[["age", "education_num", "hours_per_week"]]
    assert (found.isna() == numeric.isna().any(axis=1)).all()
    fitted = people[found.notna() & people.salary.isin([">50K", "<=50K"])]
    for group in (fitted, fitted[fitted.marital_status.isin(census.MARRIED)], fitted[fitted.sex == "Male"]):
        assert abs(found[group.index].mean() - (group.salary == ">50K").mean()) < 1e-7


def test_words_count_once_per_review(spark):
    texts = [("Crash! crash, CRASH", 1), ("Сбой сбой ok_1", 2), ("crash ok_1", None), ("日本語 ok_1", 4), ("ΣΑΣ.σας", 5), ("", 3), (" ,.!?", 1)]
    got = {r.word: (r.reviews, r.mean_score) for r in reviews.word_ratings(spark.createDataFrame(texts, "content string, score int")).collect()}
    assert got == {"crash": (2, 1.0), "сбой": (1, 2.0), "ok_1": (3, 3.0), "日本語": (1, 4.0), "σας": (1, 5.0)}
