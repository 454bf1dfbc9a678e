"""Operators: worked answers, brute-force differentials and properties."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.operators import merge, quality, relational, sequences, sets, skew, stats
from tidewater.operators.reshape import densify_counts, pivot_counts


def series_df(spark, values, user=1, start=0):
    return spark.createDataFrame([(user, start + i, None, float(v)) for i, v in enumerate(values)],
                                 "u long, event_id long, ts timestamp_ntz, v double")


# ------------------------------------------------------------------ series

def test_max_after_zero_worked_answer(spark):
    df = series_df(spark, [6, 2, 0, 3, 0, 0, 5, 7, 0])
    got = sequences.max_after_marker(df, "u", ["event_id", "ts"], "v", 0.0).first()["max_after"]
    assert got == 5


def test_run_length_worked_answers(spark):
    for values, runs in [([2, 2, 2, 3, 3, 3, 5], [(2.0, 3), (3.0, 3), (5.0, 1)]),
                         ([7, 7, 2, 7], [(7.0, 2), (2.0, 1), (7.0, 1)])]:
        out = sequences.run_length_encode(series_df(spark, values), "u", ["event_id", "ts"], "v").orderBy("run")
        assert [(r["v"], r["length"]) for r in out.collect()] == runs


def brute_runs(seq):
    out = []
    for v, grp in itertools.groupby(seq):
        out.append((v, len(list(grp))))
    return out


def test_chunked_series_equal_whole_series(spark):
    """Cutting series into small chunks gives the same runs and predecessors as one
    whole-series window, including NULL elements and a dominant user."""
    rnd = random.Random(3)
    rows = []
    for user, n in [(1, 400), (2, 37), (3, 1), (None, 12)]:
        for i in range(n):
            rows.append((user, rnd.randrange(0, 5000), None, rnd.choice([0.0, 1.0, 1.0, 2.0, None])))
    df = spark.createDataFrame(rows, "u long, event_id long, ts timestamp_ntz, v double")
    # None: only the dominant user (400 of 450 rows) is cut into chunks
    for chunk in (7, 100, 10 ** 9, None):
        got = {(r["u"], r["run"]): (r["v"], r["length"])
               for r in sequences.run_length_encode(df, "u", ["event_id", "ts"], "v", chunk).collect()}
        expect = {}
        for user in {r[0] for r in rows}:
            seq = [r[3] for r in sorted((r for r in rows if r[0] == user),
                                        key=lambda r: (r[1], r[3] is None, r[3] or 0))]
            for i, (v, n) in enumerate(brute_runs(seq), start=1):
                expect[(user, i)] = (v, n)
        assert got == expect, chunk
        after = {r["u"]: r["max_after"] for r in
                 sequences.max_after_marker(df, "u", ["event_id", "ts"], "v", 0.0, chunk).collect()}
        for user in {r[0] for r in rows}:
            seq = [r[3] for r in sorted((r for r in rows if r[0] == user),
                                        key=lambda r: (r[1], r[3] is None, r[3] or 0))]
            cands = [b for a, b in zip(seq, seq[1:]) if a == 0.0 and b is not None]
            assert after[user] == (max(cands) if cands else None)


def test_replace_group_max_and_first_seen(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (2, 1, 5.0), (3, 1, 2.0), (4, 2, None), (5, None, 3.0)],
                               "event_id long, user_id long, value double")
    got = {r["event_id"]: r["value"] for r in sequences.replace_group_max(df, "user_id", "value").collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 2.0, 4: None, 5: 0.0}
    seen = sequences.first_seen_counts(
        spark.createDataFrame([(3, "b"), (1, "a"), (2, "b"), (4, None)], "event_id long, t string"), "t", "event_id")
    assert [(r["t"], r["n"], r["first_event_id"]) for r in seen.collect()] == [("a", 1, 1), ("b", 2, 2), (None, 1, 4)]


def test_equal_multisets(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "a"), (2, "b"), (3, "a"), (3, "b"), (4, None)]
    out = sequences.equal_multisets(spark.createDataFrame(rows, "u long, t string"), "u", "t").collect()
    assert [(r["items"], r["entities"]) for r in out] == [(["a", "b", "b"], 2)]


# ------------------------------------------------------------------ statistics

def test_exact_percentiles_match_numpy(spark):
    rnd = random.Random(11)
    values = [float(rnd.randrange(0, 50)) for _ in range(3000)] + [7.0] * 1500 + [rnd.gauss(0, 100) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    ps = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = [r["value"] for r in stats.exact_percentiles(df, "x", ps).collect()]
    want = list(np.percentile(np.array(values), [p * 100 for p in ps]))
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) for a, b in zip(got, want))


def test_exact_percentiles_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert [r["value"] for r in stats.exact_percentiles(df, "x", [0.5]).collect()] == [None]


def test_share_and_describe(spark):
    df = spark.createDataFrame([(1, True), (2, False), (None, True), (4, None)], "a int, c boolean")
    assert df.agg(stats.share(F.col("c"), F.col("a").isNotNull())).first()[0] == 100.0 / 3
    ages = [20, 30, 30, 41, 55]
    d = spark.createDataFrame([(a,) for a in ages], "age int").agg(*stats.describe_aggs("age")).first()
    assert d["count"] == 5 and math.isclose(d["std"], float(np.std(ages, ddof=1)))
    assert [d["p25"], d["p50"], d["p75"]] == list(np.percentile(ages, [25, 50, 75]))


# ------------------------------------------------------------------ ranking and groups

def test_best_rows_and_levels(spark):
    df = spark.createDataFrame([(1, "A", 10), (2, "A", 10), (3, "A", 5), (4, "B", None), (5, None, 3)],
                               "id long, g string, v int")
    at_max = relational.rows_at_group_max(df, "g", "v")
    assert sorted(r["id"] for r in at_max.collect()) == [1, 2, 5]
    top = relational.top_row_per_group(df, "g", [F.col("v")], tiebreak=["id"])
    assert sorted((r["g"] or "", r["id"]) for r in top.collect()) == [("", 5), ("A", 2), ("B", 4)]
    levels = relational.top_levels(spark.createDataFrame([(i, c) for i, c in enumerate([5, 5, 4, 3, 3, 1])],
                                                         "id long, c int"), "c", 3)
    assert sorted(r["id"] for r in levels.collect()) == [0, 1, 2, 3, 4]


def test_filter_groups_keeps_original_rows(spark):
    df = spark.createDataFrame([("x", 30, 10), ("x", 50, 10), ("y", 20, 5), ("y", 20, 6), (None, 1, 9)],
                               "occ string, age int, h int")
    kept = relational.filter_groups(df, "occ", (F.avg("age") <= 40) & (F.min("h") > 5))
    assert kept.columns == df.columns and sorted(kept.collect()) == sorted(df.where("occ = 'x'").collect())


def test_multiset_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "b")], "k int, s string")
    b = spark.createDataFrame([(1, None), (2, "b"), (3, "c")], "k int, s string")
    r = relational.multiset_difference(a, b).first()
    assert (r["left_rows"], r["right_rows"], r["only_left"], r["only_right"], r["equal"]) == (3, 3, 1, 1, False)
    r = relational.multiset_difference(
        spark.createDataFrame([(1,), (2,), (2,), (4,)], "k int"),
        spark.createDataFrame([(4,), (2,), (1,), (2,)], "k int")).first()
    assert r["equal"]


# ------------------------------------------------------------------ vectors and sets


def test_groups_containing_another_matches_brute_force(spark):
    rnd = random.Random(9)
    casts = {f: set(rnd.sample(range(12), rnd.randrange(1, 5))) for f in range(60)}
    casts[100] = set(casts[1])  # an equal cast
    casts[101] = {0}
    rows = [(f, a) for f, s in casts.items() for a in s] + [(101, 0)]
    df = spark.createDataFrame(rows, "film long, actor long")
    got = {r["film"] for r in sets.groups_containing_another(df, "film", "actor").collect()}
    want = {a for a in casts for b in casts if a != b and casts[b] <= casts[a]}
    assert got == want


# ------------------------------------------------------------------ skew, merges, quality, reshape

def test_salted_equals_plain(spark):
    rows = [("hub", i % 7) for i in range(500)] + [("b", 1), (None, 2), ("c", 3)]
    df = spark.createDataFrame(rows, "k string, x int")
    salted = {r["k"]: r["n"] for r in skew.salted_count(df, ["k"], 8).collect()}
    plain = {r["k"]: r["count"] for r in df.groupBy("k").count().collect()}
    assert salted == plain
    counts = df.where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    a = sorted(skew.salted_join(df, counts, ["k"], "left", 8).collect(), key=repr)
    b = sorted(df.join(counts, ["k"], "left").collect(), key=repr)
    assert a == b


def test_merge_policies(spark):
    target = spark.createDataFrame([("p1", "old"), (None, "nullkey")], "id string, v string")
    source = spark.createDataFrame([("p1", "new"), ("p2", "a"), ("p2", "b"), (None, "nullkey")], "id string, v string")
    inserted = merge.insert_missing(target, source, ["id"]).collect()
    assert sorted(inserted, key=str) == sorted([("p2", "a"), ("p2", "b"), (None, "nullkey")], key=str)
    replaced = merge.replace_by_key(target, source, ["id"]).collect()
    assert sorted(replaced, key=str) == sorted([(None, "nullkey"), ("p1", "new"), ("p2", "a"), ("p2", "b"),
                                                (None, "nullkey")], key=str)
    # insert-only is idempotent on non-null keys
    once = target.unionByName(merge.insert_missing(target, source, ["id"]))
    twice = merge.insert_missing(once, source, ["id"]).where("id IS NOT NULL")
    assert twice.count() == 0


def test_violations(spark):
    parent = spark.createDataFrame([(1,), (2,)], "pid long")
    child = spark.createDataFrame([(10, 1, "a"), (10, 3, None), (None, None, "c"), (12, 2, "toolongname")],
                                  "id long, pid long, name string")
    rules = quality.Rules("child", "id", primary_key="id", not_null=["name"],
                          foreign_keys={"pid": (parent, "pid")}, max_length={"name": 5})
    got = sorted(((r["rule"], r["column_name"], r["row_key"], r["bad_value"])
                  for r in quality.violations(child, rules).collect()), key=str)
    assert got == sorted([("primary_key", "id", 10, 10), ("primary_key", "id", 10, 10),
                          ("primary_key", "id", None, None), ("not_null", "name", 10, None),
                          ("foreign_key", "pid", 10, 3), ("max_length", "name", 12, 11)], key=str)


def test_repeated_keys_are_listed_once_per_row(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES", 3)
    df = spark.createDataFrame([(k,) for k, n in ((1, 1), (2, 2), (3, 3), (4, 7)) for _ in range(n)], "id long")
    found = quality.violations(df, quality.Rules("t", "id", primary_key="id"))
    assert sorted(r["row_key"] for r in found.collect()) == [2] * 2 + [3] * 3 + [4] * 7


def test_dense_and_wide_counts(spark):
    df = spark.createDataFrame([("x", "2022-01"), ("x", "2022-01"), ("y", "2022-02"), (None, "2022-01"),
                                ("y", None)], "n string, m string")
    dense = {(r["n"], r["m"]): r["c"] for r in densify_counts(df, "n", "m", "c").collect()}
    assert dense == {("x", "2022-01"): 2, ("x", "2022-02"): 0, ("x", None): 0, ("y", "2022-01"): 0,
                     ("y", "2022-02"): 1, ("y", None): 0, (None, "2022-01"): 1, (None, "2022-02"): 0,
                     (None, None): 0}
    wide = {r["n"]: (r["2022-01"], r["2022-02"]) for r in pivot_counts(df.where("m IS NOT NULL"), "n", "m").collect()}
    assert wide == {"x": (2, None), "y": (None, 1), None: (1, None)}


def test_salted_aggregate_and_dedupe(spark):
    rows = [("hub", i, float(i)) for i in range(200)] + [("b", 5, 1.0), (None, 7, 2.0)]
    df = spark.createDataFrame(rows, "k string, i int, x double")
    got = {r["k"]: (r["n"], r["sum_x"], r["min_i"], r["max_i"])
           for r in skew.salted_aggregate(df, ["k"], sums=["x"], mins=["i"], maxes=["i"], buckets=5).collect()}
    assert got == {"hub": (200, float(sum(range(200))), 0, 199), "b": (1, 1.0, 5, 5), None: (1, 2.0, 7, 7)}
    d = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, None, "n"), (2, None, "z")], "k int, o int, v string")
    assert sorted(tuple(r) for r in relational.dedupe_by_key(d, "k", "o").collect()) == [(1, 1, "a"), (2, None, "z")]
