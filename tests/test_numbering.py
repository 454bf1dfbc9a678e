"""Global row numbering across partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.operators.relational import number_rows


def test_numbers_follow_the_order(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([None, rnd.random()])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(7)
    order = [F.col("v").desc_nulls_last(), F.col("k")]
    found = {r["k"]: r["row_id"] for r in number_rows(df, order).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert found == {k: n for n, (k, _) in enumerate(want, 1)}
