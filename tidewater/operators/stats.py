"""Descriptive statistics: shares, grouped summaries and exact order statistics.

``exact_percentiles`` selects exact order statistics without holding the whole column
in one task: the values are sorted across partitions, and only the wanted ranks are read.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def share(cond: Column, within: Column | None = None) -> Column:
    """Percentage of rows meeting ``cond`` among rows meeting ``within`` (all rows when
    omitted); NULL when no row is within. An aggregate expression."""
    within = F.lit(True) if within is None else within
    num = F.count_if(cond & within)
    den = F.count_if(within)
    return F.when(den > 0, F.lit(100.0) * num / den)


def describe_aggs(value: str) -> list[Column]:
    """count, mean, sample std, min, exact p25/p50/p75 (linear interpolation) and max.

    The exact percentile keeps one counter per distinct value of the group, which is
    small for integer measures such as ages."""
    v = F.col(value).cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q[0].alias("p25"),
        q[1].alias("p50"),
        q[2].alias("p75"),
        F.max(v).alias("max"),
    ]


def exact_percentiles(df: DataFrame, value: str, ps: Sequence[float]) -> DataFrame:
    """Exact percentiles with linear interpolation (NumPy's default method): the p-th
    percentile of n sorted values ``v`` is ``v[lo] + (h - lo) * (v[hi] - v[lo])`` with
    ``h = p * (n - 1)``, ``lo = floor(h)``, ``hi = ceil(h)``.

    Returns one row per requested p: ``(idx, p, value)``; value is NULL when the column
    has no non-null value. The values are sorted across partitions once. How many each
    partition holds tells which of them holds a wanted rank, so at most two values for each
    p leave their task. Equal values are spread over partitions like others.
    """
    spark = df.sparkSession
    shared_dir(spark)
    vals = df.select(F.col(value).cast("double").alias("v"), F.monotonically_increasing_id().alias("tie"))
    ordered = vals.where(F.col("v").isNotNull()).orderBy("v", "tie").select("v").checkpoint()
    # the partition number is in the upper bits of this id, and the place in the partition in the others
    ordered = ordered.withColumn("id", F.monotonically_increasing_id())
    firsts = sorted(ordered.groupBy(F.spark_partition_id()).agg(F.min("id").alias("id"), F.count("*").alias("n")).collect(),
                    key=lambda part: part["id"])
    ends = list(accumulate(row["n"] for row in firsts))
    n = ends[-1] if ends else 0
    places = [float(p) * (n - 1) for p in ps] if n else []
    ids = {}
    for rank in {r for h in places for r in (math.floor(h), math.ceil(h))}:
        part = bisect_right(ends, rank)
        ids[rank] = firsts[part]["id"] + rank - (ends[part] - firsts[part]["n"])
    held = {row["id"]: row["v"] for row in ordered.where(F.col("id").isin(list(ids.values()))).collect()} if n else {}

    def at(h: float) -> float:
        low, high = held[ids[math.floor(h)]], held[ids[math.ceil(h)]]
        return low + (h - math.floor(h)) * (high - low) if high != low else low

    return spark.createDataFrame([(i, float(p), at(places[i]) if n else None) for i, p in enumerate(ps)],
                                 "idx int, p double, value double")
