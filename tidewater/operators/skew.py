"""Skew handling: two-stage (salted) aggregation and salted joins for hot keys.

Adaptive execution also splits skewed shuffle partitions at runtime; these operators
make the split explicit so the plan does not depend on runtime statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_salt(df: DataFrame, buckets: int) -> Column:
    """A deterministic salt in ``0..buckets-1`` from a hash of the whole row, so a
    re-run task assigns every row the same salt."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))


def salted_count(df: DataFrame, keys: Sequence[str], buckets: int = 16, name: str = "n") -> DataFrame:
    """Row count per ``keys`` in two stages: first per ``(keys, salt)``, then per
    ``keys``. A key holding a third of all rows is counted by ``buckets`` tasks."""
    keys = list(keys)
    first = (df.select(*keys, row_salt(df, buckets).alias("__salt"))
             .groupBy(*keys, "__salt").agg(F.count(F.lit(1)).alias("__n")))
    return first.groupBy(*keys).agg(F.sum("__n").alias(name))


def salted_aggregate(df: DataFrame, keys: Sequence[str], sums: Sequence[str] = (), mins: Sequence[str] = (),
                     maxes: Sequence[str] = (), buckets: int = 16) -> DataFrame:
    """Row count, sums, minima and maxima per ``keys`` in two stages (per key and salt,
    then per key), so a hot key's rows are combined by ``buckets`` tasks before one
    task sees them. Only aggregates that combine exactly (count, sum, min, max)."""
    keys = list(keys)
    first = (df.withColumn("__salt", row_salt(df, buckets))
             .groupBy(*keys, "__salt")
             .agg(F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__s_{c}") for c in sums],
                  *[F.min(c).alias(f"__lo_{c}") for c in mins], *[F.max(c).alias(f"__hi_{c}") for c in maxes]))
    return first.groupBy(*keys).agg(
        F.sum("__n").alias("n"), *[F.sum(f"__s_{c}").alias(f"sum_{c}") for c in sums],
        *[F.min(f"__lo_{c}").alias(f"min_{c}") for c in mins], *[F.max(f"__hi_{c}").alias(f"max_{c}") for c in maxes])


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left",
                buckets: int = 16) -> DataFrame:
    """Equi-join where one key of ``big`` may hold a large share of its rows.

    Each ``big`` row gets a salt from a hash of the row; ``small`` (one row per key) is
    copied once per salt value. The join key becomes ``(keys, salt)``, so a hot key's
    rows are spread over ``buckets`` tasks. NULL keys match nothing, as in any equi-join.
    """
    keys = list(keys)
    salted_big = big.withColumn("__salt", row_salt(big, buckets))
    copies = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(copies, keys + ["__salt"], how).drop("__salt")
