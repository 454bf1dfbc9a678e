"""Reshaping counts: wide pivots and dense long grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_counts(df: DataFrame, row: str, col: str, values: Sequence[str] | None = None) -> DataFrame:
    """Row count per ``(row, col)`` pair as one column per ``col`` value; absent cells
    are NULL. Counting first and pivoting the counts keeps the pivot's input small.
    Pass ``values`` when they are known: discovering them costs an extra job."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("__n"))
    pivoted = counts.groupBy(row).pivot(col, list(values) if values is not None else None)
    return pivoted.agg(F.max("__n"))


def densify_counts(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Row count for every observed ``row`` value (NULL included) times every observed
    ``col`` value (NULL included), absent pairs 0. A NULL ``col`` equals nothing and
    always counts 0; a NULL ``row`` is an ordinary group.

    The grid of all pairs is the result itself, so its size is what the caller asks for.
    """
    counts = (df.where(F.col(col).isNotNull()).groupBy(row, col)
              .agg(F.count(F.lit(1)).alias(name)))
    rows = df.select(row).distinct()
    cols = df.select(col).distinct()
    grid = rows.crossJoin(cols)
    c = counts.select(F.col(row).alias("__r"), F.col(col).alias("__c"), F.col(name))
    dense = grid.join(c, grid[row].eqNullSafe(c["__r"]) & (grid[col] == c["__c"]), "left")
    return dense.select(row, col, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))
