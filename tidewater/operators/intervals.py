"""Running totals along series and what follows from them: when something is on, and how much at once.

An interval is a +1 at its start and a -1 at its end. The sum so far tells how many intervals
hold at each moment, so overlaps are found by one sorted pass over the moments and no interval
is compared with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import join_null_safe
from tidewater.operators.sequences import chunk_hot_series
from tidewater.session import shared_dir


def running_total(changes: DataFrame, by: str, at: str, change: str) -> DataFrame:
    """(``by``, ``at``, ``change``, ``total``): one row per series and moment, with the sum of
    the changes up to that moment, itself included.

    ``at`` is a whole number. Changes of one moment are summed first. A series that holds a
    large share of the rows is cut into pieces along ``at``; each piece is summed on its own,
    and a small broadcast table tells what the pieces before it add up to. The moments are
    stored once, as they are read three times.
    """
    shared_dir(changes.sparkSession)
    moments = changes.groupBy(by, at).agg(F.sum(change).alias(change)).checkpoint()
    cut = chunk_hot_series(moments, by, at)
    inner = cut.withColumn("total", F.sum(change).over(
        Window.partitionBy(by, "__chunk").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cut.where(F.col("__chunk").isNotNull()).groupBy(by, "__chunk").agg(F.sum(change).alias("__sum"))
    before = pieces.select(by, "__chunk", F.sum("__sum").over(
        Window.partitionBy(by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    # at most three pieces per shuffle partition in all
    joined = join_null_safe(inner, F.broadcast(before), [by, "__chunk"], "left")
    return joined.select(by, at, change, (F.col("total") + F.coalesce("__before", F.lit(0))).alias("total"))


def interval_changes(intervals: DataFrame, by: str, start: str, end: str) -> DataFrame:
    """(``by``, ``at``, ``change``): +1 at each start and -1 at each end.

    An interval without an end never ends; one that ends at or before its start, or has no
    start, never holds.
    """
    holds = F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))
    change = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))))
    return intervals.where(holds).select(by, change.alias("c")).where("c.at IS NOT NULL").select(by, "c.at", "c.change")


def merged_changes(intervals: DataFrame, by: str, start: str, end: str) -> DataFrame:
    """As ``interval_changes``, for the union of each key's intervals: overlapping ones count once."""
    held = running_total(interval_changes(intervals, by, start, end), by, "at", "change")
    before = F.col("total") - F.col("change")
    return held.where((before == 0) != (F.col("total") == 0)).select(
        by, "at", F.when(before == 0, 1).otherwise(-1).alias("change"))


def peak(changes: DataFrame, by: str) -> DataFrame:
    """(``by``, ``peak``, ``peak_at``): the largest total of each series above 0 and its earliest moment."""
    best: Column = F.max(F.struct("total", (-F.col("at")).alias("first")))
    totals = running_total(changes, by, "at", "change").where("total > 0")
    return totals.groupBy(by).agg(best.alias("b")).select(by, F.col("b.total").alias("peak"), (-F.col("b.first")).alias("peak_at"))
