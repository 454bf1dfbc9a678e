"""Operators over ordered series: previous element, run-length encoding, values after a
marker, per-series maxima and first appearances.

A series is the rows of one ``by`` key in ``order``. A window over a whole series would
put a series holding a third of all rows into one task, so such a series is cut into
chunks of the leading order key. Each chunk is windowed on its own, and a small summary
of the chunks - windowed per series - carries the last element and the run count across
chunk boundaries. Series that are not cut need no summary and are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.relational import join_null_safe

#: Chunk of the rows whose leading order key is NULL; they come last.
LAST_CHUNK = 2 ** 63 - 1


def chunk_hot_series(df: DataFrame, by: str, column: str) -> DataFrame:
    """Add ``__chunk``: NULL for ordinary series; for a series holding more than ``n / P``
    rows (``P`` = shuffle partitions) the range of ``column`` is cut so that each
    chunk holds about ``n / P`` rows.

    At most ``P`` series can hold more than ``n / P`` rows, so the table of hot series
    has a proven bound and is broadcast. Costs one partial aggregation per series.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_series = df.groupBy(by).agg(F.count(F.lit(1)).alias("__c"), F.min(column).alias("__lo"),
                                    F.max(column).alias("__hi"))
    total = df.count()
    limit = max(1, total // max(partitions, 1))
    hot = (per_series.where(F.col("__c") > limit)
           .select(by, F.greatest(F.lit(1), F.ceil((F.col("__hi") - F.col("__lo") + 1)
                                                   / F.ceil(F.col("__c") / F.lit(limit)))).alias("__w")))
    joined = join_null_safe(df, F.broadcast(hot), [by], "left")
    return joined.withColumn("__chunk", F.when(F.col("__w").isNotNull(), chunk_of(column, F.col("__w")))).drop("__w")


def chunk_of(column: str, width: Column) -> Column:
    return F.coalesce(F.floor(F.col(column) / width).cast("long"), F.lit(LAST_CHUNK))


def with_series_context(df: DataFrame, by: str, order: Sequence[str], value: str,
                        chunk_size: int | None = None) -> DataFrame:
    """Add ``__prev`` (the previous element of ``value`` in the series, NULL for the
    first row) and ``__run`` (1-based number of the run of equal values, NULL equal to
    NULL) to every row.

    ``order[0]`` must be numeric. With ``chunk_size`` every series is cut by
    ``floor(order[0] / chunk_size)``; by default only series holding a large share of
    the rows are cut (``chunk_hot_series``). ``value`` is added as the last sort key so
    that rows tied on ``order`` are placed the same way in every step.
    """
    keys = list(order) + [value]
    sort_cols = [F.col(c).asc_nulls_last() for c in keys]
    # the same order as a struct (NULLs last) for max_by / min_by
    ord_struct = F.struct(*[e for i, c in enumerate(keys)
                            for e in (F.col(c).isNull().alias(f"__n{i}"), F.col(c).alias(f"__k{i}"))])
    if chunk_size is None:
        chunked = chunk_hot_series(df, by, order[0])
    else:
        chunked = df.withColumn("__chunk", chunk_of(order[0], F.lit(chunk_size)))
    w = Window.partitionBy(by, "__chunk").orderBy(*sort_cols)
    inner = (chunked
             .withColumn("__rn", F.row_number().over(w))
             .withColumn("__lag", F.lag(value).over(w))
             .withColumn("__flag", F.when((F.col("__rn") > 1) & ~F.col(value).eqNullSafe(F.col("__lag")), 1).otherwise(0))
             .withColumn("__run_in", F.sum("__flag").over(w.rowsBetween(Window.unboundedPreceding, 0))))

    summary = inner.where(F.col("__chunk").isNotNull()).groupBy(by, "__chunk").agg(
        F.max_by(F.col(value), ord_struct).alias("__last"),
        F.min_by(F.col(value), ord_struct).alias("__first"),
        F.sum("__flag").alias("__changes"),
    )
    ws = Window.partitionBy(by).orderBy("__chunk")
    stitched = (summary
                .withColumn("__has_prev", F.lag("__chunk").over(ws).isNotNull())
                .withColumn("__prev_last", F.lag("__last").over(ws))
                .withColumn("__first_flag", F.when(~F.col("__has_prev"), 1)
                            .when(F.col("__first").eqNullSafe(F.col("__prev_last")), 0).otherwise(1))
                .withColumn("__offset", F.coalesce(
                    F.sum(F.col("__first_flag") + F.col("__changes")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)))
                .select(by, "__chunk", "__prev_last", "__first_flag", "__offset"))

    if chunk_size is None:  # hot series have at most three chunks per shuffle partition in all
        stitched = F.broadcast(stitched)
    joined = join_null_safe(inner, stitched, [by, "__chunk"], "left")
    return (joined
            .withColumn("__prev", F.when(F.col("__rn") == 1, F.col("__prev_last")).otherwise(F.col("__lag")))
            .withColumn("__run", (F.coalesce("__offset", F.lit(0)) + F.coalesce("__first_flag", F.lit(1))
                                  + F.col("__run_in")).cast("long"))
            .drop("__chunk", "__rn", "__lag", "__flag", "__run_in", "__prev_last", "__first_flag", "__offset"))


def run_length_encode(df: DataFrame, by: str, order: Sequence[str], value: str,
                      chunk_size: int | None = None) -> DataFrame:
    """One row per run of equal consecutive ``value`` in each series:
    ``(by, run, value, length)``. Expanding the runs restores the series."""
    ctx = with_series_context(df.select(by, *order, value), by, order, value, chunk_size)
    return (ctx.groupBy(by, "__run")
            .agg(F.max(value).alias(value), F.count(F.lit(1)).alias("length"))
            .select(by, F.col("__run").alias("run"), value, "length"))


def max_after_marker(df: DataFrame, by: str, order: Sequence[str], element: str,
                     marker: object = 0, chunk_size: int | None = None) -> DataFrame:
    """Per series, the largest element whose immediate predecessor equals ``marker``;
    NULL when none does. A NULL predecessor is never the marker."""
    ctx = with_series_context(df.select(by, *order, element), by, order, element, chunk_size)
    return ctx.groupBy(by).agg(
        F.max(F.when(F.col("__prev") == F.lit(marker), F.col(element))).alias("max_after"))


def replace_group_max(df: DataFrame, by: str, value: str, replacement: float = 0.0) -> DataFrame:
    """Replace every occurrence of each group's largest non-null ``value`` by
    ``replacement``; NULLs stay NULL."""
    best = df.groupBy(by).agg(F.max(value).alias("__max"))
    joined = join_null_safe(df, best, [by], "left")
    return joined.withColumn(
        value, F.when(F.col(value) == F.col("__max"), F.lit(replacement).cast(df.schema[value].dataType))
        .otherwise(F.col(value))).drop("__max")


def first_seen_counts(df: DataFrame, value: str, position: str) -> DataFrame:
    """Frequency of every distinct ``value`` (NULL included) with the smallest
    ``position`` it occurs at, in order of first appearance."""
    return (df.groupBy(value)
            .agg(F.count(F.lit(1)).alias("n"), F.min(position).alias("first_" + position))
            .orderBy(F.col("first_" + position).asc_nulls_last(), F.col(value).asc_nulls_last()))


def equal_multisets(df: DataFrame, entity: str, item: str) -> DataFrame:
    """Groups of entities whose multisets of ``item`` are equal (NULL items ignored).

    One row per multiset shared by at least two entities: ``items`` sorted ascending
    with every item repeated by its count, and ``entities`` = how many share it. The
    comparison key is the compact sorted list of ``(item, count)`` pairs; the repeated
    list is built only for the shared multisets.
    """
    per_item = df.where(F.col(item).isNotNull()).groupBy(entity, item).agg(F.count(F.lit(1)).alias("__n"))
    mixes = per_item.groupBy(entity).agg(
        F.array_sort(F.collect_list(F.struct(F.col(item).alias("item"), F.col("__n").alias("n")))).alias("__mix"))
    shared = mixes.groupBy("__mix").agg(F.count(F.lit(1)).alias("entities")).where(F.col("entities") >= 2)
    expanded = F.flatten(F.transform("__mix", lambda e: F.array_repeat(e["item"], e["n"].cast("int"))))
    return shared.select(expanded.alias("items"), "entities")
