"""Ranking, best-row and group-filter operators.

All of them are built from aggregations and joins rather than whole-partition window
sorts, so a key that holds a large share of the rows is reduced map-side (partial
aggregation) before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the right-hand key columns are dropped."""
    keys = list(keys)
    renamed = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def top_levels(df: DataFrame, value: str, n: int, descending: bool = True) -> DataFrame:
    """Every row whose ``value`` is among the ``n`` highest (or lowest) distinct values:
    ``dense_rank() <= n`` with all ties kept. The level table has at most ``n`` rows,
    so it is broadcast."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    levels = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(order).limit(n)
    return df.join(F.broadcast(levels), value, "left_semi")


def rows_at_group_max(df: DataFrame, by: str | Sequence[str], value: str, max_name: str | None = None) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group (ties all kept; NULL keys
    form a group). The group maximum is a partial aggregation; the join back is an
    ordinary equi-join that adaptive execution broadcasts when the group table is small."""
    by = _cols(by)
    max_name = max_name or f"max_{value}"
    best = df.groupBy(*by).agg(F.max(value).alias(max_name))
    joined = join_null_safe(df, best, by)
    return joined.where(F.col(value) == F.col(max_name))


def top_row_per_group(df: DataFrame, by: str | Sequence[str], order: Sequence[Column],
                      tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exactly one whole row per group: the one with the largest ``order`` values
    (NULL ordering values lose; a group of only NULLs still yields a row). Computed as
    ``max(struct(order..., tiebreak..., row))``, which aggregates partially on the map
    side instead of sorting a whole group in one task."""
    by = _cols(by)
    row = F.struct(*[F.col(c) for c in df.columns]).alias("__row")
    keyed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                     *[F.col(c).alias(f"__t{i}") for i, c in enumerate(tiebreak)], row)
    best = df.groupBy(*by).agg(F.max(keyed).alias("__best"))
    return best.select("__best.__row.*")


def dedupe_by_key(df: DataFrame, keys: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (NULL last). Unlike
    ``dropDuplicates`` the kept row is the same on every run."""
    keys = _cols(keys)
    row = F.struct(*[F.col(c) for c in df.columns])
    ranked = F.struct(F.col(order).isNull().alias("__n"), F.col(order).alias("__o"), row.alias("__row"))
    return df.groupBy(*keys).agg(F.min(ranked).alias("__best")).select("__best.__row.*")


def filter_groups(df: DataFrame, by: str | Sequence[str], passes: Column) -> DataFrame:
    """The original rows of every group whose aggregate test ``passes`` holds (an
    aggregate Column such as ``F.avg('age') <= 40``). NULL keys never pass."""
    by = _cols(by)
    kept = df.groupBy(*by).agg(passes.alias("__pass")).where(F.col("__pass")).drop("__pass")
    return df.join(kept, by, "left_semi").select(*df.columns)


def largest_flag(df: DataFrame, label: str, count: str, flag: str = "is_top") -> DataFrame:
    """Flag the single row with the largest ``count``; on a tie the label that sorts
    first wins. Meant for small, already aggregated tables."""
    best = df.orderBy(F.col(count).desc(), F.col(label).asc_nulls_last()).limit(1).select(
        F.col(label).alias("__best"))
    return (df.crossJoin(F.broadcast(best))
            .withColumn(flag, F.col(label).eqNullSafe(F.col("__best")))
            .drop("__best"))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_id") -> DataFrame:
    """Number rows 1..n in ``order`` (ties in arbitrary order).

    The table is sorted across partitions and stored once with ``checkpoint`` (so every
    pass sees the same partitions); each row's number is the row count of the partitions before its own (one small table, one row per
    partition, broadcast) plus its position inside its partition.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__pid", F.coalesce(
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__off"))
    # monotonically_increasing_id is (partition id << 33) + position in the partition
    position = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + position + 1).cast("long"))
            .drop("__pid", "__mid", "__off"))


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two tables as multisets of rows (NULL equals NULL).

    One row: ``left_rows``, ``right_rows``, ``only_left`` (rows of ``left`` without a
    one-to-one partner in ``right``), ``only_right`` and ``equal``. Built as one union
    with +1/-1 weights and a single grouped sum, so heavy duplicates are combined
    map-side.
    """
    cols = left.columns
    weighted = (left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r"))
                .unionByName(right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))))
    per_row = weighted.groupBy(*cols).agg(F.sum("__l").alias("l"), F.sum("__r").alias("r"))
    return per_row.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("left_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("l") - F.col("r"), F.lit(0))), F.lit(0)).cast("long").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("r") - F.col("l"), F.lit(0))), F.lit(0)).cast("long").alias("only_right"),
    ).withColumn("equal", (F.col("only_left") == 0) & (F.col("only_right") == 0))
