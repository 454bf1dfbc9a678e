"""Database tables over JDBC: range-partitioned parallel reads, appends, and a
whole-database snapshot into Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of the numeric ``column``.

    The range bounds come from one ``min``/``max`` query run by the database; without a
    column the table is read through a single connection.
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Insert rows into a database table. Spark commits per partition, so validate the
    whole input first when the load must be all-or-nothing."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def jdbc_reader(spark: SparkSession, url: str, id_columns: dict[str, str], num_partitions: int = 8,
                properties: dict | None = None) -> Callable[[str], DataFrame]:
    """A table reader for ``snapshot_tables`` that reads each table in parallel ranges
    of its id column."""
    def read(name: str) -> DataFrame:
        return read_jdbc(spark, url, name, id_columns.get(name), num_partitions, properties)
    return read


def parquet_reader(spark: SparkSession, folder: str) -> Callable[[str], DataFrame]:
    """A table reader over stored copies ``<folder>/<name>.parquet``; Parquet scans are
    split into parallel ranges of row groups by Spark itself."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return read


def snapshot_tables(spark: SparkSession, read: Callable[[str], DataFrame], tables: Sequence[str],
                    out_dir: str) -> DataFrame:
    """Copy every table whole into ``<out_dir>/<name>`` as Parquet, reading each source
    table once, and report ``(table_name, rows)`` counted from the copies."""
    counts = []
    for name in tables:
        target = f"{out_dir.rstrip('/')}/{name}"
        read(name).write.mode("overwrite").parquet(target)
        counts.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
