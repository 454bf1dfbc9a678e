"""Warehouse merge policies over DataFrames and the audit record.

Parquet tables cannot be updated in place, so each policy returns the rows to write:
``insert_missing`` the rows to append, ``replace_by_key`` the complete new table (to be
written to a new location, never over the path being read).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = "task string, affected_rows int, timestamp timestamp_ntz"


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: the ``source`` rows whose key equals no ``target`` key.

    Stored rows never change; several new rows sharing a key are all inserted; a NULL
    key equals nothing, so such rows are inserted on every run.
    """
    return source.join(target.select(*keys).dropna(), list(keys), "left_anti")


def delete_matching(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``DELETE FROM target USING source``: target rows whose key equals no source key
    (rows with a NULL key always survive)."""
    return target.join(source.select(*keys).dropna(), list(keys), "left_anti")


def replace_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete-then-insert: incoming rows win. The new table is the surviving target
    rows plus every source row."""
    return delete_matching(target, source, keys).unionByName(source)


def audit_row(spark: SparkSession, task: str, table: DataFrame, at: dt.datetime) -> DataFrame:
    """One audit record: ``task``, the total row count of ``table`` and the run time."""
    return table.agg(F.count(F.lit(1)).cast("int").alias("affected_rows")).select(
        F.lit(task).alias("task"), "affected_rows", F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz").alias("timestamp"))
