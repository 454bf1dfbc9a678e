"""Data-quality rules as a violations table instead of a failed load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_SCHEMA = "table_name string, rule string, column_name string, row_key bigint, bad_value bigint"


@dataclass
class Rules:
    """Constraints of one table. ``foreign_keys`` maps a column to ``(parent, column)``;
    ``max_length`` maps a text column to its limit."""
    table: str
    row_key: str
    primary_key: str | None = None
    not_null: Sequence[str] = ()
    foreign_keys: dict = field(default_factory=dict)
    max_length: dict = field(default_factory=dict)


#: Rows that one step makes from a count, so that no array grows with a repeated key.
COPIES = 10_000


def _as_long(col):
    return F.col(col).try_cast("long")


def _repeat_rows(counted: DataFrame) -> DataFrame:
    """Each row ``count`` times."""
    parts = counted.withColumn("__part", F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / COPIES))))
    left = F.least(F.lit(COPIES), F.col("count") - F.col("__part") * COPIES)
    return parts.withColumn("__copy", F.explode(F.sequence(F.lit(1), left.cast("int")))).drop("__part", "__copy", "count")


def violations(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per broken rule per row: ``table_name, rule, column_name, row_key,
    bad_value``. Primary key: NULL (``bad_value`` NULL) or repeated (every row of the
    repeated key is listed). Not null: the NULL value. Foreign key: a non-null value
    missing from the parent (a NULL foreign key is legal). Length: the text length.

    Each NULL rule is its own filter: it is pushed into the Parquet scan, where row
    groups whose statistics show no NULL are skipped without being read."""
    parts = []

    def emit(frame: DataFrame, rule: str, column: str, bad):
        parts.append(frame.select(
            F.lit(rules.table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            _as_long(rules.row_key).alias("row_key"), bad.cast("long").alias("bad_value")))

    if rules.primary_key:
        pk = rules.primary_key
        emit(df.where(F.col(pk).isNull()), "primary_key", pk, F.lit(None))
        repeated = df.where(F.col(pk).isNotNull()).groupBy(pk).count().where(F.col("count") > 1)
        # where the key also names the row, its count says all there is to list
        rows = _repeat_rows(repeated) if pk == rules.row_key else df.join(repeated, pk, "left_semi")
        emit(rows, "primary_key", pk, _as_long(pk))
    for col in rules.not_null:
        emit(df.where(F.col(col).isNull()), "not_null", col, F.lit(None))
    for col, (parent, parent_col) in rules.foreign_keys.items():
        keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        emit(orphans, "foreign_key", col, _as_long(col))
    for col, limit in rules.max_length.items():
        emit(df.where(F.length(col) > limit), "max_length", col, F.length(col))
    if not parts:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_rows(df: DataFrame, rules: Rules, found: DataFrame) -> DataFrame:
    """The rows of ``df`` that broke no rule. Rows are matched by ``row_key``; rows with
    a NULL row key are valid only when they broke nothing else, which a NULL primary
    key always does."""
    bad_keys = found.where(F.col("table_name") == rules.table).select(
        F.col("row_key").alias("__k")).where(F.col("__k").isNotNull()).distinct()
    keyed = df.withColumn("__k", _as_long(rules.row_key))
    kept = keyed.join(bad_keys, "__k", "left_anti")
    if rules.primary_key:
        kept = kept.where(F.col(rules.primary_key).isNotNull())
    return kept.drop("__k")
