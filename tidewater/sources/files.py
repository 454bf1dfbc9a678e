"""File readers and writers: CSV, JSON arrays and lines, Parquet, ORC and text series.

CSV options are chosen for exact round trips: quotes are escaped by doubling, leading
and trailing spaces are kept on write (Spark trims them by default), and timestamps
keep microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def read_json_array(spark: SparkSession, path: str, schema: StructType | str,
                    rename: dict[str, str] | None = None, strict: bool = False) -> DataFrame:
    """Files holding one top-level JSON array of flat objects, one row per element.

    An array file cannot be split, so each file is read by one task; a folder of many
    files is read in parallel. Fields are picked by the declared schema, then renamed.
    A value of another type is NULL, or with ``strict`` an error that names the record.
    """
    mode = "FAILFAST" if strict else "PERMISSIVE"
    df = spark.read.schema(schema).option("multiLine", "true").option("mode", mode).json(path)
    return df.withColumnsRenamed(rename) if rename else df


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Header CSV with column types inferred from the data (costs one extra pass)."""
    return (spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
            .option("multiLine", str(multiline).lower()).csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """Header CSV with a declared schema: no inference pass. Lines with too few fields
    are padded with NULL."""
    return (spark.read.options(**CSV_OPTIONS).schema(schema).option("mode", "PERMISSIVE")
            .option("multiLine", str(multiline).lower()).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Header CSV that reads back to the same values with ``read_csv_typed``."""
    w = df.write.mode(mode).options(**CSV_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_numeric_series(spark: SparkSession, path: str) -> DataFrame:
    """Text lines ``id, v0, v1, ...`` (any spaces around the commas) to rows
    ``(series_id, pos, value)``; ``pos`` is the 0-based position after the id."""
    lines = spark.read.text(path)
    parts = lines.select(F.split(F.col("value"), ",").alias("p")).where(F.trim(F.col("p")[0]) != "")
    return parts.select(
        F.trim(F.col("p")[0]).cast("long").alias("series_id"),
        F.posexplode(F.slice(F.col("p"), 2, F.greatest(F.size("p") - 1, F.lit(0)))).alias("pos", "raw"),
    ).select("series_id", F.col("pos").cast("long"), F.trim("raw").cast("double").alias("value"))


def read_partition(spark: SparkSession, path: str, column: str, value: object,
                   schema: StructType | str | None = None) -> DataFrame:
    """Rows of one partition of a Parquet folder partitioned by ``column``. The filter
    on the partition column prunes every other folder at planning time."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).where(F.col(column) == F.lit(value))


def read_documents(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def json_array_text(df: DataFrame, order: Sequence[tuple], name: str = "json") -> DataFrame:
    """One row holding a JSON array text with one object per row of ``df``; ``[]``
    when ``df`` is empty. ``order`` lists ``(value column, descending)`` sort keys,
    NULLs last; numeric keys only may be descending. Meant for bounded reports: the
    whole array is one value."""
    parts = []
    for i, (expr, descending) in enumerate(order):
        parts.append(expr.isNull().alias(f"__n{i}"))
        parts.append((-expr if descending else expr).alias(f"__k{i}"))
    numbered = df.select(F.struct(*parts).alias("__o"), F.struct(*df.columns).alias("__row"))
    agg = numbered.agg(F.array_sort(F.collect_list(F.struct("__o", "__row"))).alias("__a"))
    return agg.select(F.coalesce(
        F.to_json(F.transform("__a", lambda e: e["__row"]), {"ignoreNullFields": "false"}),
        F.lit("[]")).alias(name))


def write_text_file(df: DataFrame, column: str, path: str) -> None:
    """Write a one-row text column as a single file (overwriting the folder)."""
    df.select(column).coalesce(1).write.mode("overwrite").text(path)


def convert_format(df: DataFrame, path: str, fmt: str, compression: str | None = None) -> None:
    """Rewrite a table as CSV (with header), JSON lines, Parquet or ORC with a codec,
    overwriting ``path``."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    elif fmt == "json":
        w = w.options(**JSON_OPTIONS)
    if compression:
        w = w.option("compression", compression)
    w.save(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: StructType | str) -> DataFrame:
    """Read back what ``convert_format`` wrote, with the original schema."""
    r = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        r = r.options(**CSV_OPTIONS).option("multiLine", "true")
    elif fmt == "json":
        r = r.options(**JSON_OPTIONS)
    return r.load(path)


def read_merged_schema(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet files whose columns grew over time as one table: the union of all file
    schemas, NULL where an older file lacks a column."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*columns) if columns else df


def write_partitioned(df: DataFrame, path: str, partition_col: str, max_rows_per_file: int) -> None:
    """Folder-per-value table with at most ``max_rows_per_file`` rows per file.

    The ``rebalance`` hint clusters rows by the partition value so each folder gets few
    files; adaptive execution packs small values into one task and splits a value
    holding many rows over several tasks, so a hot value is not written by one task.
    """
    (df.hint("rebalance", partition_col)
     .write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(partition_col).parquet(path))


def records_per_file(spark: SparkSession, path: str, glob: str = "*.json",
                     schema: StructType | str | None = None) -> DataFrame:
    """Every file under ``path`` matching ``glob`` with its number of records (array
    elements for JSON arrays), including files that hold none. Files come from the
    listing (``inputFiles``), counts from one grouped scan by ``_metadata.file_path``."""
    reader = spark.read.option("pathGlobFilter", glob).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    files = spark.createDataFrame([(f,) for f in df.inputFiles()], "file string")
    counts = df.select(normalize_uri(F.col("_metadata.file_path")).alias("file")).groupBy("file").count()
    return (files.withColumn("file", normalize_uri(F.col("file"))).join(counts, "file", "left")
            .select("file", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("records")))


def normalize_uri(col):
    """One spelling for file URIs: ``scheme:///path`` (empty authority, as in file
    metadata) and ``scheme:/path`` (as in listings) both become ``scheme:/path``."""
    return F.regexp_replace(col, r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")
