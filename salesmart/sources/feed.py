"""The delivered sales feed.

A feed is two DataFrames:

* ``rows``: one row per CSV data line, ``src_file``, ``src_row`` and the 43
  loader columns as text exactly as written (null only when the file's header
  lacks the column);
* ``files``: one row per delivered file, ``file_name``, ``header`` (the
  header line as an array of names), ``arrived_at``, and for CSV files
  ``data_lines``, ``malformed_lines`` (lines with more fields than the
  header) and ``first_malformed`` (the first such line's ``src_row``).

Feeds come either from CSV files (:func:`scan_csv_feed`) or from a stored copy
in Parquet (:func:`read_feed_tables`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.model import LOADER_COLUMNS, SRC_FILE, SRC_ROW
from salesmart.operators.partitioning import spread_if_narrow

FEED_FILE_GLOB = "MOCK_DATA*.csv"

@dataclass(frozen=True)
class Feed:
    rows: DataFrame
    files: DataFrame


def read_feed_tables(spark: SparkSession, rows_path: str, files_path: str) -> Feed:
    """A feed stored as Parquet: ``feed_rows`` and ``feed_files`` tables."""
    rows = spread_if_narrow(spark.read.parquet(rows_path).select(SRC_FILE, SRC_ROW, *LOADER_COLUMNS))
    files = spark.read.parquet(files_path).select("file_name", "header", "arrived_at")
    return Feed(rows, files)



# Reader options that keep every field exactly as written; records may span lines.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "columnNameOfCorruptRecord": "_record",
}

# A quoted field with the comma before it; quotes inside it are doubled.
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'


def _fields(record: Column) -> Column:
    """How many fields a record's text has; commas inside quotes don't part them."""
    unquoted = F.regexp_replace(record, QUOTED_FIELD, "$1")
    return F.length(unquoted) - F.length(F.translate(unquoted, ",", "")) + 1


def scan_csv_feed(spark: SparkSession, folder: str, pattern: str = FEED_FILE_GLOB) -> Feed:
    """Read every CSV file in ``folder`` matching ``pattern``; raises when none does."""
    return scan_csv_files(spark, [folder.rstrip("/") + "/" + pattern])


def scan_csv_files(spark: SparkSession, paths: list[str]) -> Feed:
    """Read CSV files (paths or patterns) as text, each bound by its own header.

    All files are read in one scan without a header, so each file's header
    line arrives as its first record (see :func:`bind_csv_records`).  The
    widest header sets how many columns are read.  Quoted values may hold newlines, so a file can only be read from
    its start: one task reads it, record by record.
    """
    try:
        lines = spark.read.text(paths)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no feed file matches {paths}") from exc
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    heads = lines.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place")).groupBy("file").agg(F.min_by("value", "place").alias("head"))
    # One column more than any header: the reader then keeps the own text of every record that doesn't fill them.
    width = 1 + (heads.agg(F.max(_fields(F.col("head")))).first()[0] or 1)
    schema = StructType([StructField(c, StringType()) for c in [*(f"_c{i}" for i in range(width)), "_record"]])
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)
    return bind_csv_records(raw.select(
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_modification_time").alias("_time"), *raw.columns))


def bind_csv_records(raw: DataFrame) -> Feed:
    """Bind header-less CSV records to the loader columns by each file's header.

    ``raw`` holds ``_file``, its time ``_time``, the positional columns and the record's own text
    ``_record``, records of one file in order within one task.  The record
    number comes from ``monotonically_increasing_id``, consecutive within a
    task; a file's smallest number is its header.  The header array is joined
    back to the records (one small row per file) and every loader column is
    picked at its own position, so column order may differ between files,
    extra columns are ignored and an absent one is null.  ``src_row`` is the
    1-based record number after the header.
    """
    cols = [F.col(c) for c in raw.columns if c not in ("_file", "_time", "_record")]
    lines = raw.select(
        "_file", "_time",
        F.monotonically_increasing_id().alias("_pos"),
        F.array(*cols).alias("_values"),
        # A record without its own text fills all columns exactly.  Spark reads that text only together with a field.
        F.coalesce(_fields(F.col("_record")), F.when(cols[-1].isNotNull(), len(cols)), F.lit(len(cols))).alias("_fields"),
    )
    # A file has few different field counts, so a file's list of them stays short.
    shapes = lines.groupBy("_file", "_fields").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"), F.min_by("_values", "_pos").alias("_values"),
        F.max("_time").alias("_time"),
    )
    heads = shapes.groupBy("_file").agg(
        F.min("_first").alias("_head_pos"),
        F.max("_time").alias("_time"),
        F.min_by("_values", "_first").alias("_head"),
        F.min_by("_fields", "_first").alias("_head_fields"),
        F.collect_list(F.struct("_fields", "_n", "_first")).alias("_shapes"),
    )
    long = F.filter("_shapes", lambda s: s["_fields"] > F.col("_head_fields"))

    def total(shapes: Column) -> Column:
        return F.aggregate(shapes, F.lit(0).cast("long"), lambda n, s: n + s["_n"])

    files = heads.select(
        F.url_decode(F.col("_file")).alias("file_name"),
        F.filter("_head", lambda x: x.isNotNull()).alias("header"),
        F.col("_time").alias("arrived_at"),
        (total(F.col("_shapes")) - 1).alias("data_lines"),
        total(long).alias("malformed_lines"),
        (F.array_min(F.transform(long, lambda s: s["_first"])) - F.col("_head_pos")).alias("first_malformed"),
    )
    # Where each loader column stands in a file's header, from 1; 0 if it is absent.
    places = F.array(*[F.array_position("_head", F.lit(name)).cast("int") for name in LOADER_COLUMNS])
    # The values are packed after the join: Spark underrates the size of records packed into an array.
    records = raw.select("_file", F.monotonically_increasing_id().alias("_pos"), *cols)
    data = records.join(heads.select("_file", "_head_pos", places.alias("_places")), "_file").where(F.col("_pos") > F.col("_head_pos")).select(
        "_file", "_pos", "_head_pos", "_places", F.array(*cols).alias("_values"))
    picked = []
    for i, name in enumerate(LOADER_COLUMNS):
        at = F.col("_places")[i]
        # The reader returns an empty unquoted field as null; within a header column it is "".
        value = F.coalesce(F.get(F.col("_values"), at - 1), F.lit(""))
        picked.append(F.when(at > 0, value).alias(name))
    rows = data.select(
        F.url_decode(F.col("_file")).alias(SRC_FILE),
        (F.col("_pos") - F.col("_head_pos")).alias(SRC_ROW),
        *picked,
    )
    return Feed(rows, files)
