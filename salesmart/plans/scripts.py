"""Run an analyst's SQL script over the warehouse and keep every statement's rows and errors."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.ordering import row_numbers
from salesmart.session import scratch_path

#: Text up to a semicolon that stands outside quotes and comments.
STATEMENT = re.compile(r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|[^;])+""", re.DOTALL)
COMMENT = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)
ROWS = "statement int, row_number long, column_name string, value string, error string"


def statements(script: str) -> list[str]:
    return [s.strip() for s in STATEMENT.findall(script) if COMMENT.sub("", s).strip()]


def run_statement(tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """The statement's rows, read back from storage, with their place in ``_at``."""
    spark = next(iter(tables.values())).sparkSession
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    path = scratch_path(spark, "statement")
    result = spark.sql(sql)
    names = [f"c{i}" for i in range(len(result.columns))]  # columns may share a name or have none that can be stored
    result.toDF(*names).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path).toDF(*result.columns, "_at")


def run_script(tables: Mapping[str, DataFrame], script: str) -> DataFrame:
    """Run each statement of ``script``; the tables go by their names in it.

    Returns one row per statement, result row and result column, with the
    value as text: ``statement`` and ``row_number`` count from 1, in the
    statement's own order.  A statement that fails gives one row with
    ``row_number`` 0 and its ``error``, and the next ones still run.  A
    statement without rows gives none.  Columns must have different names.
    """
    spark = next(iter(tables.values())).sparkSession
    out = spark.createDataFrame([], ROWS)
    for number, sql in enumerate(statements(script), start=1):
        try:
            rows = run_statement(tables, sql)
        except PySparkException as exc:
            message = (str(exc).strip() or type(exc).__name__).splitlines()[0]
            out = out.unionByName(spark.createDataFrame([(number, 0, "", None, message)], ROWS))
            continue
        values = [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("value")) for f in rows.schema.fields[:-1]]
        cells = row_numbers(rows, "_at", "row_number").select("row_number", F.inline(F.array(*values)))
        out = out.unionByName(cells.select(F.lit(number).alias("statement"), "row_number", "column_name", "value", F.lit(None).cast("string").alias("error")))
    return out
