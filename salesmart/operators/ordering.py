"""Order-dependent operators built without a global sort.

Input order is data: every feed row carries ``src_file`` and ``src_row`` and
"first" means smallest ``(src_file, src_row)``.  Both operators here avoid a
single-partition window over data rows:

* :func:`first_per_key` keeps the first whole row per key with an
  aggregate (sorted, as its values are text) of ``min(struct(src_file, src_row, ...))``.  The aggregate is
  combined map-side, so a key that holds a third of all rows is reduced to one
  row per input partition before the shuffle.
* :func:`assign_ids` numbers rows 1, 2, ... in feed order.  Rows are numbered
  inside buckets of at most ``bucket_rows`` consecutive lines of one file;
  only the per-bucket counts (one row per bucket) pass through a global
  running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.model import SRC_FILE, SRC_ROW

DEFAULT_BUCKET_ROWS = 1 << 20


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the values of the row first in feed order.

    Returns ``keys``, ``src_file``, ``src_row``, ``values`` and any
    ``extra_aggs`` computed over the whole group.  Null keys form a group;
    callers filter them first when they must not.
    """
    first = F.min(F.struct(F.col(SRC_FILE), F.col(SRC_ROW), *[F.col(v) for v in values]))
    agg = df.groupBy(*keys).agg(first.alias("_first"), *extra_aggs)
    extra = [c for c in agg.columns if c not in set(keys) and c != "_first"]
    return agg.select(
        *keys,
        F.col(f"_first.{SRC_FILE}").alias(SRC_FILE),
        F.col(f"_first.{SRC_ROW}").alias(SRC_ROW),
        *[F.col(f"_first.{v}").alias(v) for v in values],
        *extra,
    )


def assign_ids(
    df: DataFrame,
    id_col: str,
    start: int | Column = 0,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1, 2, ... following ``(src_file, src_row)``.

    ``(src_file, src_row)`` must be unique in ``df``.
    """
    bucket = F.floor(F.col(SRC_ROW) / F.lit(bucket_rows)).alias("_bucket")
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(SRC_FILE, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The counts table has one row per bucket, so this global window is small.
    running = Window.orderBy(SRC_FILE, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        SRC_FILE, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(SRC_FILE, "_bucket").orderBy(SRC_ROW)
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(offsets, [SRC_FILE, "_bucket"], "inner").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_rn")).cast("long")
    )
    return out.drop("_bucket", "_rn", "_offset")


def row_numbers(stored: DataFrame, at: str, name: str) -> DataFrame:
    """Replace the column ``at`` by ``name`` = 1, 2, ... in the same order.

    ``at`` is what ``monotonically_increasing_id`` gave to ordered rows before
    they were stored: the number of the task, then that of the row in it.
    """
    task = F.shiftright(at, 33).alias("_task")
    counts = stored.groupBy(task).agg(F.count(F.lit(1)).alias("_n"))
    # One row per task that wrote rows.
    before = counts.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_before"))
    own = F.col(at).bitwiseAND((1 << 33) - 1)
    return stored.withColumn("_task", task).join(before, "_task").withColumn(name, own + F.col("_before") + 1).drop("_task", "_before", at)
