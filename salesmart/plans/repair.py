"""Repair of a stored warehouse in one change.

Earlier loads may have stored a member twice, doubled sales, left references to
nobody or written missing values as text.  All tables are repaired together and
counted by one commit, so readers never see references to members that are gone.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.model import CATEGORIES, DIMENSIONS, FACT_COLUMNS, FACT_LOOKUPS, FACT_SCHEMA, FACT_TABLE, PRODUCTS, WAREHOUSE_TABLES, DimensionSpec
from salesmart.plans.load import _count_all, _in_parallel
from salesmart.plans.totals import SALE_TOTALS, sale_totals
from salesmart.sources.warehouse import Warehouse

#: Side table of sales whose references lead nowhere.
ORPHANED_SALES = "orphaned_sales"
LEGACY_MISSING = "NaN"


def kept_ids(members: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``old`` and ``kept``: for every stored id, the lowest one with the same natural key; itself if part of the key is null."""
    present = reduce(and_, (F.col(k).isNotNull() for k in spec.key))
    lowest = members.where(present).groupBy(*spec.key).agg(F.min(spec.id_col).alias("kept"))
    named = members.join(lowest, list(spec.key), "left").select(F.col(spec.id_col).alias("old"), F.coalesce("kept", spec.id_col).alias("kept"))
    return named.groupBy("old").agg(F.min("kept").alias("kept"))


def repaired_members(members: DataFrame, spec: DimensionSpec, ids: DataFrame, categories: DataFrame) -> DataFrame:
    """The members that stay, with ``changed``: whether a value differs from before."""
    out = members.join(ids.where("old = kept").select(F.col("old").alias(spec.id_col)), spec.id_col, "left_semi")
    optional = [c.name for c in spec.columns if c.kind == "text" and not c.required]
    changed = reduce(or_, (F.col(c) == LEGACY_MISSING for c in optional), F.lit(False))
    out = out.withColumn("changed", F.coalesce(changed, F.lit(False)) if optional else F.lit(False))
    out = out.withColumns({c: F.when(F.col(c) != LEGACY_MISSING, F.col(c)) for c in optional})
    if spec is PRODUCTS:
        out = out.join(categories.select(F.col("old").alias("category_id"), F.col("kept").alias("_category")), "category_id", "left")
        moved = ~F.col("category_id").eqNullSafe(F.col("_category"))
        out = out.withColumn("changed", F.col("changed") | moved).withColumn("category_id", F.col("_category"))
    return out.select(*spec.schema().names, "changed")


def repaired_sales(sales: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Sales that name the members that stay, each once, with ``changed`` and ``orphaned``: a reference leads nowhere."""
    out = sales.withColumns({"changed": F.lit(False), "orphaned": F.lit(False)})
    for column, spec, _ in FACT_LOOKUPS:
        out = out.join(ids[spec.table].select(F.col("old").alias(column), F.col("kept").alias("_kept")), column, "left").withColumns({
            "orphaned": F.col("orphaned") | (F.col(column).isNotNull() & F.col("_kept").isNull()),
            "changed": F.col("changed") | F.coalesce(F.col("_kept") != F.col(column), F.lit(False)),
        }).withColumn(column, F.coalesce("_kept", column)).drop("_kept")
    rest = [c for c in FACT_COLUMNS if c != "sale_id"]
    lowest = out.groupBy(*rest, "orphaned").agg(F.min("sale_id").alias("sale_id"), F.min_by("changed", "sale_id").alias("changed"))
    return lowest.select(*FACT_COLUMNS, "changed", "orphaned")


def repair(warehouse: Warehouse) -> DataFrame:
    """Repair all tables; returns what was done to each.

    In this order: members with equal natural keys merge into the one with the
    lowest id, and references follow; of sales equal in all but their id, the
    lowest id stays; sales that name no member go to ``orphaned_sales``, and a
    product's unknown category becomes null; the text ``NaN`` in optional
    columns becomes null.  A run that stops has changed nothing, and a second
    one finds nothing to do.
    """
    batch = uuid.uuid4().hex[:16]
    stored = warehouse.tables()
    stage = lambda name, df: (lambda: warehouse.stage(batch, name, df))
    ids = _in_parallel({s.table: stage(f"_ids_{s.table}", kept_ids(stored[s.table], s)) for s in DIMENSIONS})
    plans = {s.table: repaired_members(stored[s.table], s, ids[s.table], ids[CATEGORIES.table]) for s in DIMENSIONS}
    plans[FACT_TABLE] = repaired_sales(stored[FACT_TABLE], ids)
    repaired = _in_parallel({t: stage(f"_repaired_{t}", df) for t, df in plans.items()})
    sales = repaired[FACT_TABLE]
    lost = sales.where("orphaned")
    repaired[FACT_TABLE] = sales.where("not orphaned")
    counts = _count_all(warehouse.spark, [
        *((f"before:{t}", df) for t, df in stored.items()), *((f"after:{t}", df) for t, df in repaired.items()),
        *((f"changed:{t}", df.where("changed")) for t, df in repaired.items()), ("lost", lost)])
    rows, replaced = [], {}
    for table in WAREHOUSE_TABLES:
        before, after, changed = (counts[f"{x}:{table}"] for x in ("before", "after", "changed"))
        orphaned = counts["lost"] if table == FACT_TABLE else 0
        rows.append((table, before, before - orphaned - after, orphaned, after, changed))
        if before != after or changed:
            replaced[table] = batch
    _in_parallel({t: stage(t, repaired[t]) for t in replaced})
    if counts["lost"]:
        warehouse.stage(batch, ORPHANED_SALES, lost.select(FACT_SCHEMA.names))
    if FACT_TABLE in replaced:
        warehouse.stage(batch, SALE_TOTALS, sale_totals(repaired[FACT_TABLE]))
        replaced[SALE_TOTALS] = batch
    if replaced:
        warehouse.commit(added={ORPHANED_SALES: batch} if counts["lost"] else {}, replaced=replaced)
    warehouse.drop_work(batch)
    return warehouse.spark.createDataFrame(
        rows, "table_name string, rows_before long, removed_rows long, quarantined_rows long, rows_after long, changed_rows long")
