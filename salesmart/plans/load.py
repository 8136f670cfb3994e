"""Warehouse loads: full, incremental, replaying and resumable.

One plan serves every load.  Given the staged feed and the stored tables:

* each dimension's winners are computed from the feed alone; winners whose
  exact natural key is already stored are ignored (members are never
  updated) and the rest get ids after the stored maximum;
* sales resolve their five keys against stored plus new members (the lowest
  id when a key is stored twice);
* with ``replay="skip"`` a resolved sale equal to a stored fact is skipped,
  with ``replay="append"`` it is appended again.

Every new row is written before any of them counts; one commit then adds them
to all tables at once.  A load that stops earlier has changed nothing and is
simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from salesmart.functions.numbers import NumberStatus
from salesmart.model import (
    CATEGORIES,
    DIMENSIONS,
    FACT_LOOKUPS,
    FACT_TABLE,
    PRODUCTS,
    SRC_FILE,
    SRC_ROW,
    DimensionSpec,
)
from salesmart.plans import dimensions as dims
from salesmart.plans import facts
from salesmart.plans.totals import SALE_TOTALS, sale_totals
from salesmart.plans.staging import clean_rows, screen_feed_files, stage_feed
from salesmart.sources.feed import Feed
from salesmart.sources.warehouse import Warehouse

LINEAGE_SCHEMA = StructType([
    StructField(SRC_FILE, StringType(), False),
    StructField(SRC_ROW, LongType(), False),
    StructField("copies", LongType(), False),
    StructField("reason", StringType(), True),
    StructField("key_value", StringType(), True),
])

# Sales that a load couldn't store, with all that identifies them and what they need to be tried again.
REJECTED_SALES = "rejected_sales"
REJECTED_SCHEMA = StructType([
    StructField("load", LongType()), StructField(SRC_FILE, StringType()), StructField(SRC_ROW, LongType()),
    StructField("copies", LongType()), StructField("sale_day", DateType()),
    StructField("quantity", IntegerType()), StructField("quantity_status", StringType()), StructField("_qty_text", StringType()),
    StructField("total_price", DecimalType(10, 2)), StructField("total_status", StringType()), StructField("_total_text", StringType()),
    *(StructField(c, StringType()) for _, _, sources in FACT_LOOKUPS for c in sources),
    *(StructField(f"seller_{c}", StringType()) for c in ("first_name", "last_name", "country", "postal_code")),
    StructField("reason", StringType()),
])

QUARANTINE_SCHEMA = StructType([
    StructField(SRC_FILE, StringType(), False),
    StructField(SRC_ROW, LongType(), False),
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), True),
    StructField("rule", StringType(), False),
])


class NoUsableFile(RuntimeError):
    """Raised when no delivered file passes screening; nothing is written."""


class RejectedRows(RuntimeError):
    """Raised in ``on_error="fail"`` mode when a row breaks a table's rule; nothing is written."""


def ordinary_reject() -> Column:
    """Quarantine rows that no load stores or fails on.

    These are product rows with a number that can't be read or without a
    review count, and sales of which a dimension member is missing.
    """
    no_number = (F.col("rule") == "number") | ((F.col("column_name") == "reviews") & (F.col("rule") == "required"))
    return ((F.col("table_name") == PRODUCTS.table) & no_number) | (F.col("rule") == "lookup")


def stored_state(
    spark: SparkSession, stored: dict[str, DataFrame], known_empty: frozenset[str] = frozenset()
) -> dict[str, tuple[int, int]]:
    """``(row count, max id)`` of every stored table, in one job (none if all are empty)."""
    state = {t: (0, 0) for t in known_empty}
    parts = []
    for table, df in stored.items():
        if table in known_empty:
            continue
        id_col = df.columns[0]
        parts.append(df.agg(F.count(F.lit(1)).alias("n"), F.max(id_col).cast("long").alias("m"))
                     .select(F.lit(table).alias("t"), "n", "m"))
    if not parts:
        return state
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    state.update({r["t"]: (int(r["n"]), int(r["m"] or 0)) for r in out.collect()})
    return state


def new_dimension_rows(
    win: DataFrame, spec: DimensionSpec, stored: DataFrame, max_id: int,
    categories: DataFrame | None = None,
) -> DataFrame:
    """New members with ids: feed winners ``win`` whose key is not stored yet.

    ``categories`` (id and name, stored plus new) is needed for products.
    """
    present = F.lit(True)
    for k in spec.key:
        present = present & F.col(k).isNotNull()
    stored_keys = stored.select(*spec.key).where(present)
    fresh = win.join(stored_keys, list(spec.key), "left_anti")
    members = dims.number_members(fresh, spec, max_id)
    if spec is PRODUCTS:
        members = dims.attach_category(members, categories)
    return members


def dimension_rejects(staged: DataFrame) -> DataFrame:
    """Every (row, table, column, rule) a staged row breaks for a dimension, found in one pass over the feed."""
    def labelled(spec: DimensionSpec) -> Column:
        named = lambda v: F.struct(F.lit(spec.table).alias("table_name"), v["column_name"].alias("column_name"), v["rule"].alias("rule"))
        return F.transform(dims.violations(spec), named)

    broken = staged.where(reduce(or_, map(dims.breaks_rule, DIMENSIONS)))
    return broken.select(SRC_FILE, SRC_ROW, F.inline(F.concat(*map(labelled, DIMENSIONS))))


def fact_rejects(resolved: DataFrame) -> DataFrame:
    """Rule breaks of distinct-sale occurrences for the fact table."""
    checks = []
    for id_col, _, sources in FACT_LOOKUPS:
        checks.append((",".join(sources), "lookup", F.col(id_col).isNull()))
    checks.append(("sale_date", "required", F.col("sale_day").isNull()))
    for column, status in (("quantity", "quantity_status"), ("total_price", "total_status")):
        s = F.col(status)
        checks.append((column, "required", s == NumberStatus.MISSING))
        checks.append((column, "number", s == NumberStatus.NOT_NUMBER))
        checks.append((column, "range", s == NumberStatus.OUT_OF_RANGE))
    arr = F.filter(
        F.array(*[
            F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, cond in checks
        ]),
        lambda v: v.isNotNull(),
    )
    return resolved.select(SRC_FILE, SRC_ROW, F.explode(arr).alias("v")).select(
        SRC_FILE, SRC_ROW, F.lit(FACT_TABLE).alias("table_name"),
        F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"),
    )


@dataclass
class LoadPlan:
    """Everything one load computes before it writes."""

    screen: DataFrame
    staged: DataFrame
    new_rows: dict[str, DataFrame] = field(default_factory=dict)
    winners: dict[str, DataFrame] = field(default_factory=dict)
    resolved: DataFrame | None = None
    skipped: DataFrame | None = None

    def sale_rejects(self) -> DataFrame:
        return facts.sale_rejects(self.resolved)

    def feed_rejects(self) -> DataFrame:
        return dimension_rejects(self.staged).unionByName(fact_rejects(self.resolved))


def plan_dimension(
    staged: DataFrame, spec: DimensionSpec, stored: dict[str, DataFrame], max_ids: dict[str, int],
    firsts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Lazy ``(new members typed with ids, feed winners)`` of one dimension.

    ``firsts`` (see :func:`dimensions.dimension_firsts`) may be given
    already materialised.  Products attach category ids from stored plus new
    categories, which this plans again lazily (the numbering is
    deterministic).
    """
    if firsts is None:
        firsts = dims.dimension_firsts(staged, spec)
    win = dims.winners_of(firsts)
    cats = None
    if spec is PRODUCTS:
        new_cats, _ = plan_dimension(staged, CATEGORIES, stored, max_ids)
        cats = _id_and_key(stored[CATEGORIES.table], new_cats, CATEGORIES)
    new = new_dimension_rows(win, spec, stored[spec.table], max_ids[spec.table], cats)
    return dims.to_table(new, spec), win


def plan_dimensions(
    staged: DataFrame, stored: dict[str, DataFrame], max_ids: dict[str, int]
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Lazy new members (typed, with ids) and feed winners of every dimension."""
    new_rows: dict[str, DataFrame] = {}
    winners: dict[str, DataFrame] = {}
    for spec in DIMENSIONS:
        new_rows[spec.table], winners[spec.table] = plan_dimension(staged, spec, stored, max_ids)
    return new_rows, winners


def plan_sales(
    staged: DataFrame, stored: dict[str, DataFrame], members: dict[str, DataFrame]
) -> DataFrame:
    """Distinct-sale occurrences resolved against stored plus new members."""
    return facts.resolve_sales(facts.sale_occurrences(staged), lookup_keys(stored, members))


def lookup_keys(stored: dict[str, DataFrame], members: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """For each dimension that a sale refers to, the id of every stored or new natural key."""
    members = members or {}
    return {
        spec.table: facts.key_map(
            _id_and_key(stored[spec.table], members.get(spec.table), spec), id_col, spec.key, sources)
        for id_col, spec, sources in FACT_LOOKUPS
    }


def plan_facts(
    resolved: DataFrame, stored_facts: DataFrame, max_id: int, replay: str
) -> tuple[DataFrame, DataFrame]:
    """``(new fact rows with ids, resolved sales skipped as already stored)``."""
    sales = judged_sales(resolved, stored_facts, replay)
    return facts.number_facts(sales.where(~F.col("stored")), max_id), sales.where("stored")


def judged_sales(resolved: DataFrame, stored_facts: DataFrame, replay: str) -> DataFrame:
    """Resolved sales with ``stored``: whether this load skips them, which ``replay="append"`` never does."""
    sales = facts.stored_sales(resolved)
    return facts.with_stored(sales, stored_facts) if replay == "skip" else sales.withColumn("stored", F.lit(False))


def plan_load(
    feed: Feed,
    stored: dict[str, DataFrame],
    replay: str = "skip",
    screen: DataFrame | None = None,
    staged: DataFrame | None = None,
    max_ids: dict[str, int] | None = None,
) -> LoadPlan:
    """Lazily plan a load of ``feed`` into a warehouse holding ``stored`` tables."""
    if replay not in ("skip", "append"):
        raise ValueError("replay must be 'skip' or 'append'")
    staged = staged if staged is not None else stage_feed(feed, screen)
    if max_ids is None:
        max_ids = {t: m for t, (_, m) in stored_state(staged.sparkSession, stored).items()}
    plan = LoadPlan(screen, staged)
    plan.new_rows, plan.winners = plan_dimensions(staged, stored, max_ids)
    plan.resolved = plan_sales(staged, stored, plan.new_rows)
    plan.new_rows[FACT_TABLE], plan.skipped = plan_facts(
        plan.resolved, stored[FACT_TABLE], max_ids[FACT_TABLE], replay
    )
    return plan


def _in_parallel(jobs: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent Spark jobs from several driver threads so small stages overlap."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def _id_and_key(stored: DataFrame, new: DataFrame | None, spec: DimensionSpec) -> DataFrame:
    cols = [spec.id_col, *spec.key]
    return stored.select(*cols).unionByName(new.select(*cols)) if new is not None else stored.select(*cols)


def _count_all(spark: SparkSession, named: list[tuple[str, DataFrame]]) -> dict[str, int]:
    """Row counts of several DataFrames in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(k).alias("k"), "n") for k, df in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {r["k"]: int(r["n"]) for r in out.collect()}


def execute_load(
    spark: SparkSession,
    feed: Feed,
    warehouse: Warehouse,
    replay: str = "skip",
    on_error: str = "quarantine",
    require_empty: bool = False,
) -> DataFrame:
    """Run a load into ``warehouse`` and return its summary.

    Summary columns: ``table_name``, ``inserted``, ``rejected``, ``skipped``.
    Every table's new rows are written first, dimensions before facts; one
    commit then makes all of them count, together with the quarantine, the
    sales' lineage and the rejected sales that later loads may rescue.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    batch = uuid.uuid4().hex[:16]
    stored = warehouse.tables(months=True)
    now = warehouse.batches()
    state = stored_state(spark, stored, frozenset(t for t in stored if not now.get(t)))
    if require_empty:
        full = [t for t, (n, _) in state.items() if n > 0]
        if full:
            raise RuntimeError(f"warehouse tables are not empty: {full}")
    cleaned = warehouse.stage(batch, "_cleaned", clean_rows(feed.rows))
    screen = warehouse.stage(batch, "_screen", screen_feed_files(feed, cleaned))
    if screen.where("usable").limit(1).count() == 0:
        warehouse.drop_work(batch)
        raise NoUsableFile("no delivered file can be loaded")
    staged = stage_feed(feed, screen, cleaned)
    max_ids = {t: m for t, (_, m) in state.items()}
    plan = LoadPlan(screen, staged)

    def build(spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
        firsts = warehouse.stage(batch, f"_firsts_{spec.table}", dims.dimension_firsts(staged, spec))
        new, win = plan_dimension(staged, spec, stored, max_ids, firsts)
        return warehouse.stage(batch, spec.table, new), dims.rejected_of(firsts, spec)

    built = _in_parallel({s.table: (lambda s=s: build(s)) for s in DIMENSIONS})
    plan.new_rows = {t: b[0] for t, b in built.items()}
    rejected_named = [(f"rejected:{t}", b[1]) for t, b in built.items()]
    keys = _in_parallel({
        t: (lambda t=t, df=df: warehouse.stage(batch, f"_keys_{t}", df))
        for t, df in lookup_keys(stored, plan.new_rows).items()
    })
    first = _in_parallel({
        "_resolved": lambda: warehouse.stage(
            batch, "_resolved", facts.resolve_sales(facts.sale_occurrences(staged), keys)),
        "_rejected": lambda: _count_all(spark, rejected_named),
    })
    plan.resolved = first["_resolved"]
    if not now.get(FACT_TABLE):
        replay = "append"  # nothing is stored that a sale could equal

    def store_sales() -> DataFrame:
        """Write the sales and what they add to the stored totals."""
        sales = warehouse.stage(batch, "_sales", judged_sales(plan.resolved, stored[FACT_TABLE], replay))
        plan.skipped = sales.where("stored")
        new = warehouse.stage(batch, FACT_TABLE, facts.number_facts(sales.where(~F.col("stored")), max_ids[FACT_TABLE]))
        warehouse.stage(batch, SALE_TOTALS, sale_totals(new))
        return new

    this_load = F.lit(warehouse.version() + 1)
    outputs = _in_parallel({
        FACT_TABLE: store_sales,
        REJECTED_SALES: lambda: warehouse.stage(batch, REJECTED_SALES, _typed(
            plan.resolved.where("reason is not null").withColumn("load", this_load), REJECTED_SCHEMA)),
        "quarantine": lambda: warehouse.stage(
            batch, "quarantine", _typed(plan.feed_rejects(), QUARANTINE_SCHEMA)),
        "sale_lineage": lambda: warehouse.stage(
            batch, "sale_lineage", _typed(plan.resolved, LINEAGE_SCHEMA)),
    })
    plan.new_rows[FACT_TABLE] = outputs[FACT_TABLE]
    rejects = outputs["quarantine"]
    if on_error == "fail" and rejects.where(~ordinary_reject()).limit(1).count() > 0:
        warehouse.drop_work(batch)
        raise RejectedRows("rows break warehouse rules; nothing was written")
    named = [(f"inserted:{t}", df) for t, df in plan.new_rows.items()]
    named += [(f"rejected:{FACT_TABLE}", plan.sale_rejects()), ("skipped", plan.skipped)]
    counts = _count_all(spark, named)
    counts.update(first["_rejected"])
    summary = [
        (t, counts[f"inserted:{t}"], counts[f"rejected:{t}"], counts["skipped"] if t == FACT_TABLE else 0)
        for t in plan.new_rows
    ]
    filled = [t for t in plan.new_rows if counts[f"inserted:{t}"] > 0]
    warehouse.commit(dict.fromkeys([*filled, "quarantine", "sale_lineage", REJECTED_SALES, SALE_TOTALS], batch))
    warehouse.drop_work(batch)
    return spark.createDataFrame(
        summary, "table_name string, inserted bigint, rejected bigint, skipped bigint"
    )


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
