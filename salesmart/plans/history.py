"""Versioned dimensions: every change of a member's attributes, with its period of validity.

Dimension tables keep a member's first values for good.  Its history keeps the
others: each delivered file states how the member looked when it arrived, and a
state that differs from the one before closes the open version and begins the
next.  Closed versions are only ever appended; the open ones, one per member,
are written anew by each update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from salesmart.model import CUSTOMERS, SRC_FILE, SRC_ROW, DimensionSpec
from salesmart.plans.dimensions import assess
from salesmart.plans.staging import stage_feed
from salesmart.sources.feed import Feed
from salesmart.sources.warehouse import Warehouse

FILES = StructType([StructField("file_name", StringType()), StructField("arrived_at", TimestampType())])


def attributes(spec: DimensionSpec) -> list[str]:
    return [c.name for c in spec.columns if c.source is not None and c.name not in spec.key]


def history_schema(spec: DimensionSpec) -> StructType:
    own = [f for f in spec.schema().fields if f.name in spec.key]
    values = [f for f in spec.schema().fields if f.name in attributes(spec)]
    times = [StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())]
    return StructType([*own, StructField("version", IntegerType()), *values, *times])


def file_states(staged: DataFrame, files: DataFrame, spec: DimensionSpec) -> DataFrame:
    """How each file shows each member: its first row there that breaks no rule of the table."""
    valid = assess(staged, spec).where(F.col("_candidate") & F.col("_valid"))
    first = valid.groupBy(SRC_FILE, *spec.key).agg(F.min(F.struct(SRC_ROW, *attributes(spec))).alias("_first"))
    named = first.select(F.col(SRC_FILE).alias("file_name"), *spec.key, *(F.col(f"_first.{c}").alias(c) for c in attributes(spec)))
    return named.join(files.select("file_name", F.col("arrived_at").alias("valid_from")), "file_name")


def versions(states: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Drop states that repeat the one before; number the others and end each where the next begins.

    ``version`` is null but for a member's open version, whose number the later ones continue.
    """
    member = Window.partitionBy(*spec.key)
    order = member.orderBy("valid_from", "file_name")
    values = F.struct(*attributes(spec))
    begun = states.withColumn("_same", values.eqNullSafe(F.lag(values).over(order))).where(~F.col("_same"))
    number = F.coalesce(F.max("version").over(member), F.lit(1)) + F.row_number().over(order) - 1
    return begun.select(
        *spec.key, number.cast("int").alias("version"), *attributes(spec), "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def read_history(warehouse: Warehouse, spec: DimensionSpec = CUSTOMERS) -> DataFrame:
    """Every version of every member; ``valid_to`` is null in the open ones."""
    closed = warehouse.read(f"{spec.table}_closed", history_schema(spec))
    return closed.unionByName(warehouse.read(f"{spec.table}_open", history_schema(spec)))


def update_history(warehouse: Warehouse, feed: Feed, spec: DimensionSpec = CUSTOMERS) -> int:
    """Add the states of all usable files of ``feed`` that the history doesn't know; returns their number.

    Files must come in order of arrival, ties by name, but any number may come
    at once: the rows are the same.  Files already known are passed over.
    """
    batch = uuid.uuid4().hex[:16]
    seen, opened, closed = (f"{spec.table}_{x}" for x in ("files", "open", "closed"))
    known = warehouse.read(seen, FILES)
    files = warehouse.stage(batch, seen, feed.files.select("file_name", "arrived_at").join(known, "file_name", "left_anti"))
    place: Column = F.struct("arrived_at", "file_name")
    first, last = files.agg(F.min(place)).first()[0], known.agg(F.max(place)).first()[0]
    if first is None or (last is not None and tuple(first) < tuple(last)):
        warehouse.drop_work(batch)
        if first is None:
            return 0
        raise ValueError(f"{first.file_name} arrived before files that the history has already taken in")
    new = file_states(stage_feed(Feed(feed.rows.join(files.select(F.col("file_name").alias(SRC_FILE)), SRC_FILE, "left_semi"), feed.files)), files, spec)
    new = warehouse.stage(batch, "_states", new.withColumn("version", F.lit(None).cast("int")))
    current = warehouse.read(opened, history_schema(spec))
    members = new.select(*spec.key).distinct()
    touched = current.join(members, list(spec.key), "left_semi").withColumn("file_name", F.lit("")).drop("valid_to")
    changed = warehouse.stage(batch, "_versions", versions(new.unionByName(touched), spec))
    warehouse.stage(batch, closed, changed.where("valid_to is not null"))
    warehouse.stage(batch, opened, changed.where("valid_to is null").unionByName(current.join(members, list(spec.key), "left_anti")))
    warehouse.commit(added={seen: batch, closed: batch}, replaced={opened: batch})
    count = files.count()
    warehouse.drop_work(batch)
    return count
