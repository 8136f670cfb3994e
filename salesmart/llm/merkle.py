"""Merkle manifest of a table: one digest for all rows, and a short proof for each.

Rows of a group stand in a fixed order.  Every eight digests in a row, or what
is left at the end, hash to their parent until one is left; the groups' roots
form a tree of the same kind.

The tree is built in aligned blocks of 512 digests.  A block keeps each of its
levels as one string of hexadecimal digests, in which parents and siblings are
substrings at known places.  What blocks hash to are the leaves of the next
pass, so a table needs one pass more for every 512-fold growth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import scratch_path

FAN = 8
DIGEST = 64
LEVELS = 3
BLOCK = FAN**LEVELS
PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), "")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _numbered(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's `position` in its group, from 0, and the group's `total`.

    Rows are sorted in ranges over all tasks, so one group may hold them all;
    only the ranges' row counts are summed up in order.
    """
    keys = [F.asc_nulls_first("group"), *order, F.asc("digest")]
    ranged = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    rows = _stored(ranged, "manifest-order").withColumn("range", F.shiftright("at", 33))
    ranges = rows.groupBy("group", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    ranges = ranges.select(
        F.col("group").alias("of_group"), F.col("range").alias("of_range"), F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    same = F.col("group").eqNullSafe(F.col("of_group")) & (F.col("range") == F.col("of_range"))
    return rows.join(ranges, same).select("group", (F.col("at") + F.col("shift")).alias("position"), "total", "digest", "row")


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FAN * DIGEST)).cast("int"))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * (FAN * DIGEST) + 1, F.lit(FAN * DIGEST)), 256)), "").cast("binary")


def _climb(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes with their levels, the group's `top` and the path `above` the block."""
    gathered = nodes.groupBy("group", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"), F.first("total").alias("total"))
    blocks = gathered.withColumn("level0", F.array_join("nodes.digest", "").cast("binary"))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when((F.col("total") > BLOCK) | (F.octet_length(level) > DIGEST), _parents(level)))
    top = F.coalesce(*(F.col(f"level{k}") for k in range(LEVELS, -1, -1))).cast("string")
    blocks = _stored(blocks.withColumn("top", top), "manifest-blocks")
    if blocks.where(F.col("total") > BLOCK).isEmpty():
        return blocks.withColumn("above", F.array().cast(PATH))
    parents = blocks.select(
        "group", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("top").alias("digest"), F.struct("block").alias("row"))
    upper = _unfold(_climb(parents)).select(F.col("group").alias("of_group"), F.col("row.block").alias("of_block"), F.col("top").alias("group_top"), "path")
    same = F.col("group").eqNullSafe(F.col("of_group")) & (F.col("block") == F.col("of_block"))
    return blocks.join(upper, same).drop("top", "of_group", "of_block").withColumnsRenamed({"group_top": "top", "path": "above"})


def _unfold(blocks: DataFrame, *kept: str) -> DataFrame:
    """One row per node of the blocks, with the path from it to the top."""

    def level(k: int, at: Column) -> Column:
        own = F.floor(at / FAN**k).cast("int")
        before = F.pmod(own, F.lit(FAN))
        part = lambda start, length: F.substring(F.col(f"level{k}"), start * DIGEST + 1, length * DIGEST).cast("string")
        both = F.struct(part(own - before, before).alias("left"), part(own + 1, FAN - 1 - before).alias("right"))
        return F.when(F.col(f"level{k + 1}").isNotNull(), F.array(both)).otherwise(F.array().cast(PATH))

    path = lambda at: F.concat(*(level(k, at) for k in range(LEVELS)), F.col("above"))
    nodes = F.transform("nodes", lambda node, at: F.struct(node["digest"].alias("digest"), node["row"].alias("row"), path(at).alias("path")))
    return blocks.select("group", "top", *kept, F.inline(nodes))


def manifest(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Add `subroot`, `root` and `path` to rows that hold their digest in the column `digest`.

    A group's rows stand in rising `order`, ties by digest; groups stand in
    rising order, nulls first.  `path` has one entry per level with the
    siblings to the `left` and the `right` as texts of digests; `fold` leads
    from a digest along its path to the root.  A table of one row has its
    digest as root and an empty path; an empty table gives no rows.  Repeated
    rows are leaves of their own.  Other columns stay, but for those named like
    the three new ones; all must have types that can be sorted.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = _stored(rows.select(F.col(group).alias("group"), F.col(digest).alias("digest"), F.struct(*names).alias("row")), "manifest-leaves")
    blocks = _climb(_numbered(leaves, [F.asc_nulls_first(f"row.{order}")]))
    tops = blocks.where("block = 0").select(F.lit(0).alias("group"), F.col("top").alias("digest"), F.struct("group").alias("row"))
    roots = _unfold(_climb(_numbered(tops, [F.asc_nulls_first("row.group")])))
    roots = roots.select(F.col("row.group").alias("of_group"), F.col("top").alias("root"), F.col("path").alias("last"))
    joined = blocks.join(roots, F.col("group").eqNullSafe(F.col("of_group"))).withColumn("above", F.concat("above", "last"))
    return _unfold(joined, "root").select("row.*", F.col("top").alias("subroot"), "root", "path")
