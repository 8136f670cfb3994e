"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Texts and virtual nodes are hashed to places on a ring, and a text belongs to
the next node clockwise.  A shard takes no more than its share of the load,
counted in rows or in bytes; what overflows continues clockwise to the next
shard with room.  Only totals by place, whose number is fixed, meet on the
driver to settle who overflows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.labelled import text_key
from salesmart.session import checkpoint_root

PLACES = 4096
NODES = 64
#: How far a shard may exceed the mean of bytes.
FREE = 0.001
#: Rows of one place that are put in order together.
CHUNK_ROWS = 50_000


def ring(shards: int, nodes: int = NODES) -> dict[int, list[int]]:
    """Shards with virtual nodes at each place of the ring, in a fixed order."""
    out: dict[int, list[int]] = {}
    for shard in range(shards):
        for node in range(nodes):
            out.setdefault(text_key(f"shard {shard} node {node}") % PLACES, []).append(shard)
    return out


def shares(total: int, shards: int, free: float) -> dict[int, int]:
    """The most that each shard takes: equal shares, the remainder one by one, and what `free` adds."""
    return {s: total // shards + (s < total % shards) + int(total * free / shards) for s in range(shards)}


def settle(sizes: dict[int, int], room: dict[int, int]) -> list[tuple[int, int, int]]:
    """Which part of each place's load goes to which shard: (place, start of the part, shard)."""
    nodes, room = ring(len(room)), dict(room)
    order = [(place, shard) for place in sorted(nodes) for shard in nodes[place]]
    out, at = [], 0
    for place in sorted(sizes):
        while at < len(order) and order[at][0] < place:
            at += 1
        start, left, node = 0, sizes[place], at
        while left or not start:
            shard = order[node % len(order)][1]
            node += 1
            taken = min(left, room[shard])
            if taken or not left:
                out.append((place, start, shard))
                room[shard] -= taken
                start, left = start + taken, left - taken
                if not left:
                    break
    return out


def shard(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", by: str = "rows") -> DataFrame:
    """Give every row a shard and a gapless number in it.

    With `by` "rows", the shards' row counts differ by one at most; with
    "bytes", their sizes are nearly equal, up to a document at each end.
    A row's size is its text's UTF-8 bytes plus 8; a null text has none.  Equal
    texts share a place, so they stay together unless their shard overflows.
    Returns the id, `size`, `text_crc32`, `shard` and `slot`.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(PLACES)).cast("int").alias("place"), F.xxhash64(F.col(id_column), F.lit(1)).alias("mixed"))
    rows = rows.withColumn("load", F.col("size") if by == "bytes" else F.lit(1).cast("long")).checkpoint()
    totals = {r["place"]: r["load"] for r in rows.groupBy("place").agg(F.sum("load").alias("load")).collect()}
    spark, n = docs.sparkSession, rows.count()
    room = shares(sum(totals.values()), shards, FREE if by == "bytes" else 0)
    cuts = spark.createDataFrame(settle(totals, room), "place int, first long, shard int")
    cuts = cuts.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("first", "shard"))).alias("cuts"))

    rows = rows.withColumn("chunk", F.pmod("mixed", F.lit(1 + n // CHUNK_ROWS)).cast("int"))
    ordered = Window.partitionBy("place", "chunk").orderBy("mixed", "id", "size", "text_crc32")
    before = F.sum("load").over(Window.partitionBy("place").orderBy("chunk")) - F.col("load")
    chunks = rows.groupBy("place", "chunk").agg(F.sum("load").alias("load")).select("place", "chunk", before.alias("before")).join(cuts, "place")
    first = F.sum("load").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("load")
    placed = rows.withColumn("first", first).join(chunks, ["place", "chunk"])
    placed = placed.withColumn("shard", F.element_at(F.filter("cuts", lambda c: c["first"] <= F.col("first") + F.col("before")), -1)["shard"]).drop("cuts").checkpoint()

    parts = placed.groupBy("shard", "place", "chunk").agg(F.count("*").alias("n"))
    parts = parts.select("shard", "place", "chunk", (F.sum("n").over(Window.partitionBy("shard").orderBy("place", "chunk")) - F.col("n")).alias("base"))
    number = F.row_number().over(Window.partitionBy("shard", "place", "chunk").orderBy("first", "id"))
    return placed.withColumn("number", number).join(parts, ["shard", "place", "chunk"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("base") + F.col("number") - 1).alias("slot"))
