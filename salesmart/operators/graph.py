"""Connected components with DataFrames.

Every linked vertex starts with the smallest id next to it as its label.  Each
round it takes the smallest among its own label, its neighbours' labels and the
label of the vertex that its label names, so that long chains shrink by more
than one step a round.  A reliable checkpoint each round keeps the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Label each ``id`` in ``vertices`` with the smallest id of its component.

    ``edges`` has ``src`` and ``dst``, both ids of vertices, and is treated as
    undirected.  Returns ``id`` and ``component``; a vertex without edges is
    its own component.
    """
    store = lambda frame: frame.checkpoint() if checkpoint else frame.cache()
    both = store(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct())
    labels = both.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("component")).select("id", F.least("id", "component").alias("component"))
    while True:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("component").alias("offer"))
        named = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        lowest = F.least("component", "offer", "next")
        moved = store(labels.join(offered, "id").join(named, "component").select("id", lowest.alias("component"), (lowest < F.col("component")).alias("moved")))
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return vertices.select("id").join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
