"""Products that the same customers buy.

Counting the common buyers of two products takes every pair of products that a
customer has bought, and a few customers buy very many.  Each customer's products
are therefore dealt into small chunks, and every pair of chunks is worked off by
itself, so that one heavy buyer's pairs are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of one customer in one chunk, on average at most.
CHUNK = 64


def chunk_pairs(bought: DataFrame) -> DataFrame:
    """Two lists of products, ``one`` and ``two``, for every pair of a customer's chunks; one list twice within a chunk.

    ``bought`` holds each ``customer_id`` and ``product_id`` once.
    """
    chunks = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    dealt = bought.join(chunks, "customer_id").withColumn("chunk", F.pmod(F.xxhash64("product_id"), F.col("chunks")).cast("int"))
    # Every chunk goes to each of the customer's chunk pairs that it is part of.
    sent = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    pairs = sent.groupBy("customer_id", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("chunk") <= F.col("other"), F.col("product_id"))).alias("one"),
        F.collect_list(F.when(F.col("chunk") >= F.col("other"), F.col("product_id"))).alias("two"))
    return pairs.select("low", "high", "one", "two")


def common_buyers(bought: DataFrame) -> DataFrame:
    """``product_id``, ``other_product_id`` and the number of customers who bought both, for pairs that have any."""
    low = chunk_pairs(bought).select("low", "high", F.explode("one").alias("a"), "two").select("low", "high", "a", F.explode("two").alias("b"))
    # Within a chunk each pair comes both ways round and each product meets itself.
    once = low.where((F.col("low") != F.col("high")) | (F.col("a") < F.col("b")))
    counted = once.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("common_buyers"))
    pair = lambda one, two: F.struct(F.col(one).alias("product_id"), F.col(two).alias("other_product_id"))
    return counted.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))), "common_buyers")


def also_bought(sales: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most of its buyers also bought; ties go to the smaller id.

    A customer who bought a product several times is one buyer.  ``lift`` says
    how many times likelier a buyer of the product is to buy the other one
    than any customer is.
    """
    bought = sales.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    customers = bought.agg(F.count_distinct("customer_id")).first()[0]
    best = Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "other_product_id")
    ranked = common_buyers(bought).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    named = ranked.join(buyers, "product_id").join(buyers.toDF("other_product_id", "_others"), "other_product_id")
    lift = (F.col("common_buyers") / F.col("buyers")) / (F.col("_others") / F.lit(customers))
    return named.select("product_id", "rank", "other_product_id", "buyers", "common_buyers", lift.alias("lift"))
