"""Document fingerprints: the k smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole.  Two sketches estimate
how alike their texts are, how much of one lies in the other, and how many
distinct shingles a text has.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.url_filter import LOWER, UPPER

SIZE = 128
WORDS = 5


def sketch(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """The `size` smallest distinct hashes of all runs of `words` words, in rising order.

    A shorter text counts as one run; a null or blank text has an empty sketch.
    """
    found = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[ \t-\r]+"), lambda w: w != "")
    hashed = F.transform(found, lambda w: F.xxhash64(w))

    def runs(own: Column) -> Column:
        last = F.greatest(F.size(own) - words + 1, F.lit(1))
        hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(own, i, words)))
        return F.when(F.size(own) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    # The outer transform names the word hashes once for all runs.
    return F.slice(F.sort_array(F.array_distinct(F.flatten(F.transform(F.array(hashed), runs)))), 1, size)


def merge(one: Column, two: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(one, two)), 1, size)


def resemblance(one: Column, two: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both; 1 for two empty texts."""
    both = merge(one, two, size)
    common = F.size(F.array_intersect(F.array_intersect(one, two), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(own: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    share = (F.element_at(own, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise((size - 1) / share)


def containment(one: Column, two: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    common = resemblance(one, two, size) * distinct_shingles(merge(one, two, size), size)
    return F.when(F.size(one) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(one, size)))


def as_text(own: Column) -> Column:
    return F.array_join(F.transform(own, lambda x: F.hex(x)), ".")


def merge_groups(sketches: DataFrame, keys: list[str], column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One merged sketch for each group of rows; each task keeps at most `size` hashes of a group."""
    hashes = sketches.select(*keys, F.explode(column).alias("_hash")).distinct()
    ranked = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))).where(F.col("_rank") <= size)
    merged = ranked.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))
    return sketches.select(*keys).distinct().join(merged, keys, "left").withColumn(column, F.coalesce(column, F.array().cast("array<bigint>")))
