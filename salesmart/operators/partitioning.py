"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over the session's parallelism if it has fewer partitions.

    A small input stored as one Parquet row group is read by one task; the
    per-row cleaning that follows is CPU-bound, so spreading it pays off.
    Large inputs already have many more splits than cores and pass through
    untouched, without a shuffle.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
