"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import WAREHOUSE_TABLES
from salesmart.plans.staging import screen_feed_files, stage_feed
from salesmart.session import scratch_path
from salesmart.sources.feed import Feed, read_feed_tables


def feed_from(spark: SparkSession, folder: str) -> Feed:
    return read_feed_tables(spark, f"{folder}/feed_rows.parquet", f"{folder}/feed_files.parquet")


def stored_screen(feed: Feed) -> DataFrame:
    """Which files can be loaded (see :func:`screen_feed_files`), written to the scratch folder first.

    Spark estimates an unwritten screen by the size of the feed and would
    shuffle all feed rows to join it; that of a written one it knows.
    """
    spark = feed.rows.sparkSession
    screen, path = screen_feed_files(feed), scratch_path(spark, "screen")
    screen.write.parquet(path)
    return spark.read.schema(screen.schema).parquet(path)


def staged_from(spark: SparkSession, folder: str) -> DataFrame:
    feed = feed_from(spark, folder)
    return stage_feed(feed, stored_screen(feed))


def snapshot_from(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored warehouse tables, one ``<table>.parquet`` each in ``folder``."""
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in WAREHOUSE_TABLES}
