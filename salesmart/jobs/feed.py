"""Jobs over the delivered feed: cleaning views, screening, dedupe and profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.missing import normalize_missing as _normalize_missing
from salesmart.functions.numbers import to_decimal, to_int
from salesmart.jobs.common import feed_from, snapshot_from, staged_from, stored_screen
from salesmart.model import CUSTOMERS, DIMENSIONS, LOADER_COLUMNS, SRC_FILE, SRC_ROW
from salesmart.plans import dimensions as dims
from salesmart.plans import facts, profiles
from salesmart.plans.load import LINEAGE_SCHEMA, plan_dimensions, stored_state
from salesmart.plans.staging import normalized_dates, screen_feed_files as _screen, stage_feed
from salesmart.session import scratch_path


def normalize_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with missing-value tokens turned into nulls."""
    rows = feed_from(spark, folder).rows
    return _normalize_missing(rows).select(SRC_FILE, SRC_ROW, *LOADER_COLUMNS)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row's three dates as calendar days, and whether any was unparseable."""
    return normalized_dates(feed_from(spark, folder).rows)


def cast_sale_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row's quantity and total converted, with a status per column."""
    rows = _normalize_missing(feed_from(spark, folder).rows, ["sale_quantity", "sale_total_price"])
    q, qs = to_int(F.col("sale_quantity"))
    t, ts = to_decimal(F.col("sale_total_price"), 10, 2)
    return rows.select(SRC_FILE, SRC_ROW, q.alias("quantity"), qs.alias("quantity_status"),
                       t.alias("total_price"), ts.alias("total_status"))


def screen_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: usable or skipped, with the reason."""
    return _screen(feed_from(spark, folder))


def staging_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.staging_counts(staged_from(spark, folder))


def distinct_sales(spark: SparkSession, folder: str) -> DataFrame:
    return facts.distinct_sales(staged_from(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return dims.distinct_categories(staged_from(spark, folder))


def product_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return dims.product_rejects(staged_from(spark, folder))


def sale_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sales a full load from empty cannot store, with the first reason."""
    from salesmart.jobs.load import built_warehouse

    lineage = built_warehouse(spark, folder).read("sale_lineage", LINEAGE_SCHEMA)
    return lineage.where(F.col("reason").isNotNull()).select(SRC_FILE, SRC_ROW, "reason", "key_value")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: skipped, repeated, stored and rejected rows of a full load from empty."""
    from salesmart.jobs.load import built_warehouse

    screen = _screen(feed_from(spark, folder))
    lineage = built_warehouse(spark, folder).read("sale_lineage", LINEAGE_SCHEMA)
    occ = lineage.groupBy(F.col(SRC_FILE).alias("file_name")).agg(
        F.count(F.lit(1)).alias("first_occurrences"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("facts"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    )
    out = screen.join(occ, "file_name", "left")
    z = F.lit(0).cast("long")
    first = F.coalesce("first_occurrences", z)
    usable_rows = F.when(F.col("usable"), F.col("rows")).otherwise(z)
    return out.select(
        "file_name",
        F.col("rows").alias("feed_rows"),
        F.when(F.col("usable"), z).otherwise(F.col("rows")).alias("skipped_rows"),
        first.alias("first_occurrences"),
        (usable_rows - first).alias("duplicate_rows"),
        F.coalesce("facts", z).alias("facts"),
        F.coalesce("rejected", z).alias("rejected"),
    )


def new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Feed members the stored warehouse lacks, with the ids an incremental load gives them.

    The cleaned feed is written once and serves all seven dimensions.
    """
    path = scratch_path(spark, "staged")
    staged_from(spark, folder).write.parquet(path)
    stored = snapshot_from(spark, folder)
    max_ids = {t: m for t, (_, m) in stored_state(spark, stored).items()}
    new, _ = plan_dimensions(spark.read.parquet(path), stored, max_ids)
    parts = [
        new[spec.table].select(
            F.lit(spec.table).alias("table_name"), F.col(spec.key[0]).alias("natural_key"),
            (F.col(spec.key[1]) if len(spec.key) > 1 else F.lit(None).cast("string")).alias("natural_key2"),
            F.col(spec.id_col).alias("new_id"),
        )
        for spec in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def ignored_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers whose feed data differs from what the warehouse keeps."""
    staged = staged_from(spark, folder)
    feed_dim = dims.dimension_winners(staged, CUSTOMERS)
    stored = snapshot_from(spark, folder)["dim_customers"]
    lowest = stored.groupBy("email").agg(F.min(F.struct("customer_id", *[
        c for c in ("first_name", "last_name", "age", "country", "postal_code")])).alias("_s"))
    joined = lowest.join(feed_dim, "email")
    cols = ("first_name", "last_name", "age", "country", "postal_code")
    arr = F.filter(F.array(*[
        F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(c)), F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_s.{c}").cast("string").alias("stored_value"),
            F.col(c).cast("string").alias("feed_value"),
        )) for c in cols
    ]), lambda x: x.isNotNull())
    return joined.select(F.col("_s.customer_id").alias("customer_id"), "email", F.explode(arr).alias("d")).select(
        "customer_id", "email", "d.column_name", "d.stored_value", "d.feed_value"
    )


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_sales(staged_from(spark, folder))


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.product_category_conflicts(staged_from(spark, folder))


def email_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.email_case_variants(staged_from(spark, folder))


def late_sales_by_file(spark: SparkSession, folder: str) -> DataFrame:
    feed = feed_from(spark, folder)
    screen = stored_screen(feed)
    return profiles.late_sales_by_file(stage_feed(feed, screen), feed.files, screen)


def supplier_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.supplier_product_counts(staged_from(spark, folder))


def feed_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.feed_file_profile(feed_from(spark, folder))


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    feed = feed_from(spark, folder)
    screen = stored_screen(feed)
    usable = feed.rows.join(
        screen.where("usable").select(F.col("file_name").alias(SRC_FILE)), SRC_FILE, "left_semi"
    )
    return profiles.feed_column_profile(usable)


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.key_conflicts(staged_from(spark, folder))


def sale_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct sale of a full load: its first feed line, copies and why it was not stored."""
    from salesmart.jobs.load import built_warehouse

    return built_warehouse(spark, folder).read("sale_lineage", LINEAGE_SCHEMA)


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Products, sales, revenue and rejected rows per supplier named in the feed, after a full load."""
    from salesmart.jobs.load import built_warehouse, feed_rejects

    lineage = built_warehouse(spark, folder).read("sale_lineage", LINEAGE_SCHEMA)
    return profiles.supplier_scorecard(staged_from(spark, folder), lineage, feed_rejects(spark, folder))


def detect_date_layouts(
    spark: SparkSession, folder: str,
    layouts: Sequence[str] = ("M/d/yyyy", "d/M/yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"),
) -> DataFrame:
    """Which of the ``layouts`` each file writes its dates in, and what doesn't fit it."""
    return profiles.date_layouts(feed_from(spark, folder), layouts)
