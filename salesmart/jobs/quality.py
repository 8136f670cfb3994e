"""Data-quality and maintenance jobs over the stored warehouse tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.jobs.common import snapshot_from
from salesmart.model import FACT_COLUMNS, FACT_TABLE
from salesmart.jobs.load import start_from_snapshot
from salesmart.operators import quality
from salesmart.plans.repair import repair
from salesmart.plans.totals import SALE_TOTALS, sale_totals
from salesmart.session import scratch_path
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(snapshot_from(spark, folder))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_domain(snapshot_from(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(snapshot_from(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(snapshot_from(spark, folder))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_summary(snapshot_from(spark, folder))


def dedupe_facts(fact: DataFrame) -> DataFrame:
    """Keep the lowest ``sale_id`` of each group of facts equal in every other column.

    Grouping by all measures is a hash aggregate combined map-side; null
    equals null in grouping.
    """
    rest = [c for c in FACT_COLUMNS if c != "sale_id"]
    kept = fact.groupBy(*rest).agg(F.min("sale_id").alias("sale_id"))
    return kept.select(*FACT_COLUMNS)


def repair_doubled_facts(warehouse: Warehouse) -> int:
    """Replace the warehouse's fact table by its deduplicated rows; returns the removed count."""
    batch = uuid.uuid4().hex[:16]
    before = warehouse.read(FACT_TABLE)
    after = warehouse.stage(batch, FACT_TABLE, dedupe_facts(before))
    warehouse.stage(batch, SALE_TOTALS, sale_totals(after))
    warehouse.commit(replaced={FACT_TABLE: batch, SALE_TOTALS: batch})
    return before.count() - after.count()


def dedupe_doubled_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored fact table into a warehouse, repair it in place and return the result."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    wh.append(FACT_TABLE, snapshot_from(spark, folder)[FACT_TABLE], "snapshot")
    removed = repair_doubled_facts(wh)
    log.info("removed %d doubled fact rows", removed)
    return wh.read(FACT_TABLE)


def export_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write facts under ``path/year=YYYY/month=M``, replacing only the months written.

    Returns one row per written (year, month) with its row count and revenue,
    read back from the written folders.
    """
    out = fact.select("*", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
    (out.repartition("year", "month").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))
    months = out.select("year", "month").distinct()
    back = fact.sparkSession.read.parquet(path).join(months, ["year", "month"], "left_semi")
    return back.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("total_price"), F.lit(0).cast(DecimalType(20, 2))).cast(DecimalType(20, 2)).alias("revenue"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "row_count", "revenue")


def export_facts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return export_by_month(snapshot_from(spark, folder)[FACT_TABLE], scratch_path(spark, "facts_by_month"))


def repair_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Start a warehouse from the stored tables and repair it; what was done to each table."""
    return repair(start_from_snapshot(spark, snapshot_from(spark, folder), scratch_path(spark, "warehouse")))
