"""Load jobs: build the warehouse from the feed, fully or incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.jobs.common import feed_from, snapshot_from, staged_from
from salesmart.model import (
    CATEGORIES,
    CUSTOMERS,
    FACT_TABLE,
    PETS,
    PRODUCTS,
    SELLERS,
    STORES,
    SUPPLIERS,
    WAREHOUSE_TABLES,
    DimensionSpec,
)
from salesmart.plans import load as loads
from salesmart.plans import reports
from salesmart.plans.dimensions import build_dimension
from salesmart.plans.history import read_history, update_history
from salesmart.plans.rescue import retry_rejected_sales
from salesmart.plans.totals import SALE_TOTALS, TOTALS_SCHEMA, report_totals, sale_totals
from salesmart.session import scratch_path
from salesmart.sources.feed import Feed, scan_csv_feed
from salesmart.sources.warehouse import Warehouse


def load_feed(
    spark: SparkSession, feed: Feed, root: str, replay: str = "skip", on_error: str = "quarantine",
    require_empty: bool = False,
) -> tuple[Warehouse, DataFrame]:
    """Load ``feed`` into the warehouse at ``root``; returns it and the load summary."""
    wh = Warehouse(spark, root)
    return wh, loads.execute_load(spark, feed, wh, replay=replay, on_error=on_error, require_empty=require_empty)


def load_warehouse_from_csv(
    spark: SparkSession, csv_folder: str, root: str, on_error: str = "quarantine"
) -> DataFrame:
    """Full load of the CSV files in ``csv_folder`` into an empty warehouse at ``root``.

    Returns ``table_name``, ``inserted``, ``rejected``.
    """
    feed = scan_csv_feed(spark, csv_folder)
    _, summary = load_feed(spark, feed, root, on_error=on_error, require_empty=True)
    return summary.select("table_name", "inserted", "rejected")


def load_into_copy(
    spark: SparkSession, feed: Feed, snapshot: dict[str, DataFrame], root: str, replay: str
) -> tuple[Warehouse, DataFrame]:
    """Start a warehouse at ``root`` from ``snapshot`` tables, then load ``feed`` into it."""
    start_from_snapshot(spark, snapshot, root)
    return load_feed(spark, feed, root, replay=replay)


def start_from_snapshot(spark: SparkSession, snapshot: dict[str, DataFrame], root: str) -> Warehouse:
    """The warehouse at ``root``, which starts with the ``snapshot`` tables if nothing is stored there yet."""
    wh = Warehouse(spark, root)
    if not wh.batches():
        for table in WAREHOUSE_TABLES:
            wh.stage("snapshot", table, snapshot[table])
        wh.stage("snapshot", SALE_TOTALS, sale_totals(snapshot[FACT_TABLE]))
        wh.commit(dict.fromkeys([*WAREHOUSE_TABLES, SALE_TOTALS], "snapshot"))
    return wh


_BUILT: dict[tuple, Warehouse] = {}


def input_version(spark: SparkSession, folder: str) -> tuple:
    """Modification times of the feed tables, so a changed feed is loaded again."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for name in ("feed_rows.parquet", "feed_files.parquet"):
        p = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        stamps.append(int(p.getFileSystem(conf).getFileStatus(p).getModificationTime()))
    return tuple(stamps)


def _built(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse a full load of ``folder``'s feed writes, loaded once per session and input."""
    key = (spark.sparkContext.applicationId, folder, input_version(spark, folder))
    if key not in _BUILT:
        wh, _ = load_feed(spark, feed_from(spark, folder), scratch_path(spark, "warehouse"),
                          require_empty=True)
        _BUILT[key] = wh
    return _BUILT[key]


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse a full load of ``folder``'s feed into an empty warehouse writes."""
    return _built(spark, folder)


def build_table(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    """The dimension that a full load of the feed writes, without the rest of the load."""
    return build_dimension(staged_from(spark, folder), spec)


def build_categories(spark: SparkSession, folder: str) -> DataFrame:
    return build_table(spark, folder, CATEGORIES)


def build_customers(spark: SparkSession, folder: str) -> DataFrame:
    return build_table(spark, folder, CUSTOMERS)


def build_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return build_table(spark, folder, SELLERS)


def build_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    return build_table(spark, folder, SUPPLIERS)


def build_stores(spark: SparkSession, folder: str) -> DataFrame:
    return build_table(spark, folder, STORES)


def build_pets(spark: SparkSession, folder: str) -> DataFrame:
    return build_table(spark, folder, PETS)


def build_products(spark: SparkSession, folder: str) -> DataFrame:
    return build_table(spark, folder, PRODUCTS)


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder).read(FACT_TABLE)


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine a full load writes: one row per broken (row, table, column)."""
    wh = _built(spark, folder)
    return wh.read("quarantine", loads.QUARANTINE_SCHEMA).select(
        "src_file", "src_row", "table_name", "column_name", "rule"
    )


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the stored feed into a new, empty warehouse; the load summary."""
    _, summary = load_feed(spark, feed_from(spark, folder), scratch_path(spark, "warehouse"),
                           require_empty=True)
    return summary.select("table_name", "inserted", "rejected")


def flagship_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into an empty warehouse, then report sales per category."""
    wh = _built(spark, folder)
    return reports.sales_by_category(wh.tables())


def row_counts(wh: Warehouse) -> DataFrame:
    """Final row count of every warehouse table."""
    parts = [
        wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _incremental(spark: SparkSession, folder: str, replay: str) -> tuple[Warehouse, DataFrame]:
    root = scratch_path(spark, "warehouse")
    return load_into_copy(spark, feed_from(spark, folder), snapshot_from(spark, folder), root, replay)


def load_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a copy of the stored warehouse, skipping sales already stored."""
    _, summary = _incremental(spark, folder, "skip")
    return summary


def load_replay_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a copy of the stored warehouse, appending every resolved sale."""
    _, summary = _incremental(spark, folder, "append")
    return summary.select("table_name", "inserted", "rejected")


def restore_version(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a copy of the stored warehouse, then undo the load: row counts after either step."""
    wh = start_from_snapshot(spark, snapshot_from(spark, folder), scratch_path(spark, "warehouse"))
    before = wh.version()
    load_feed(spark, feed_from(spark, folder), wh.root)
    loaded = row_counts(wh).withColumnRenamed("row_count", "loaded_rows")
    wh.restore(before)
    return loaded.join(row_counts(wh).withColumnRenamed("row_count", "restored_rows"), "table_name")


def load_file_by_file(spark: SparkSession, feed: Feed, wh: Warehouse) -> None:
    """Load each usable file on its own, in order of arrival, ties by name."""
    files = feed.files.orderBy("arrived_at", "file_name").select("file_name").collect()
    for name in (F.lit(r.file_name) for r in files):
        one = Feed(feed.rows.where(F.col("src_file") == name), feed.files.where(F.col("file_name") == name))
        try:
            loads.execute_load(spark, one, wh)
        except loads.NoUsableFile:
            continue


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed file by file into an empty warehouse, then retry all sales that were rejected on the way."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    load_file_by_file(spark, feed_from(spark, folder), wh)
    return retry_rejected_sales(wh)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer that the feed's usable files show."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    update_history(wh, feed_from(spark, folder))
    return read_history(wh)


def refresh_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed file by file into the stored warehouse; the totals of all report groups after the last file."""
    wh = start_from_snapshot(spark, snapshot_from(spark, folder), scratch_path(spark, "warehouse"))
    load_file_by_file(spark, feed_from(spark, folder), wh)
    return report_totals(wh.read(SALE_TOTALS, TOTALS_SCHEMA), wh.tables())
