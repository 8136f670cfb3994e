"""Totals of all sales that loads keep up to date, so that reports needn't reread the stored sales.

Counts and exact sums add up.  Every load therefore stores what its own sales add,
per product, pet, store, customer and month, in the same commit as the sales.
Names come in only when a report is read, as members and their categories may be
stored after a sale that refers to them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

#: Side table of what each batch of sales adds.
SALE_TOTALS = "sale_totals"
MEASURES = ("sale_count", "total_quantity", "priced_sales")
TOTALS_SCHEMA = StructType([
    StructField("by", StringType()), StructField("key", LongType()), *(StructField(m, LongType()) for m in MEASURES), StructField("total_revenue", DecimalType(20, 2))])

#: What reports group by: the stored totals they use, the dimension, and its columns.
REPORTS = (
    ("sales_by_category", "product_id", "dim_products", ("category_name",)),
    ("top_products", "product_id", "dim_products", ("product_name",)),
    ("sales_by_pet", "pet_id", "dim_pets", ("pet_type", "pet_breed")),
    ("top_stores", "store_id", "dim_stores", ("store_name", "city", "country")),
    ("avg_check_by_country", "customer_id", "dim_customers", ("country",)),
    ("avg_check_by_store", "store_id", "dim_stores", ("store_name",)),
)


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(m).alias(m) for m in MEASURES]
    return rows.groupBy(*keys).agg(*sums, F.sum("total_revenue").cast(DecimalType(20, 2)).alias("total_revenue"))


def sale_totals(sales: DataFrame) -> DataFrame:
    """What these sales add to the totals by each reference and by month number, in one pass."""
    keys = [F.struct(F.lit(c).alias("by"), F.col(c).cast("long").alias("key")) for c in ("product_id", "pet_id", "store_id", "customer_id")]
    month = F.struct(F.lit("month").alias("by"), F.month("sale_date").cast("long").alias("key"))
    rows = sales.select(
        F.inline(F.array(*keys, month)), F.lit(1).alias("sale_count"), F.col("quantity").alias("total_quantity"),
        F.col("total_price").isNotNull().cast("int").alias("priced_sales"), F.col("total_price").alias("total_revenue"))
    return _summed(rows.where("key is not null"), "by", "key")


def report_totals(totals: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The totals of every group of every report: ``report_name``, ``group_1`` to ``group_3`` and the measures.

    ``totals`` are the stored ones; ``tables`` need to hold the dimensions only.
    """
    per = _summed(totals, "by", "key")
    # An inner join: sales of products without a stored category aren't part of category reports.
    categories = tables["dim_products"].join(tables["dim_product_categories"], "category_id")
    measures = [*MEASURES, "total_revenue"]
    parts = []
    for report, by, table, columns in REPORTS:
        dim = categories if columns == ("category_name",) else tables[table]
        groups = [F.col(c) for c in columns] + [F.lit(None).cast("string")] * (3 - len(columns))
        joined = per.where(F.col("by") == by).join(dim.select(F.col(by).alias("key"), *(g.alias(f"group_{i}") for i, g in enumerate(groups, 1))), "key")
        parts.append(joined.select(F.lit(report).alias("report_name"), "group_1", "group_2", "group_3", *measures))
    nothing = F.lit(None).cast("string")
    parts.append(per.where("by = 'month'").select(
        F.lit("monthly_seasonality").alias("report_name"), F.col("key").cast("string").alias("group_1"), nothing.alias("group_2"), nothing.alias("group_3"), *measures))
    return _summed(reduce(DataFrame.unionByName, parts), "report_name", "group_1", "group_2", "group_3")
