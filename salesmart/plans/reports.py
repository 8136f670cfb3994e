"""The warehouse reports.

Each report is a function of the warehouse tables (a mapping from table
name to DataFrame) that returns a lazy, ordered DataFrame.

Reports that group by a dimension attribute first aggregate the fact by the
foreign key, then join the much smaller per-key result to the dimension and
aggregate again.  Counts and exact decimal sums add up across the two steps,
so the answer is unchanged, while a hot key (one product on a tenth of all
sales) is reduced map-side and never skews a join.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.numbers import money, round_half_away
from salesmart.model import FACT_TABLE

Tables = Mapping[str, DataFrame]

# Report labels for the row-count report, in its order.
ROW_COUNT_LABELS: tuple[tuple[str, str], ...] = (
    ("customers", "dim_customers"),
    ("sellers", "dim_sellers"),
    ("products", "dim_products"),
    ("product_categories", "dim_product_categories"),
    ("suppliers", "dim_suppliers"),
    ("stores", "dim_stores"),
    ("pets", "dim_pets"),
    ("sales", "fact_sales"),
)


logger = logging.getLogger(__name__)


def per_key(fact: DataFrame, key: str) -> DataFrame:
    """Partial fact measures per foreign key: rows, units, revenue and priced rows."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_q"),
        F.sum("total_price").alias("_r"),
        F.count("total_price").alias("_c"),
    )


def _by_category(t: Tables) -> DataFrame:
    prods = t["dim_products"].select("product_id", "category_id")
    cats = t["dim_product_categories"].select("category_id", "category_name")
    return (
        per_key(t[FACT_TABLE], "product_id")
        .join(prods, "product_id")
        .join(cats, "category_id")
        .groupBy("category_name")
        .agg(F.sum("_n").alias("_n"), F.sum("_q").alias("_q"), F.sum("_r").alias("_r"))
    )


def table_row_counts(t: Tables) -> DataFrame:
    """Row count of each warehouse table under the report's short labels."""
    parts = [
        t[table].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count", F.lit(i).alias("_ord")
        )
        for i, (label, table) in enumerate(ROW_COUNT_LABELS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1).orderBy("_ord").select("table_name", "row_count")


def sales_by_category(t: Tables) -> DataFrame:
    """Sales, units and revenue per category name, highest revenue first."""
    return _by_category(t).select(
        "category_name",
        F.col("_n").cast("long").alias("total_sales"),
        F.col("_q").cast("long").alias("total_quantity"),
        money(F.col("_r")).alias("total_revenue"),
    ).orderBy(F.desc_nulls_first("total_revenue"), F.asc("category_name"))


def revenue_by_category(t: Tables) -> DataFrame:
    """Exact revenue per category name, highest first."""
    return _by_category(t).select(
        "category_name", money(F.col("_r")).alias("total_sales")
    ).orderBy(F.desc_nulls_first("total_sales"), F.asc("category_name"))


def _by_product_name(t: Tables) -> DataFrame:
    prods = t["dim_products"].select("product_id", "product_name")
    return (
        per_key(t[FACT_TABLE], "product_id")
        .join(prods, "product_id")
        .groupBy("product_name")
        .agg(F.sum("_n").alias("_n"), F.sum("_q").alias("_q"), F.sum("_r").alias("_r"))
    )


def top_products(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most units; ties to the smaller name."""
    return (
        _by_product_name(t)
        .select(
            "product_name",
            F.col("_n").cast("long").alias("sale_count"),
            F.col("_q").cast("long").alias("total_quantity"),
            money(F.col("_r")).alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_quantity"), F.asc_nulls_last("product_name"))
        .limit(k)
    )


def top_products_by_units(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product names by units, units only."""
    return (
        _by_product_name(t)
        .select("product_name", F.col("_q").cast("long").alias("total_sold"))
        .orderBy(F.desc_nulls_last("total_sold"), F.asc_nulls_last("product_name"))
        .limit(k)
    )


def sales_by_pet(t: Tables) -> DataFrame:
    """Sales and revenue per exact pet type and breed, highest revenue first."""
    pets = t["dim_pets"].select("pet_id", "pet_type", "pet_breed")
    return (
        per_key(t[FACT_TABLE], "pet_id")
        .join(pets, "pet_id")
        .groupBy("pet_type", "pet_breed")
        .agg(F.sum("_n").cast("long").alias("sale_count"), money(F.sum("_r")).alias("total_revenue"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc("pet_type"), F.asc("pet_breed"))
    )


def top_stores(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` (name, city, country) store groups with the most revenue."""
    stores = t["dim_stores"].select("store_id", "store_name", "city", "country")
    return (
        per_key(t[FACT_TABLE], "store_id")
        .join(stores, "store_id")
        .groupBy("store_name", "city", "country")
        .agg(F.sum("_n").cast("long").alias("sale_count"), money(F.sum("_r")).alias("total_revenue"))
        .orderBy(
            F.desc_nulls_first("total_revenue"),
            F.asc_nulls_last("store_name"), F.asc_nulls_last("city"), F.asc_nulls_last("country"),
        )
        .limit(k)
    )


def monthly_seasonality(t: Tables) -> DataFrame:
    """Sales and revenue per month number, pooling all years."""
    return (
        t[FACT_TABLE]
        .groupBy(F.month("sale_date").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("sale_count"), money(F.sum("total_price")).alias("total_revenue"))
        .orderBy(F.asc_nulls_last("month"))
    )


def avg_check_by_country(t: Tables) -> DataFrame:
    """Sales and average check per customer country, rounded once to cents."""
    cust = t["dim_customers"].select("customer_id", "country")
    g = (
        per_key(t[FACT_TABLE], "customer_id")
        .join(cust, "customer_id")
        .groupBy("country")
        .agg(F.sum("_n").alias("_n"), F.sum("_r").alias("_r"), F.sum("_c").alias("_c"))
    )
    return g.select(
        "country",
        F.col("_n").cast("long").alias("sale_count"),
        round_half_away(F.col("_r"), F.col("_c"), 2, DecimalType(14, 2)).alias("avg_check"),
    ).orderBy(F.desc_nulls_first("avg_check"), F.asc_nulls_last("country"))


def avg_check_by_store(t: Tables) -> DataFrame:
    """Average check per store name to six places; stores sharing a name merge."""
    stores = t["dim_stores"].select("store_id", "store_name")
    g = (
        per_key(t[FACT_TABLE], "store_id")
        .join(stores, "store_id")
        .groupBy("store_name")
        .agg(F.sum("_r").alias("_r"), F.sum("_c").alias("_c"))
    )
    return g.select(
        "store_name",
        round_half_away(F.col("_r"), F.col("_c"), 6, DecimalType(14, 6)).alias("avg_check"),
    ).orderBy(F.desc_nulls_first("avg_check"), F.asc_nulls_last("store_name"))


# The titled report set, in the order it runs.
DEFAULT_REPORTS: tuple[tuple[str, Callable[[Tables], DataFrame]], ...] = (
    ("table_row_counts", table_row_counts),
    ("sales_by_category", sales_by_category),
    ("top_products", top_products),
    ("sales_by_pet", sales_by_pet),
    ("top_stores", top_stores),
    ("monthly_seasonality", monthly_seasonality),
    ("avg_check_by_country", avg_check_by_country),
)


def run_reports(
    spark: SparkSession,
    load_tables: Callable[[], Tables],
    output: str | None = None,
    reports: tuple[tuple[str, Callable[[Tables], DataFrame] | str], ...] = DEFAULT_REPORTS,
) -> DataFrame:
    """Run each report inside its own error guard; what went wrong is logged.

    A report is a function of the tables or SQL text with their names in
    braces, such as ``SELECT count(*) FROM {dim_stores}``.

    With ``output``, each successful report's rows are written in their
    stated order (one sorted file) under ``output/<report_name>``.  Returns
    the status table ``report_name``, ``status`` ('ok' or 'error'),
    ``row_count`` (null on error).  One failing report, say over a missing
    table, does not stop the others.
    """
    status = []
    for name, report in reports:
        try:
            tables = load_tables()
            df = spark.sql(report, **tables) if isinstance(report, str) else report(tables)
            if output is not None:
                path = f"{output.rstrip('/')}/{name}"
                df.coalesce(1).write.mode("overwrite").parquet(path)
                n = spark.read.parquet(path).count()
            else:
                n = df.count()
        except Exception:
            logger.exception("report %s failed", name)
            status.append((name, "error", None))
            continue
        status.append((name, "ok", int(n)))
    return spark.createDataFrame(status, "report_name string, status string, row_count bigint")
