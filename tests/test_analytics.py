"""Forecasts, date layouts and skewed lookups on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.model import FACT_LOOKUPS, FACT_TABLE
from salesmart.plans import analytics, facts, profiles
from tests.feedkit import make_feed, row


def test_forecast_counts_empty_months_and_follows_the_yearly_peak(spark):
    sales = []
    for month in range(36):
        day = dt.date(2020 + month // 12, month % 12 + 1, 5)
        sales.append((day, 1, 60 if day.month == 1 else 10, 20.0))
        if month < 12:
            sales.append((day, 2, 5, 1.0))
    tables = {
        FACT_TABLE: spark.createDataFrame(sales, "sale_date date, product_id long, quantity int, total_price double")
        .withColumn("total_price", F.col("total_price").cast("decimal(10,2)")),
        "dim_products": spark.createDataFrame([(1, 1), (2, 2)], "product_id long, category_id long"),
        "dim_product_categories": spark.createDataFrame([(1, "Food"), (2, "Ended")], "category_id long, category_name string"),
    }
    got = {(r.category_name, r.year, r.month): r for r in analytics.demand_forecast_by_category(tables, 3).collect()}
    assert sorted(got) == [(c, 2023, m) for c in ("Ended", "Food") for m in (1, 2, 3)]
    assert {r.history_months for r in got.values()} == {36}
    assert got["Food", 2023, 1].forecast_units > 3 * got["Food", 2023, 2].forecast_units > 15
    assert got["Ended", 2023, 1].forecast_units < 1
    empty = tables | {FACT_TABLE: tables[FACT_TABLE].limit(0)}
    assert analytics.demand_forecast_by_category(empty).collect() == []
    assert analytics.cohort_retention(empty | {FACT_TABLE: empty[FACT_TABLE].withColumn("customer_id", F.lit(1))}).collect() == []


def test_clusters_lower_letters_one_by_one_and_trim_any_white_space(spark):
    people = [(1, "\u039f\u0394\u039f\u03a3@example.com"), (2, "\u03bf\u03b4\u03bf\u03c3@example.com\u00a0"), (3, "\u0130x@example.com"), (4, "\tix@example.com")]
    customers = spark.createDataFrame(
        [(i, e, None, None, None) for i, e in people],
        "customer_id long, email string, first_name string, last_name string, postal_code string")
    got = {r.customer_id: r.cluster_id for r in analytics.email_identity_clusters({"dim_customers": customers}).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3}


def test_date_layouts(spark):
    feed = make_feed(spark, {
        "a.csv": [row(sale_date=d) for d in ("13/2/2021", "3/2/2021", "2/14/2021", "31/31/2021", " ", "NA")],
        "b.csv": [row(sale_date="1/2/2021")], "c.csv": [row(sale_date=None)]})
    got = {(r.file_name, r.column_name): tuple(r)[2:] for r in profiles.date_layouts(
        feed, ["M/d/yyyy", "d/M/yyyy", "yyyy-MM-dd"]).collect()}
    assert len(got) == 9
    day = dt.date
    assert got["a.csv", "sale_date"] == (4, "M/d/yyyy", True, 1, 1, day(2021, 2, 13), day(2021, 3, 2))
    assert got["b.csv", "sale_date"] == (1, "M/d/yyyy", True, 0, 0, day(2021, 1, 2), day(2021, 1, 2))
    assert got["c.csv", "sale_date"] == (0, None, False, 0, 0, None, None)
    assert got["a.csv", "product_release_date"][:3] == (6, "yyyy-MM-dd", False)


def test_lookups_split_a_hot_product(spark, scratch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # so small a shuffle would come from one task
    }
    n = 20000
    own = F.col("id").cast("string")
    sales = spark.range(0, n, 1, 8).select(
        F.lit("a.csv").alias("src_file"), F.col("id").alias("src_row"), F.lit(1).alias("copies"),
        F.lit(dt.date(2021, 1, 1)).alias("sale_day"), F.lit(1).alias("quantity"), F.lit("ok").alias("quantity_status"),
        F.lit(1).alias("total_price"), F.lit("ok").alias("total_status"), own.alias("customer_email"),
        own.alias("seller_email"), F.when(F.col("id") % 2 == 0, "hot").otherwise(own).alias("product_name"),
        own.alias("store_email"), own.alias("customer_pet_type"), own.alias("customer_pet_breed"))
    keys = {}
    for id_col, spec, sources in FACT_LOOKUPS:
        path = f"{scratch}/{spec.table}"
        sales.groupBy(*sources).agg(F.min("src_row").alias(id_col)).write.parquet(path)
        keys[spec.table] = spark.read.parquet(path)
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        resolved = facts.resolve_sales(sales, keys)
        rows = resolved.collect()
        plan = resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == n and all(r.reason is None for r in rows)
    assert "skew=true" in plan
