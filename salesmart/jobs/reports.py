"""Report and analytics jobs over the stored warehouse tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.common import snapshot_from
from salesmart.model import FACT_TABLE
from salesmart.plans import analytics, baskets, reports
from salesmart.plans.scripts import run_script
from salesmart.session import scratch_path


def _t(spark: SparkSession, folder: str):
    return snapshot_from(spark, folder)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.table_row_counts(_t(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category(_t(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_t(spark, folder))


def sales_by_pet(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_pet(_t(spark, folder))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(_t(spark, folder))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_seasonality(_t(spark, folder))


def avg_check_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_check_by_country(_t(spark, folder))


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_units(_t(spark, folder))


def avg_check_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_check_by_store(_t(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_category(_t(spark, folder))


def run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the titled report set, writing each report's ordered rows to a scratch folder."""
    return reports.run_reports(spark, lambda: _t(spark, folder), scratch_path(spark, "reports"))


def sales_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_year_month(_t(spark, folder))


def cumulative_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_revenue_by_month(_t(spark, folder))


def category_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_share_by_country(_t(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_rfm(_t(spark, folder))


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_vs_returning_customers(_t(spark, folder))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.seller_performance(_t(spark, folder))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.repeat_purchase_interval(_t(spark, folder))


def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_customers_by_country(_t(spark, folder))


def sales_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_by_age_band(_t(spark, folder))


def realized_price_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.realized_price_by_product(_t(spark, folder))


def expired_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.expired_product_sales(_t(spark, folder))


def pet_type_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.pet_type_customer_profile(_t(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_revenue(_t(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(_t(spark, folder))


def approx_median_check_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_median_check_by_store(_t(spark, folder))


def store_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.store_name_collisions(_t(spark, folder))


def email_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from salesmart.session import checkpoint_root
    checkpoint_root(spark)
    return analytics.email_identity_clusters(_t(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_segments(_t(spark, folder))


def demand_forecast_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.demand_forecast_by_category(_t(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_lifetime_value(_t(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_retention(_t(spark, folder))


def category_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.category_price_drift(_t(spark, folder))


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others that most of its buyers also bought."""
    return baskets.also_bought(_t(spark, folder)[FACT_TABLE])


def run_sql_script(spark: SparkSession, folder: str) -> DataFrame:
    """The rows and errors of the statements in ``sales_reports.sql``."""
    return run_script(_t(spark, folder), files(__package__).joinpath("sales_reports.sql").read_text())
