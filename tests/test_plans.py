"""Physical plans stay inside the JVM, without Cartesian products or Python evaluation."""

from salesmart.jobs.common import feed_from, snapshot_from
from salesmart.model import WAREHOUSE_TABLES
from salesmart.plans import analytics, reports
from salesmart.plans.load import plan_load
from salesmart.operators import quality

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans(spark, data_dir):
    t = snapshot_from(spark, f"{data_dir}/sf0.001")
    funcs = [reports.sales_by_category, reports.top_products, reports.sales_by_pet, reports.top_stores,
             reports.avg_check_by_country, reports.avg_check_by_store, analytics.category_share_by_country,
             analytics.seller_performance, analytics.pet_type_customer_profile, quality.check_unique,
             quality.check_foreign_keys]
    for f in funcs:
        text = _plan(f(t))
        assert not any(x in text for x in FORBIDDEN), f.__name__


def test_report_scans_prune_columns(spark, data_dir):
    t = snapshot_from(spark, f"{data_dir}/sf0.001")
    text = _plan(reports.sales_by_category(t))
    # The fact scan reads only the three columns the report needs.
    assert "sale_date" not in text and "customer_id" not in text
    assert "product_id" in text and "total_price" in text


def test_load_plan(spark, data_dir):
    feed = feed_from(spark, f"{data_dir}/sf0.001")
    stored = snapshot_from(spark, f"{data_dir}/sf0.001")
    plan = plan_load(feed, stored, max_ids={t: 0 for t in WAREHOUSE_TABLES})
    for df in list(plan.new_rows.values()) + [plan.resolved, plan.feed_rejects()]:
        text = _plan(df)
        assert not any(x in text for x in FORBIDDEN)
