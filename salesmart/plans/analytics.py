"""Sales analytics over the warehouse: trends, customers, sellers, products and stores.

Like the core reports, every function pre-aggregates the fact by the keys
it needs before joining a dimension, so the hot product or customer is
reduced map-side.  Windows run only over aggregated rows (one per seller,
customer or day), never over raw facts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions.numbers import WHITE_SPACE, round_half_away
from salesmart.functions.text import lower_letters
from salesmart.model import FACT_TABLE
from salesmart.operators.graph import connected_components

Tables = Mapping[str, DataFrame]


def _revenue(c: str = "total_price") -> F.Column:
    """Exact sum of non-null totals, 0.00 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0).cast(DecimalType(20, 2))).cast(DecimalType(20, 2))


def sales_by_year_month(t: Tables) -> DataFrame:
    f = t[FACT_TABLE]
    return f.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total_price").cast(DecimalType(20, 2)).alias("total_revenue"),
    ).orderBy("year", "month")


def cumulative_revenue_by_month(t: Tables) -> DataFrame:
    f = t[FACT_TABLE]
    monthly = f.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        _revenue().alias("revenue")
    )
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "year", "month", "revenue", F.sum("revenue").over(ytd).cast(DecimalType(20, 2)).alias("revenue_ytd")
    ).orderBy("year", "month")


def category_share_by_country(t: Tables) -> DataFrame:
    f = t[FACT_TABLE].where(F.col("total_price").isNotNull())
    per = f.groupBy("customer_id", "product_id").agg(F.sum("total_price").alias("_r"))
    joined = (
        per.join(t["dim_customers"].select("customer_id", "country"), "customer_id")
        .join(t["dim_products"].select("product_id", "category_id"), "product_id")
        .join(t["dim_product_categories"].select("category_id", "category_name"), "category_id")
    )
    g = joined.groupBy("country", "category_name").agg(F.sum("_r").cast(DecimalType(20, 2)).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("country"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return g.select("country", "category_name", "revenue", share.alias("share"))


def customer_rfm(t: Tables) -> DataFrame:
    f = t[FACT_TABLE]
    latest = f.agg(F.max("sale_date").alias("m")).first()["m"]
    per_day = f.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "sale_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_price").alias("_r")
    )
    rows = per_day.join(t["dim_customers"].select("customer_id"), "customer_id")
    g = rows.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.sum("_n").alias("frequency"),
        F.count(F.lit(1)).alias("distinct_days"),
        _revenue("_r").alias("monetary"),
    )
    return g.select(
        F.col("customer_id").cast("long"), "last_sale_date",
        F.datediff(F.lit(latest), F.col("last_sale_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long"), F.col("distinct_days").cast("long"), "monetary",
    )


def new_vs_returning_customers(t: Tables) -> DataFrame:
    f = t[FACT_TABLE].where(F.col("customer_id").isNotNull())
    months = f.select(
        "customer_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).distinct()
    first = months.groupBy("customer_id").agg(F.min(F.struct("year", "month")).alias("_f"))
    joined = months.join(first, "customer_id")
    is_new = (F.col("_f.year") == F.col("year")) & (F.col("_f.month") == F.col("month"))
    g = joined.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(is_new, F.lit(1))).alias("new_customers")
    )
    return g.select("year", "month", "active", "new_customers",
                    (F.col("active") - F.col("new_customers")).alias("returning")).orderBy("year", "month")


def seller_performance(t: Tables) -> DataFrame:
    per = t[FACT_TABLE].groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("quantity").cast("long").alias("units"),
        _revenue().alias("revenue"),
    )
    joined = per.join(t["dim_sellers"].select("seller_id", "country"), "seller_id")
    rank = F.rank().over(Window.partitionBy("country").orderBy(F.desc("revenue")))
    return joined.select(
        F.col("seller_id").cast("long"), "country", "sale_count", "units", "revenue",
        rank.cast("int").alias("country_rank"),
    )


def repeat_purchase_interval(t: Tables) -> DataFrame:
    days = t[FACT_TABLE].where(F.col("customer_id").isNotNull()).select("customer_id", "sale_date").distinct()
    prev = F.lag("sale_date").over(Window.partitionBy("customer_id").orderBy("sale_date"))
    gaps = days.select("customer_id", "sale_date", F.datediff("sale_date", prev).alias("_gap"))
    g = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("sale_date").alias("_first"), F.max("sale_date").alias("_last"),
        F.max("_gap").alias("max_gap_days"),
    ).where(F.col("purchase_days") >= 2)
    return g.select(
        F.col("customer_id").cast("long"), "purchase_days",
        (F.datediff("_last", "_first") / (F.col("purchase_days") - 1)).cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def top_customers_by_country(t: Tables, k: int = 3) -> DataFrame:
    per = t[FACT_TABLE].groupBy("customer_id").agg(_revenue().alias("revenue"))
    joined = per.join(t["dim_customers"].select("customer_id", "country", "email"), "customer_id")
    rn = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("revenue"), F.asc("customer_id")))
    return joined.select("country", rn.alias("rank"), F.col("customer_id").cast("long"), "email", "revenue") \
        .where(F.col("rank") <= k).select("country", F.col("rank").cast("int"), "customer_id", "email", "revenue")


AGE_BANDS = (
    (None, 18, "under 18"), (18, 25, "18-24"), (25, 35, "25-34"), (35, 45, "35-44"),
    (45, 55, "45-54"), (55, 65, "55-64"), (65, None, "65+"),
)


def _age_band(age: F.Column) -> F.Column:
    expr = F.when(age.isNull(), F.lit("unknown"))
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def sales_by_age_band(t: Tables) -> DataFrame:
    per = t[FACT_TABLE].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_price").alias("_r")
    )
    joined = per.join(t["dim_customers"].select("customer_id", "age"), "customer_id")
    return joined.groupBy(_age_band(F.col("age")).alias("age_band")).agg(
        F.sum("_n").cast("long").alias("sale_count"), _revenue("_r").alias("total_revenue")
    )


def realized_price_by_product(t: Tables) -> DataFrame:
    per = t[FACT_TABLE].where(F.col("total_price").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").alias("_q"), F.sum("total_price").alias("_r")
    )
    prods = t["dim_products"].where(F.col("price").isNotNull()).select("product_id", "product_name", "price")
    joined = per.join(prods, "product_id")
    list_rev = (F.col("price") * F.col("_q")).cast(DecimalType(30, 2))
    return joined.select(
        F.col("product_id").cast("long"), "product_name", F.col("_q").cast("long").alias("units"),
        list_rev.alias("list_revenue"), F.col("_r").cast(DecimalType(20, 2)).alias("actual_revenue"),
        F.when(list_rev != 0, F.col("_r").cast("double") / list_rev.cast("double")).alias("realized_ratio"),
    )


def expired_product_sales(t: Tables) -> DataFrame:
    per_day = t[FACT_TABLE].groupBy("product_id", "sale_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q")
    )
    prods = t["dim_products"].where(F.col("expiry_date").isNotNull()).select(
        "product_id", "product_name", "expiry_date"
    )
    joined = per_day.join(prods, "product_id").where(F.col("sale_date") > F.col("expiry_date"))
    return joined.groupBy("product_id", "product_name", "expiry_date").agg(
        F.sum("_n").cast("long").alias("sales_after_expiry"),
        F.sum("_q").cast("long").alias("units_after_expiry"),
        F.max("sale_date").alias("last_sale_date"),
    ).select(F.col("product_id").cast("long"), "product_name", "expiry_date",
             "sales_after_expiry", "units_after_expiry", "last_sale_date")


def pet_type_customer_profile(t: Tables) -> DataFrame:
    per = t[FACT_TABLE].groupBy("pet_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_price").alias("_r")
    )
    joined = (
        per.join(t["dim_pets"].select("pet_id", "pet_type"), "pet_id")
        .join(t["dim_customers"].select("customer_id", "age"), "customer_id")
    )
    per_customer = joined.groupBy("pet_type", "customer_id").agg(
        F.sum("_n").alias("_n"), F.sum("_r").alias("_r"), F.first("age").alias("age")
    )
    return per_customer.groupBy("pet_type").agg(
        F.sum("_n").cast("long").alias("sale_count"),
        F.count(F.lit(1)).alias("customers"),
        F.avg("age").cast("double").alias("avg_age"),
        _revenue("_r").alias("revenue"),
    )


def daily_revenue(t: Tables) -> DataFrame:
    daily = t[FACT_TABLE].groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("sale_count"), _revenue().alias("revenue")
    )
    # One row per calendar day with sales, so this window is small.
    week = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    return daily.select(
        "sale_date", "sale_count", "revenue",
        F.sum("revenue").over(week).cast(DecimalType(20, 2)).alias("revenue_7d"),
    )


def approx_distinct_customers_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    f = t[FACT_TABLE].where(F.col("customer_id").isNotNull())
    return f.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_median_check_by_store(t: Tables, accuracy: int = 10_000) -> DataFrame:
    f = t[FACT_TABLE].where(F.col("total_price").isNotNull())
    per = f.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.percentile_approx("total_price", 0.5, accuracy).alias("median_check"),
    )
    return per.join(t["dim_stores"].select("store_id", "store_name"), "store_id").select(
        F.col("store_id").cast("long"), "store_name", "sale_count",
        F.col("median_check").cast(DecimalType(10, 2)),
    )


def store_name_collisions(t: Tables) -> DataFrame:
    s = t["dim_stores"]
    g = s.groupBy("store_name").agg(
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("city").alias("cities"),
        F.countDistinct("country").alias("countries"),
        F.countDistinct(F.struct("city", "country")).alias("groups"),
    )
    return g.where(F.col("stores") >= 2).select(
        "store_name", *[F.col(c).cast("long") for c in ("stores", "cities", "countries", "groups")]
    )


def email_identity_clusters(t: Tables, checkpoint: bool = True) -> DataFrame:
    """Connected components of customers linked by folded e-mail or name plus postal code."""
    c = t["dim_customers"].select(
        F.col("customer_id").cast("long").alias("id"),
        lower_letters(F.trim("email", F.lit(WHITE_SPACE))).alias("_email"),
        F.when(
            F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("postal_code").isNotNull(),
            F.concat_ws("\u0001", lower_letters(F.col("first_name")), lower_letters(F.col("last_name")), "postal_code"),
        ).alias("_person"),
    )
    # Each group links its members to the group's smallest id: a star, never all pairs.
    edges = []
    for key in ("_email", "_person"):
        g = c.where(F.col(key).isNotNull())
        hub = g.groupBy(key).agg(F.min("id").alias("hub"))
        edges.append(g.join(hub, key).select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    labels = connected_components(c.select("id"), edges[0].unionByName(edges[1]), checkpoint=checkpoint)
    size = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(size, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def customer_segments(t: Tables) -> DataFrame:
    """Score customers 1-4 on recency, frequency and spend by quartile, then name a segment.

    Quartile cut points come from distributed approximate percentiles, so no
    window sorts all customers.
    """
    rfm = customer_rfm(t)
    cuts = rfm.agg(
        F.percentile_approx("recency_days", [0.25, 0.5, 0.75], 10_000).alias("r"),
        F.percentile_approx("frequency", [0.25, 0.5, 0.75], 10_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), [0.25, 0.5, 0.75], 10_000).alias("m"),
    ).first()

    def score(c: F.Column, q: list, high_is_good: bool) -> F.Column:
        s = F.lit(1) + sum((c > F.lit(v)).cast("int") for v in q)
        return s if high_is_good else F.lit(5) - s

    r = score(F.col("recency_days"), cuts["r"], False)
    f = score(F.col("frequency"), cuts["f"], True)
    m = score(F.col("monetary").cast("double"), cuts["m"], True)
    scored = rfm.select("customer_id", "recency_days", "frequency", "monetary",
                        r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    seg = (
        F.when((F.col("r_score") >= 3) & (F.col("f_score") >= 3) & (F.col("m_score") >= 3), "champions")
        .when((F.col("r_score") >= 3) & (F.col("f_score") >= 3), "loyal")
        .when((F.col("r_score") >= 3) & (F.col("f_score") <= 2), "new_or_promising")
        .when((F.col("r_score") <= 2) & (F.col("f_score") >= 3), "at_risk")
        .otherwise("hibernating")
    )
    return scored.select("*", seg.alias("segment"))


def demand_forecast_by_category(t: Tables, horizon: int = 3) -> DataFrame:
    """Forecast of monthly units and revenue per category: linear trend times the usual level of the month.

    A category's history runs from its first sale to the latest month of all
    sales, months without sales counting as zero, and the ``horizon`` months
    after that latest month are projected.  The level of a calendar month, such
    as a December peak, is what it sold in relation to the trend; a month that
    the history lacks has level 1.
    """
    latest = F.lit(t[FACT_TABLE].agg(F.max("sale_date")).first()[0]).cast("date")
    last = F.year(latest) * 12 + F.month(latest) - 1
    per = t[FACT_TABLE].groupBy(
        "product_id", (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("idx")
    ).agg(F.sum("quantity").alias("_q"), F.sum("total_price").alias("_r"))
    monthly = (
        per.join(t["dim_products"].select("product_id", "category_id"), "product_id")
        .join(t["dim_product_categories"].select("category_id", "category_name"), "category_id")
        .groupBy("category_name", "idx")
        .agg(F.sum("_q").cast("double").alias("units"), F.sum("_r").cast("double").alias("revenue"))
    )
    months = monthly.groupBy("category_name").agg(F.min("idx").alias("_from")).select(
        "category_name", F.explode(F.sequence("_from", last)).alias("idx"))
    history = months.join(monthly, ["category_name", "idx"], "left").fillna(0.0, ["units", "revenue"])
    measures = ("units", "revenue")
    trend = history.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("history_months"),
        *[f(m, "idx").alias(f"{m}_{name}") for m in measures
          for name, f in (("slope", F.regr_slope), ("start", F.regr_intercept))],
        *[F.avg(m).alias(f"{m}_avg") for m in measures],
    )

    def on_trend(m: str) -> F.Column:
        line = F.col(f"{m}_start") + F.col(f"{m}_slope") * F.col("idx")
        return F.greatest(F.coalesce(line, F.col(f"{m}_avg")), F.lit(0.0))

    level = history.join(trend, "category_name").groupBy("category_name", (F.col("idx") % 12).alias("_month")).agg(
        *[(F.sum(m) / F.nullif(F.sum(on_trend(m)), F.lit(0.0))).alias(f"{m}_level") for m in measures])
    ahead = trend.select("*", F.explode(F.sequence(last + 1, last + horizon)).alias("idx")).withColumn(
        "_month", F.col("idx") % 12)
    return ahead.join(level, ["category_name", "_month"], "left").select(
        "category_name",
        F.floor(F.col("idx") / 12).cast("int").alias("year"),
        (F.col("_month") + 1).cast("int").alias("month"),
        *[F.greatest(on_trend(m) * F.coalesce(f"{m}_level", F.lit(1.0)), F.lit(0.0)).alias(f"forecast_{m}")
          for m in measures],
        "history_months",
    )


def customer_lifetime_value(t: Tables, horizon: int = 365) -> DataFrame:
    """Projected spend per customer over the next ``horizon`` days: purchase rate times average check.

    The rate is taken over the days since the customer's first sale, at least
    ``horizon`` of them, so that one recent purchase isn't taken for a habit.
    """
    latest = t[FACT_TABLE].agg(F.max("sale_date")).first()[0]
    per = t[FACT_TABLE].groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_count"), F.min("sale_date").alias("_first"),
        (F.sum("total_price").cast("double") / F.nullif(F.count("total_price"), F.lit(0))).alias("average_check"),
    )
    observed = F.greatest(F.datediff(F.lit(latest).cast("date"), "_first") + 1, F.lit(horizon))
    return (
        per.join(t["dim_customers"].select("customer_id"), "customer_id", "left_semi")
        .select(F.col("customer_id").cast("long"), "sale_count", "average_check", observed.alias("observed_days"))
        .withColumn("projected_sales", F.col("sale_count") / F.col("observed_days") * horizon)
        .withColumn("projected_spend", F.col("projected_sales") * F.col("average_check"))
    )


def cohort_retention(t: Tables) -> DataFrame:
    """Share of the customers new in a month who buy in each month from then to the latest sale."""
    latest = F.trunc(F.lit(t[FACT_TABLE].agg(F.max("sale_date")).first()[0]).cast("date"), "month")
    # A customer's set of months is as short as the calendar.
    bought = t[FACT_TABLE].where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.collect_set(F.trunc("sale_date", "month")).alias("_months"))
    active = bought.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month")).groupBy(
        "cohort_month", "_month").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.where("_month = cohort_month").select("cohort_month", F.col("active").alias("customers"))
    months = cohorts.select("*", F.explode(F.sequence("cohort_month", latest, F.expr("interval 1 month"))).alias("_month"))
    filled = months.join(active, ["cohort_month", "_month"], "left").fillna(0, ["active"])
    return filled.select(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_later"),
        "customers", "active", (F.col("active") / F.col("customers")).alias("retention"),
    )


def category_price_drift(t: Tables) -> DataFrame:
    """Average price paid for a unit, per category and month, and its change from the category's last month with sales.

    Every unit weighs the same.  Sales without a total or a positive quantity have no unit price and are left out.
    """
    priced = t[FACT_TABLE].where("total_price is not null and quantity > 0")
    per = priced.groupBy("product_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("quantity").alias("_u"), F.sum("total_price").alias("_r"))
    joined = per.join(t["dim_products"].select("product_id", "category_id"), "product_id").join(
        t["dim_product_categories"].select("category_id", "category_name"), "category_id")
    price = DecimalType(14, 2)
    monthly = joined.groupBy("category_name", "month").agg(
        F.sum("_u").alias("units"), F.sum("_r").cast(DecimalType(20, 2)).alias("revenue"), round_half_away(F.sum("_r"), F.sum("_u"), 2, price).alias("avg_unit_price"))
    last = F.lag("avg_unit_price").over(Window.partitionBy("category_name").orderBy("month"))
    return monthly.withColumn("price_change", (F.col("avg_unit_price") - last).cast(price))
