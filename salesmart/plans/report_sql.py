"""Reference SQL for the warehouse reports and analytics, used to test them on another engine.

Each statement reads the warehouse tables by name and states in plain SQL
what the matching function in :mod:`salesmart.plans.reports`,
:mod:`salesmart.plans.analytics` or :mod:`salesmart.operators.quality`
returns.  Averages are computed in integer cents, ``(2*|cents| + n) //
(2*n)`` with the sign restored, which rounds once, half away from zero.
"""

TABLE_ROW_COUNTS = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM dim_customers
UNION ALL SELECT 'sellers', COUNT(*) FROM dim_sellers
UNION ALL SELECT 'products', COUNT(*) FROM dim_products
UNION ALL SELECT 'product_categories', COUNT(*) FROM dim_product_categories
UNION ALL SELECT 'suppliers', COUNT(*) FROM dim_suppliers
UNION ALL SELECT 'stores', COUNT(*) FROM dim_stores
UNION ALL SELECT 'pets', COUNT(*) FROM dim_pets
UNION ALL SELECT 'sales', COUNT(*) FROM fact_sales
"""

SALES_BY_CATEGORY = """
SELECT pc.category_name,
       COUNT(*) AS total_sales,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(f.total_price), 2) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f
JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_product_categories pc ON p.category_id = pc.category_id
GROUP BY pc.category_name
ORDER BY total_revenue DESC NULLS FIRST, category_name
"""

REVENUE_BY_CATEGORY = """
SELECT pc.category_name, CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS total_sales
FROM fact_sales f
JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_product_categories pc ON p.category_id = pc.category_id
GROUP BY pc.category_name
ORDER BY total_sales DESC NULLS FIRST, category_name
"""

TOP_PRODUCTS = """
SELECT p.product_name, COUNT(*) AS sale_count,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(f.total_price), 2) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.product_name
ORDER BY total_quantity DESC, product_name
LIMIT 10
"""

TOP_PRODUCTS_BY_UNITS = """
SELECT p.product_name, CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
GROUP BY p.product_name
ORDER BY total_sold DESC, product_name
LIMIT 10
"""

SALES_BY_PET = """
SELECT p.pet_type, p.pet_breed, COUNT(*) AS sale_count,
       CAST(ROUND(SUM(f.total_price), 2) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_pets p ON f.pet_id = p.pet_id
GROUP BY p.pet_type, p.pet_breed
ORDER BY total_revenue DESC NULLS FIRST, pet_type, pet_breed
"""

TOP_STORES = """
SELECT s.store_name, s.city, s.country, COUNT(*) AS sale_count,
       CAST(ROUND(SUM(f.total_price), 2) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY s.store_name, s.city, s.country
ORDER BY total_revenue DESC NULLS FIRST, store_name NULLS LAST, city NULLS LAST, country NULLS LAST
LIMIT 5
"""

MONTHLY_SEASONALITY = """
SELECT CAST(month(sale_date) AS INTEGER) AS month, COUNT(*) AS sale_count,
       CAST(ROUND(SUM(total_price), 2) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales GROUP BY 1 ORDER BY 1
"""

AVG_CHECK_BY_COUNTRY = """
WITH g AS (
  SELECT c.country, COUNT(*) AS sale_count,
         CAST(SUM(f.total_price) * 100 AS HUGEINT) AS cents, COUNT(f.total_price) AS n
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY c.country)
SELECT country, sale_count,
       CAST(CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) END / 100
            AS DECIMAL(14,2)) AS avg_check
FROM g ORDER BY avg_check DESC NULLS FIRST, country NULLS LAST
"""

AVG_CHECK_BY_STORE = """
WITH g AS (
  SELECT s.store_name, CAST(SUM(f.total_price) * 100 AS HUGEINT) AS cents,
         COUNT(f.total_price) AS n
  FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id
  GROUP BY s.store_name)
SELECT store_name,
       CAST(CAST(CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) END
                 AS DECIMAL(38,0)) / 1000000 AS DECIMAL(14,6)) AS avg_check
FROM g ORDER BY avg_check DESC NULLS FIRST, store_name
"""

SALES_BY_YEAR_MONTH = """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       COUNT(*) AS sale_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(total_price) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales GROUP BY 1, 2
"""

CUMULATIVE_REVENUE_BY_MONTH = """
WITH m AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS revenue
  FROM fact_sales GROUP BY 1, 2)
SELECT year, month, revenue,
       CAST(SUM(revenue) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(20,2)) AS revenue_ytd
FROM m
"""

CUSTOMER_RFM = """
SELECT f.customer_id, MAX(f.sale_date) AS last_sale_date,
       CAST(date_diff('day', MAX(f.sale_date), (SELECT MAX(sale_date) FROM fact_sales)) AS INTEGER)
         AS recency_days,
       COUNT(*) AS frequency, COUNT(DISTINCT f.sale_date) AS distinct_days,
       CAST(COALESCE(SUM(f.total_price), 0) AS DECIMAL(20,2)) AS monetary
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id
"""

NEW_VS_RETURNING_CUSTOMERS = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(year(sale_date) AS INTEGER) AS year,
         CAST(month(sale_date) AS INTEGER) AS month
  FROM fact_sales WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, MIN(year * 12 + month) AS first_idx FROM m GROUP BY customer_id)
SELECT year, month, COUNT(*) AS active,
       COUNT(*) FILTER (WHERE year * 12 + month = first_idx) AS new_customers,
       COUNT(*) - COUNT(*) FILTER (WHERE year * 12 + month = first_idx) AS returning
FROM m JOIN f USING (customer_id) GROUP BY year, month
"""

SELLER_PERFORMANCE = """
WITH g AS (
  SELECT f.seller_id, s.country, COUNT(*) AS sale_count, CAST(SUM(f.quantity) AS BIGINT) AS units,
         CAST(COALESCE(SUM(f.total_price), 0) AS DECIMAL(20,2)) AS revenue
  FROM fact_sales f JOIN dim_sellers s ON f.seller_id = s.seller_id
  GROUP BY f.seller_id, s.country)
SELECT seller_id, country, sale_count, units, revenue,
       CAST(RANK() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS country_rank
FROM g
"""

REPEAT_PURCHASE_INTERVAL = """
WITH d AS (SELECT DISTINCT customer_id, sale_date FROM fact_sales WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, sale_date,
             date_diff('day', LAG(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date),
                       sale_date) AS gap FROM d)
SELECT customer_id, COUNT(*) AS purchase_days,
       CAST(date_diff('day', MIN(sale_date), MAX(sale_date)) AS DOUBLE) / (COUNT(*) - 1) AS avg_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""

TOP_CUSTOMERS_BY_COUNTRY = """
WITH g AS (
  SELECT f.customer_id, c.country, c.email,
         CAST(COALESCE(SUM(f.total_price), 0) AS DECIMAL(20,2)) AS revenue
  FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
  GROUP BY f.customer_id, c.country, c.email),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS rank
      FROM g)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, email, revenue FROM r WHERE rank <= 3
"""

SALES_BY_AGE_BAND = """
SELECT CASE WHEN c.age IS NULL THEN 'unknown' WHEN c.age < 18 THEN 'under 18'
            WHEN c.age < 25 THEN '18-24' WHEN c.age < 35 THEN '25-34' WHEN c.age < 45 THEN '35-44'
            WHEN c.age < 55 THEN '45-54' WHEN c.age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       COUNT(*) AS sale_count, CAST(COALESCE(SUM(f.total_price), 0) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1
"""

REALIZED_PRICE_BY_PRODUCT = """
SELECT p.product_id, p.product_name, CAST(SUM(f.quantity) AS BIGINT) AS units,
       CAST(SUM(p.price * f.quantity) AS DECIMAL(30,2)) AS list_revenue,
       CAST(SUM(f.total_price) AS DECIMAL(20,2)) AS actual_revenue,
       CASE WHEN SUM(p.price * f.quantity) <> 0
            THEN CAST(SUM(f.total_price) AS DOUBLE) / CAST(SUM(p.price * f.quantity) AS DOUBLE) END
         AS realized_ratio
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.total_price IS NOT NULL AND p.price IS NOT NULL
GROUP BY p.product_id, p.product_name
"""

EXPIRED_PRODUCT_SALES = """
SELECT p.product_id, p.product_name, p.expiry_date, COUNT(*) AS sales_after_expiry,
       CAST(SUM(f.quantity) AS BIGINT) AS units_after_expiry, MAX(f.sale_date) AS last_sale_date
FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id
WHERE p.expiry_date IS NOT NULL AND f.sale_date > p.expiry_date
GROUP BY p.product_id, p.product_name, p.expiry_date
"""

PET_TYPE_CUSTOMER_PROFILE = """
WITH j AS (
  SELECT p.pet_type, f.customer_id, c.age, f.total_price
  FROM fact_sales f JOIN dim_pets p ON f.pet_id = p.pet_id
  JOIN dim_customers c ON f.customer_id = c.customer_id),
pc AS (SELECT pet_type, customer_id, ANY_VALUE(age) AS age FROM j GROUP BY pet_type, customer_id)
SELECT j.pet_type, COUNT(*) AS sale_count,
       (SELECT COUNT(*) FROM pc WHERE pc.pet_type = j.pet_type) AS customers,
       (SELECT CAST(AVG(age) AS DOUBLE) FROM pc WHERE pc.pet_type = j.pet_type) AS avg_age,
       CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS revenue
FROM j GROUP BY j.pet_type
"""

DAILY_REVENUE = """
WITH d AS (SELECT sale_date, COUNT(*) AS sale_count,
                  CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS revenue
           FROM fact_sales GROUP BY sale_date)
SELECT sale_date, sale_count, revenue,
       CAST(SUM(revenue) OVER (ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING
                               AND CURRENT ROW) AS DECIMAL(20,2)) AS revenue_7d
FROM d
"""

STORE_NAME_COLLISIONS = """
SELECT store_name, COUNT(DISTINCT store_id) AS stores, COUNT(DISTINCT city) AS cities,
       COUNT(DISTINCT country) AS countries,
       COUNT(DISTINCT (COALESCE(city, chr(1)), COALESCE(country, chr(1)), city IS NULL,
                       country IS NULL)) AS groups
FROM dim_stores GROUP BY store_name HAVING COUNT(DISTINCT store_id) >= 2
"""

CHECK_FOREIGN_KEYS = """
SELECT 'dim_products' AS table_name, 'foreign_key' AS rule, 'category_id' AS column_name,
       p.product_id AS row_key
FROM dim_products p WHERE p.category_id IS NOT NULL
  AND p.category_id NOT IN (SELECT category_id FROM dim_product_categories)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'customer_id', sale_id FROM fact_sales
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'seller_id', sale_id FROM fact_sales
  WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_sellers)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'product_id', sale_id FROM fact_sales
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'store_id', sale_id FROM fact_sales
  WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_stores)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'pet_id', sale_id FROM fact_sales
  WHERE pet_id IS NOT NULL AND pet_id NOT IN (SELECT pet_id FROM dim_pets)
"""

DEDUPE_DOUBLED_FACTS = """
SELECT MIN(sale_id) AS sale_id, sale_date, customer_id, seller_id, product_id, store_id, pet_id,
       quantity, total_price
FROM fact_sales
GROUP BY sale_date, customer_id, seller_id, product_id, store_id, pet_id, quantity, total_price
"""

CUSTOMER_LIFETIME_VALUE = """
WITH per AS (
  SELECT customer_id, COUNT(*) AS sale_count, CAST(AVG(CAST(total_price AS DOUBLE)) AS DOUBLE) AS average_check,
         GREATEST((SELECT MAX(sale_date) FROM fact_sales) - MIN(sale_date) + 1, 365) AS observed_days
  FROM fact_sales JOIN dim_customers USING (customer_id) GROUP BY customer_id)
SELECT customer_id, sale_count, average_check, observed_days,
       sale_count / observed_days * 365 AS projected_sales,
       sale_count / observed_days * 365 * average_check AS projected_spend
FROM per
"""

COHORT_RETENTION = """
WITH firsts AS (
  SELECT customer_id, date_trunc('month', MIN(sale_date)) AS cohort FROM fact_sales
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
months AS (
  SELECT DISTINCT date_trunc('month', sale_date) AS month, customer_id FROM fact_sales WHERE customer_id IS NOT NULL),
grid AS (
  SELECT cohort, COUNT(*) AS customers,
         UNNEST(generate_series(cohort, (SELECT date_trunc('month', MAX(sale_date)) FROM fact_sales), INTERVAL 1 MONTH)) AS month
  FROM firsts GROUP BY cohort)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_later,
       g.customers, COUNT(m.customer_id) AS active, COUNT(m.customer_id) / g.customers AS retention
FROM grid g LEFT JOIN (SELECT cohort, month, customer_id FROM months JOIN firsts USING (customer_id)) m
  ON m.cohort = g.cohort AND m.month = g.month
GROUP BY g.cohort, g.month, g.customers
"""

REPORT_SQL: dict[str, str] = {
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "cohort_retention": COHORT_RETENTION,
    "table_row_counts": TABLE_ROW_COUNTS,
    "sales_by_category": SALES_BY_CATEGORY,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "top_products": TOP_PRODUCTS,
    "top_products_by_units": TOP_PRODUCTS_BY_UNITS,
    "sales_by_pet": SALES_BY_PET,
    "top_stores": TOP_STORES,
    "monthly_seasonality": MONTHLY_SEASONALITY,
    "avg_check_by_country": AVG_CHECK_BY_COUNTRY,
    "avg_check_by_store": AVG_CHECK_BY_STORE,
    "sales_by_year_month": SALES_BY_YEAR_MONTH,
    "cumulative_revenue_by_month": CUMULATIVE_REVENUE_BY_MONTH,
    "customer_rfm": CUSTOMER_RFM,
    "new_vs_returning_customers": NEW_VS_RETURNING_CUSTOMERS,
    "seller_performance": SELLER_PERFORMANCE,
    "repeat_purchase_interval": REPEAT_PURCHASE_INTERVAL,
    "top_customers_by_country": TOP_CUSTOMERS_BY_COUNTRY,
    "sales_by_age_band": SALES_BY_AGE_BAND,
    "realized_price_by_product": REALIZED_PRICE_BY_PRODUCT,
    "expired_product_sales": EXPIRED_PRODUCT_SALES,
    "pet_type_customer_profile": PET_TYPE_CUSTOMER_PROFILE,
    "daily_revenue": DAILY_REVENUE,
    "store_name_collisions": STORE_NAME_COLLISIONS,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "dedupe_doubled_facts": DEDUPE_DOUBLED_FACTS,
}
