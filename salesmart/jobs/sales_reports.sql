-- The sales reports as an analyst's script. Each statement runs by itself:
-- the fourth asks for a table that isn't there, and the others still answer.

SELECT 'customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'sellers', count(*) FROM dim_sellers
UNION ALL SELECT 'products', count(*) FROM dim_products
UNION ALL SELECT 'product_categories', count(*) FROM dim_product_categories
UNION ALL SELECT 'suppliers', count(*) FROM dim_suppliers
UNION ALL SELECT 'stores', count(*) FROM dim_stores
UNION ALL SELECT 'pets', count(*) FROM dim_pets
UNION ALL SELECT 'sales', count(*) FROM fact_sales;

SELECT c.category_name, count(*) AS total_sales, sum(f.quantity) AS total_quantity,
       CAST(sum(f.total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_sales f JOIN dim_products USING (product_id) JOIN dim_product_categories c USING (category_id)
GROUP BY c.category_name ORDER BY total_revenue DESC NULLS FIRST, category_name;

SELECT p.product_name, count(*) AS sale_count, sum(f.quantity) AS total_quantity,
       CAST(sum(f.total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_sales f JOIN dim_products p USING (product_id)
GROUP BY p.product_name ORDER BY total_quantity DESC, product_name LIMIT 10;

SELECT * FROM missing_table;

SELECT p.pet_type, p.pet_breed, count(*) AS sale_count, CAST(sum(f.total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_sales f JOIN dim_pets p USING (pet_id)
GROUP BY p.pet_type, p.pet_breed ORDER BY total_revenue DESC NULLS FIRST, pet_type, pet_breed;

SELECT s.store_name, s.city, s.country, count(*) AS sale_count, CAST(sum(f.total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_sales f JOIN dim_stores s USING (store_id)
GROUP BY s.store_name, s.city, s.country
ORDER BY total_revenue DESC NULLS FIRST, store_name NULLS LAST, city NULLS LAST, country NULLS LAST LIMIT 5;

SELECT month(sale_date) AS month, count(*) AS sale_count, CAST(sum(total_price) AS DECIMAL(20, 2)) AS total_revenue
FROM fact_sales GROUP BY month(sale_date) ORDER BY month;

SELECT c.country, count(*) AS sale_count, CAST(round(sum(f.total_price) / count(f.total_price), 2) AS DECIMAL(14, 2)) AS avg_check
FROM fact_sales f JOIN dim_customers c USING (customer_id)
GROUP BY c.country ORDER BY avg_check DESC NULLS FIRST, country NULLS LAST;

SELECT c.category_name, CAST(sum(f.total_price) AS DECIMAL(20, 2)) AS total_sales
FROM fact_sales f JOIN dim_products USING (product_id) JOIN dim_product_categories c USING (category_id)
GROUP BY c.category_name ORDER BY total_sales DESC NULLS FIRST, category_name;
